"""Operators on embeddings and conversations, against plain versions of their rules."""

import collections
import hashlib
import math
import random
import zlib

import numpy as np
import pytest

from ornispark.llm import prefix_trie, vector_duplicates, whitening

VECTORS, TURNS = "vec_id bigint, embedding array<float>, label int", "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def odd_vectors(good):
    """The vectors with rows that no operator can use, and with repeated ones."""
    odd = [None, [], [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [1.0] * 5, [1.0, 2.0]]
    return [(i, v, None) for i, v in enumerate([*good, *good[:3], *odd])]


def test_whitening_matches_a_dense_decomposition(spark, table):
    chance = np.random.default_rng(1)
    good = (chance.standard_normal((300, 6)) * [5, 3, 3, 1, 0.5, 0]).astype(np.float32).tolist()  # the last dimension is constant
    found = whitening.whitened_embeddings(spark, table("embeddings", odd_vectors(good), VECTORS)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array(good + good[:3], np.float64)) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[:0:-1], directions[:, :0:-1]
    expected = centred @ directions / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(-1, 5)
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert np.allclose(found["explained"][:5], values / values.sum()) and found["identity_error"].max() < 1e-9
    whole = x.astype(int)
    assert found["deviation"].tolist()[::5] == ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_variances_and_equal_vectors(spark, table):
    cross = [[s * float(i == k) for i in range(6)] for k in range(6) for s in (1, -1)]  # every direction is a component
    assert whitening.whitened_embeddings(spark, table("embeddings", [(i, v, 0) for i, v in enumerate(cross)], VECTORS)).count() == 12 * 6
    for rows in ([], [(1, [1.0, 2.0], 0)], [(i, [1.0, 2.0], 0) for i in range(4)]):
        assert whitening.whitened_embeddings(spark, table("embeddings", rows, VECTORS)).count() == 0


def test_deviations_stay_exact_beyond_what_doubles_hold():
    fitted = whitening.Whitening(3_000_000, np.array([300_000_000_001, 5]), np.zeros((0, 2)), np.zeros(0), 1.0, 0.0)
    rows = np.array([[100_001.0, 7.0], [2.0**40, 0.0]])
    assert whitening.deviations(rows, fitted) == [(3_000_000 * 100_001 - 300_000_000_001) ** 2 + (21_000_000 - 5) ** 2, None]


@pytest.mark.parametrize("block_rows", [4000, 25])
def test_near_duplicates_match_all_pairs(spark, table, block_rows):
    chance = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    base = unit(chance.standard_normal((400, 32)))
    near = unit(base[:100] + 0.25 / math.sqrt(32) * chance.standard_normal((100, 32)))
    crowd = unit(base[7] + 0.1 / math.sqrt(32) * chance.standard_normal((120, 32)))
    rows = np.concatenate([base, near, crowd, 3 * base[:20], np.repeat(base[9:10], 60, axis=0)]).astype(np.float32)
    order = chance.permutation(len(rows))
    rows = rows[order].astype(np.float64)
    good = [(i, v, None) for i, v in enumerate(rows.tolist())]
    unusable = [(9000 + i, v, 1) for i, v in enumerate([None, [], [0.0] * 32, [math.nan] * 32, [1.0], [None] * 32])]
    docs = spark.createDataFrame(good + unusable, VECTORS)
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(docs.drop("label"), block_rows=block_rows).collect()}
    linked = unit(rows) @ unit(rows).T >= 0.9
    label = np.arange(len(rows))
    for _ in range(10):
        label = np.array([label[row].min() for row in linked])
    assert [found[i]["n_links"] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == label.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _, _ in unusable)


def test_tables_without_usable_vectors(spark, table):
    assert vector_duplicates.embedding_near_duplicates(spark, table("embeddings", [], VECTORS)).count() == 0
    assert vector_duplicates.embedding_near_duplicates(spark, table("embeddings", [(1, None, 0), (2, [0.0], 0)], VECTORS)).orderBy("vec_id").collect() == [(1, 0, 1, True), (2, 0, 2, True)]


def plain_trie(rows):
    """All nodes of the rebuilt conversations, by listing every start of every conversation."""
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(all_turns)] for conv, all_turns in turns.items()}
    rebuilt = {}
    for conv, said in own.items():
        taken = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = (*own.get(conv - conv % 100, [])[:taken], *said[taken:])
    members = collections.defaultdict(list)
    for conv, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    saved, leaves = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if rebuilt[c] == node).encode()).hexdigest()
    return sorted((min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), children[node], leaves[node], saved[node], digest(node)) for node, inside in members.items())


@pytest.mark.parametrize("shard_turns", [200_000, 12])
def test_trie_matches_listing_all_starts(spark, table, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(3)
    said = ["yes", "no", "", None, "go on", "é🙂"]  # made-up turns, few enough to meet in many conversations
    rows = [(conv, turn or None, pick.choice(["user", None]), pick.choice(said)) for conv in [*range(0, 160), 305] for turn in range(pick.randint(1, 7))]
    rows += [(200, turn, "user", f"turn {turn}") for turn in range(300)] + [(201, turn, "user", f"turn {turn}") for turn in range(250)]
    found = prefix_trie.conversation_trie(spark, table("conversations", rows, TURNS)).na.fill(-1, ["parent_conv_id"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(tuple(row) for row in found.select(columns).collect()) == plain_trie(rows)


def test_trie_of_no_conversations(spark, table):
    assert prefix_trie.conversation_trie(spark, table("conversations", [], TURNS)).count() == 0


def test_double_array_finds_every_sequence_and_no_node_twice():
    pick = random.Random(4)
    for top in (1, 3, 40, 2000):
        sequences = sorted({tuple(pick.randint(1, top) for _ in range(pick.randint(0, 6))) for _ in range(800)})
        codes, first = np.array([code for s in sequences for code in s], np.int64), np.cumsum([0, *map(len, sequences)])
        trie, nodes = prefix_trie.DoubleArrayTrie(codes, first), {}
        for depth, (rows, reached) in enumerate(trie.walk(), 1):
            for row, node in zip(rows.tolist(), reached.tolist()):
                assert nodes.setdefault(node, sequences[row][:depth]) == sequences[row][:depth]
        assert len(nodes) == len({s[:d] for s in sequences for d in range(1, len(s) + 1)})
