"""Operators with one right answer, against plain versions of their rules."""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from ornispark.llm import bpe, compression_rules, decontamination, personal_data, simhash, training_order
from ornispark.llm.components import connected_components
from ornispark.llm.texts import blocks

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_text_statistics_match_plain_counts():
    pick = random.Random(1)
    texts = ["".join(pick.choices(["ab ", "cd ", "é", "\n", "#", " ", "ef gh ij\n"], k=pick.randint(0, 60))) for _ in range(400)]
    for block in blocks(pa.array(texts)):
        found = compression_rules.text_statistics(block)
        for i, text in enumerate(texts):
            words = WORD.findall(text)
            windows = collections.Counter(zip(words, words[1:], words[2:]))
            covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
            lines = [line for line in text.split("\n") if WORD.search(line)]
            expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
            assert tuple(int(v[i]) for v in found.values()) == expected


def test_compression_rejects_repetition_and_noise_but_keeps_prose(spark, write_tables):
    repeated = " ".join(f"{i % 7}{'word' * (i % 3 + 1)}" for i in range(3000))
    hashes = "\n".join(hashlib.sha256(b"%d" % i).hexdigest() for i in range(200))  # made-up list of checksums
    encoded = "\n".join(base64.b64encode(random.Random(i).randbytes(36)).decode() for i in range(200))
    chinese = "，".join("".join(chr(0x4E00 + int(900 * random.Random(i * 9 + k).random() ** 2)) for k in range(9)) + " " for i in range(600))
    folder = write_tables(list(enumerate([prose(1, words=400), prose(2, words=9000), prose(3, "fr", 9000), chinese, repeated, hashes, encoded])))
    kept = {r["doc_id"]: r["kept"] for r in compression_rules.document_quality_rules(spark, folder).collect()}
    assert kept == {0: True, 1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_tokens_match_the_library_and_decode_to_the_text(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, pick = bpe.Encoder(bpe.share_ranks(spark, ranks).value), random.Random(3)
    signs = "aab the  \n\t\r\x0b\x1c\x85\xa0 　'st'LL'll're've'm'd12٣½éß漢字🙂́-_.!<|endoftext|>Ⅷ"
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 40))) for _ in range(5000)] + ["x" * 5000 + prose(1), prose(5, "fr", 3000)]
    number = 0
    for block in blocks(pa.array(texts)):
        ids, first = encoder.encode(block)
        data, ends = encoder.decode(ids, first)
        for i in range(len(block)):
            assert ids[first[i]:first[i + 1]].tolist() == library.encode_ordinary(texts[number])
            assert data[ends[i]:ends[i + 1]].tobytes().decode() == texts[number]
            number += 1


def test_fingerprints_and_components(spark, write_tables):
    changed = prose(1, words=600).split()
    changed[300] = "other"
    folder = write_tables([(5, prose(1, words=600)), (3, " ".join(changed)), (9, prose(1, words=600).upper()), (4, prose(2)), (7, None), (8, " ")])
    found = {r["doc_id"]: r for r in simhash.document_near_duplicates(spark, folder).collect()}
    words = lower(prose(2)).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert int(found[4]["fingerprint"], 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: r["component_id"] for i, r in found.items()} == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7}


def test_one_document_of_each_group_stays(spark, write_tables):
    texts = [(5, prose(1)), (3, prose(1)), (3, prose(2)), (3, prose(2)), (None, prose(2)), (None, prose(3)), (None, prose(3)), (8, None), (7, "")]
    kept = simhash.keep_one_of_each(spark.read.parquet(write_tables(texts) + "/documents.parquet"))
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(3, prose(1)), (3, prose(2)), (None, prose(3)), (7, "")], key=str)


def test_unequal_thresholds_and_cut_buckets_lose_no_link(spark):
    pick, values = random.Random(4), set()
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for bit in pick.sample(range(64), pick.randint(1, 4)):
                value ^= 1 << bit
    prints = np.array(sorted(values), np.uint64)
    label = np.arange(len(prints))
    for _ in range(8):
        label = np.array([label[np.bitwise_count(prints ^ p) <= 3].min() for p in prints])
    nodes = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    half = (1 << 32) - 1
    for parts in ([simhash.Part(half, 1), simhash.Part(half << 32, 1)], [simhash.Part(half, 2), simhash.Part(half << 32, 0)]):
        links = simhash.close_links(nodes, parts, 3, block_rows=7).checkpoint()
        root = {r["node"] % 2**64: r["root"] % 2**64 for r in connected_components(links).collect()}
        assert len({(root.get(p, p), l) for p, l in zip(prints.tolist(), label.tolist())}) == len(set(label.tolist())) == len({root.get(p, p) for p in prints.tolist()})


def test_benchmark_windows(spark, write_tables):
    item, short = prose(7, words=25), "Just four words here"
    texts = {1: prose(1) + " " + item.upper() + "! " + prose(2), 2: " ".join(item.split()[3:13]), 3: " ".join(item.split()[3:12]), 4: "so just, FOUR words; here.", 5: prose(3), 6: None}
    folder = write_tables(texts.items(), benchmark=[(10, item), (9, short), (8, item)])
    found = {r["doc_id"]: r for r in decontamination.document_contamination(spark, folder).collect()}
    assert {i: (r["n_hit"], r["n_items"]) for i, r in found.items()} == {1: (25, 2), 2: (10, 2), 3: (0, 0), 4: (4, 1), 5: (0, 0), 6: (0, 0)}
    assert found[1]["items_sha256"] == hashlib.sha256(b"10,8").hexdigest()
    start, end = found[4]["passages"][0]
    assert texts[4][start:end] == "just, FOUR words; here"
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert cleaned[1] == prose(1) + " .! " + prose(2) and cleaned[5] == texts[5] and cleaned[6] is None


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_matches_plain_patterns(spark, write_tables):
    # made-up addresses and numbers
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True), "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) < 256 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)), "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)}
    parts = ["a@b.c", "_d@e.f.g", "+49 (0)30 123-4567 ", "1.2.3.4", ".5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 1", "é", "🙂", " ", "@", ".", "-", "00", "x%y", "\n", "Dr. Anna Schmidt"]
    pick = random.Random(6)
    texts = {i: "".join(pick.choices(parts, k=pick.randint(0, 14))) for i in range(600)}
    for row in personal_data.document_personal_data(spark, write_tables(texts.items())).collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, texts[row["doc_id"]]) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(filter(None, spans)) <= set(row["spans"].split(",")) and row["n_email"] == sum(s.startswith("email") for s in spans)


def sequences_by_slot(shards, stride):
    rows = sorted(shards.collect(), key=lambda s: s["shard"])
    assert [s["first_slot"] for s in rows] == [50 * k for k in range(len(rows))] and all(s["stride"] == stride and len(s["data"]) == stride * s["n_sequences"] for s in rows)
    return [bytes(s["data"][k * stride:(k + 1) * stride]) for s in rows for k in range(s["n_sequences"])]


def test_training_order_depends_only_on_the_documents(spark, write_tables, tmp_path, monkeypatch):
    for count in (1, 2, 3, 10, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(count), count, 5).tolist()) == list(range(count))
    texts = [prose(i) for i in range(300)] + [None, ""]
    docs = spark.read.parquet(write_tables([*enumerate(texts), (7, texts[7])]) + "/documents.parquet")
    write = lambda docs, root: training_order.write_training_shards(docs, os.environ["TOKENIZER_DIR"], str(tmp_path / root), length=64, shard_sequences=50, steps=2)
    read = sequences_by_slot(write(docs.repartition(2), "two"), 128)

    commit, done = training_order.store.commit_table, []

    def stop_at_third(spark, staging, root, table):
        if len(done) == 2:
            done.append(None)
            raise RuntimeError("stopped")
        done.append(table)
        return commit(spark, staging, root, table)

    monkeypatch.setattr(training_order.store, "commit_table", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        write(docs.repartition(5), "five")
    assert sequences_by_slot(write(docs.repartition(3), "five"), 128) == read and len(done) == 4 and len(set(done)) == 4

    stream = np.frombuffer(b"".join(read[slot] for slot in training_order.permuted(np.arange(len(read)), len(read), training_order.ORDER_KEY)), np.uint16)
    words = {rank: word for word, rank in bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).items()}
    documents = "".join("\0" if i == training_order.SEPARATOR else words[i].decode("latin-1") for i in stream.tolist()).encode("latin-1").decode().split("\0")
    expected = [*texts[:8], *texts[7:300], "", ""]
    assert documents[:len(expected)] == expected and not any(documents[len(expected):])
