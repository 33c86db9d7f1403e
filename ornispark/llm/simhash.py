"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Candidates come from the generalised pigeonhole principle. The 64 bits are split into
parts, each with its own threshold; if the thresholds sum to the distance less the
number of parts plus one, every pair within the distance meets the threshold of some
part. Bits that go together share a part, and dynamic programming spreads the
thresholds so that the fewest candidates are expected. A fingerprint probes each part's
values within its threshold, and candidates are verified on all bits.

Documents with equal fingerprints are one node, so a text copied a million times costs
no more than once. Crowded buckets are cut into blocks that are compared pair by pair in
separate tasks, and a task returns at most one link for each fingerprint it holds.

Null and empty texts have fingerprint zero, which links like any other. A component
without any id has a null component id.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ornispark.llm.components import connected_components, forest
from ornispark.llm.texts import TextBlock, map_texts
from ornispark.sources.tables import read_table, shared_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints that the parts and thresholds are planned on.
PLAN_SAMPLE = 3000
#: Fingerprints of a bucket that one task compares with each other; a larger bucket is cut.
BLOCK_ROWS = 2000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text with A-Z in lower case: a bit is set if more than half of the shingles' hashes have it."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, len(words) - width + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, keep: list[str] | None = None, column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns `keep` as the struct `row`, and the `fingerprint` of each text as a signed number."""

    def measure(block: TextBlock) -> list[pa.Array]:
        lowered = block.lowered()
        return [pa.array([fingerprint(lowered.text(i), shingle_words) for i in range(len(block))], pa.int64())]

    return map_texts(docs, measure, [StructField("fingerprint", LongType())], keep, column)


@dataclass
class Part:
    """Bits (as a mask) and the number of them that two candidates may differ in."""

    mask: int
    threshold: int


def correlated_parts(bits: np.ndarray, count: int) -> list[list[int]]:
    """Splits the 64 columns of `bits` into parts of like size, each of bits that go together."""
    centred = bits - bits.mean(axis=0)
    together = np.abs(centred.T @ centred)
    np.fill_diagonal(together, 0)
    left, parts = list(range(64)), []
    for k in range(count, 0, -1):
        part = [max(left, key=lambda bit: together[bit, left].sum())]
        left.remove(part[0])
        while len(part) < round((len(left) + len(part)) / k):
            part.append(max(left, key=lambda bit: together[bit, part].sum()))
            left.remove(part[-1])
        parts.append(part)
    return parts


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """The parts and thresholds with the lowest estimated cost for `total` fingerprints.

    The cost counts probes, and candidate pairs as their share in the sample gives them.
    Parts with threshold -1 are not searched.
    """
    sample = sample if len(sample) > 1 else np.zeros(2, np.uint64)
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    plans = []
    for count in range(2, distance + 2):
        groups = correlated_parts(bits, count)
        masks = [sum(1 << bit for bit in group) for group in groups]
        costs = []
        for mask, group in zip(masks, groups):
            own = sample & np.uint64(mask)
            apart = np.bincount(np.concatenate([np.bitwise_count(own[i + 1:] ^ own[i]) for i in range(len(own) - 1)] or [np.zeros(0, np.uint8)]), minlength=65)
            close = np.cumsum(apart) / max(1, len(own) * (len(own) - 1) / 2)
            chance = np.cumsum([len(list(itertools.combinations(group, d))) if d <= distance else 0 for d in range(distance + 1)]) / 2.0**len(group)
            costs.append([0.0] + [total * chance[t] * 2.0**len(group) + total**2 / 2 * max(close[t], chance[t]) for t in range(distance + 1)])
        best = {0: (0.0, ())}  # sum of (threshold + 1) so far -> cost and thresholds
        for options in costs:
            following = {}
            for used, (cost, chosen) in best.items():
                for step, more in enumerate(options):
                    if used + step <= distance + 1:
                        following[used + step] = min(following.get(used + step, (np.inf, ())), (cost + more, (*chosen, step - 1)))
            best = following
        cost, thresholds = best[distance + 1]
        plans.append((cost, [Part(mask, t) for mask, t in zip(masks, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >= 1 << 63 else number


def _probes(nodes: DataFrame, parts: list[Part]) -> DataFrame:
    """Rows (part, value, probe, fingerprint): each part's own value, and each smaller value within its threshold."""
    ways = []
    for number, part in enumerate(parts):
        bits = [1 << bit for bit in range(64) if part.mask >> bit & 1]
        flips = [sum(pick) for size in range(part.threshold + 1) for pick in itertools.combinations(bits, size)]
        ways += [F.struct(F.lit(number).alias("part"), F.lit(_signed(part.mask)).cast("long").alias("mask"), F.lit(_signed(flip)).cast("long").alias("flip")) for flip in flips]
    rows = nodes.select("fingerprint", F.explode(F.array(*ways)).alias("way")).select("fingerprint", "way.*")
    own = F.col("fingerprint").bitwiseAND(F.col("mask"))
    value = own.bitwiseXOR(F.col("flip"))
    return (rows.where((F.col("flip") == 0) | (value < own))  # of two values, only the larger probes the other
            .select("part", value.alias("value"), (F.col("flip") != 0).alias("probe"), "fingerprint"))


def _close_pairs(group: np.ndarray, probe: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a group (neighbouring rows) within the distance, but for pairs of two probes."""
    ends = np.searchsorted(group, group, "right")
    active, first, second = np.arange(len(group)), [], []
    for shift in range(1, len(group) + 1):
        active = active[active + shift < ends[active]]
        if not len(active):
            break
        other = active + shift
        close = (np.bitwise_count((prints[active] ^ prints[other]).view(np.uint64)) <= distance) & ~(probe[active] & probe[other])
        first.append(active[close])
        second.append(other[close])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(first or none), np.concatenate(second or none)


def close_links(nodes: DataFrame, parts: list[Part], distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b), b < a, that join all fingerprints within the distance: of each compared group, one link per node."""
    rows = _probes(nodes, parts)
    keys = ["part", "value"]
    crowded = rows.groupBy(keys).count().where(F.col("count") > 1).select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    rows = rows.join(crowded, keys)  # a value that occurs once has no partner
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    rows = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*keys, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "probe", "fingerprint"))
    group = [*keys, "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in itertools.chain(batches, [None]):  # the rows of a group may span batches
            table = pa.Table.from_batches([b for b in (left, batch) if b is not None]) if left is not None or batch is not None else None
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            columns = [table[name].to_numpy() for name in group]
            starts = np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])
            whole = int(np.flatnonzero(starts)[-1]) if batch is not None else table.num_rows
            left = table.slice(whole).to_batches()[0] if batch is not None else None
            prints = table["fingerprint"].to_numpy()[:whole]
            a, b = _close_pairs(np.cumsum(starts)[:whole], table["probe"].to_numpy(zero_copy_only=False)[:whole] if whole else np.zeros(0, bool), prints, distance)
            node, root = forest(prints[a], prints[b])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["a", "b"])

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, columns `keep`, fingerprint, component_id, component) for every document.

    `component_id` is the smallest id reachable over fingerprints within the distance;
    `component` the smallest such fingerprint, which also names components without ids.
    """
    shared_dir(docs.sparkSession)
    keep = ["doc_id", *(keep or [])]
    prints = fingerprints(docs, keep, shingle_words=shingle_words).select("row.*", "fingerprint").checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    total = nodes.count()
    sample = nodes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(min(1.0, PLAN_SAMPLE / max(1, total)) * 1_000_000)).select("fingerprint")
    parts = plan_parts(sample.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64), total, distance)
    roots = connected_components(close_links(nodes.select("fingerprint"), parts, distance).checkpoint())
    named = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("root", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(first, "component").select("fingerprint", "component_id", "component"), "fingerprint").select(*keep, "fingerprint", "component_id", "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all columns.

    Different texts under one id are different documents. Rows without an id come last in
    their group. Rows that repeat both id and text are one document.
    """
    key = F.struct(F.xxhash64("doc_id", "text").alias("hash"), F.hash("doc_id", "text").alias("check"))
    found = near_duplicates(docs.select("doc_id", "text", key.alias("key")), ["key"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key"))
    kept = found.groupBy("component").agg(first.alias("first")).select("first.key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).dropDuplicates(["key"])
    return rows.join(kept, "key", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
