"""Near-duplicate embeddings by p-stable hashing: vectors whose cosine is at least 0.9.

Each table projects the normalised vectors on random directions, shifts and quantises the
results, and takes them together as a bucket. Close vectors share a bucket in some table
with a known probability, so the width, the number of directions and the number of tables
follow from the wanted recall and from how far apart a sample of the vectors lies.

Most vectors have no partner. To find those that may, buckets only receive a sketch of 192
signs of each vector; whole vectors are sent only where two sketches are close or a bucket
is crowded. There their cosines are computed exactly, in double precision. Pairs aren't
written: a task returns each vector's number of new partners and one link. Equal vectors are one node,
however often they occur, and crowded buckets are cut into blocks that are compared in
separate tasks. Vectors near each other without being equal are compared pair by pair, since
their links are counted.

Vectors that are null, empty, zero, hold null or non-finite entries or differ from the usual
length link with nothing. Repeated rows are other vectors. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.llm.components import connected_components, forest
from ornispark.llm.texts import mixed
from ornispark.llm.vectors import is_finite, matrix, usual_length
from ornispark.sources.tables import read_table, shared_dir

LEAST_COSINE = 0.9
#: The share of pairs just at the least cosine that must be found; closer pairs are found more surely.
RECALL = 0.98
#: Vectors that the tables are planned on, and random partners in a bucket that cost as much as one more table.
PLAN_SAMPLE = 2000
AFFORDED_PARTNERS = 500
SKETCH_BITS = 192
SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
#: Vectors of a bucket that are compared in one task; a larger bucket is cut.
BLOCK_ROWS = 4000
#: Cells of a matrix of cosines that is held at once.
MATRIX_CELLS = 4 << 20


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; first by their largest entry, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def meeting_chance(distance: np.ndarray, width: float) -> np.ndarray:
    """The probability that two points so far apart fall into one cell of a random projection."""
    ratio = width / np.maximum(distance, 1e-9)
    inside = np.vectorize(math.erf)(ratio / math.sqrt(2))
    return inside - math.sqrt(2 / math.pi) / ratio * (1 - np.exp(-ratio**2 / 2))


@dataclass
class Tables:
    """Random projections: `count` tables of `size` directions each, quantised by `width`, and the directions of the sketch."""

    count: int
    size: int
    width: float
    length: int

    def __post_init__(self):
        chance = np.random.default_rng(13)
        self.directions = chance.standard_normal((self.length, self.count * self.size))
        self.shifts = chance.uniform(0, self.width, self.count * self.size)
        self.factors = chance.integers(1, 2**63, (self.count, self.size), dtype=np.uint64) | np.uint64(1)
        self.signs = chance.standard_normal((self.length, SKETCH_BITS))

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of each row in each table, as one number that differs between tables."""
        cells = np.floor((rows @ self.directions + self.shifts) / self.width).astype(np.int64).view(np.uint64).reshape(-1, self.count, self.size)
        return mixed((cells * self.factors).sum(axis=2, dtype=np.uint64) + np.arange(self.count, dtype=np.uint64)).view(np.int64)

    def sketches(self, rows: np.ndarray) -> np.ndarray:
        return np.packbits(rows @ self.signs > 0, axis=1).view(np.int64)


def plan_tables(sample: np.ndarray, total: int, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> Tables:
    """The cheapest tables that find pairs at the least cosine with the wanted recall.

    More directions make buckets smaller but need more tables. The sample tells how many
    vectors that aren't near a vector would share its bucket.
    """
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    apart, weight = np.histogram(np.sqrt(np.maximum(0, 2 - 2 * cosines[cosines < least_cosine])), bins=200, range=(0, 2))
    middle, edge = (weight[1:] + weight[:-1]) / 2, np.array([math.sqrt(2 - 2 * least_cosine)])
    plans = []
    for width in (1.0, 1.5, 2.0, 3.0, 4.0):
        far, near = meeting_chance(middle, width), float(meeting_chance(edge, width)[0])
        for size in range(1, 41):
            count = max(1, math.ceil(math.log(1 - recall) / math.log1p(-near**size)))
            partners = total * float(apart @ far**size) / max(1, len(cosines))
            plans.append((count * (1 + partners / AFFORDED_PARTNERS), count, size, width))
    return Tables(*min(plans)[1:], sample.shape[1])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables that cut no group of equal keys, with the start of each group and the table's end."""
    left = None
    for batch in batches:
        table = pa.Table.from_batches([*(left.to_batches() if left is not None else []), batch])
        if not table.num_rows:
            continue
        starts = _group_starts(table, keys)
        left = table.slice(int(starts[-1]))
        if starts[-1]:
            yield table.slice(0, int(starts[-1])).combine_chunks(), starts
    if left is not None:
        yield left.combine_chunks(), np.array([0, left.num_rows])


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    columns = [table[name].to_numpy() for name in keys]
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))


def pairs_within(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of neighbouring rows of each group, in arrays of the first and the second rows."""
    ends = np.repeat(starts[1:], np.diff(starts))
    active, shift = np.arange(starts[-1]), 1
    while len(active := active[active + shift < ends[active]]):
        yield active, active + shift
        shift += 1


def _maybe_linked(rows: DataFrame, least_cosine: float) -> DataFrame:
    """The nodes with a similar sketch in one of their buckets."""
    share = math.acos(least_cosine) / math.pi
    most = SKETCH_BITS * share + 4 * math.sqrt(SKETCH_BITS * share * (1 - share))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket"]):
            sketch = [table[name].to_numpy().view(np.uint64) for name in SKETCH]
            found = np.zeros(table.num_rows, bool)
            for a, b in pairs_within(starts):
                close = sum(np.bitwise_count(part[a] ^ part[b]) for part in sketch) <= most
                found[a[close]] = found[b[close]] = True
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks().filter(pa.array(found))], names=["node"])

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "node bigint")


def _close_pairs(rows: np.ndarray, starts: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of one group whose cosine is high enough: large groups by matrix products, small ones together."""
    sizes = np.diff(starts)
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, size in zip(starts[:-1][sizes > 16].tolist(), sizes[sizes > 16].tolist()):
        own, step = rows[start:start + size], max(1, MATRIX_CELLS // size)
        for at in range(0, size, step):
            a, b = np.nonzero(own[at:at + step] @ own[at:].T >= least_cosine)
            first.append(a[a < b] + at + start)
            second.append(b[a < b] + at + start)
    small = np.flatnonzero(np.repeat(sizes <= 16, sizes))
    for a, b in pairs_within(np.concatenate([[0], np.cumsum(sizes[sizes <= 16])])):
        close = np.einsum("ij,ij->i", rows[small[a]], rows[small[b]]) >= least_cosine
        first.append(small[a[close]])
        second.append(small[b[close]])
    return np.concatenate(first), np.concatenate(second)


def _compared(nodes: DataFrame, length: int, least_cosine: float, block_rows: int) -> DataFrame:
    """(node, links, root): how many vectors a comparison found for a node that no earlier table had found, and a smaller node it is linked to."""
    rows = nodes.select("node", "copies", "embedding", "buckets", F.posexplode("buckets").alias("table", "bucket"))
    crowded = rows.groupBy("bucket").count().where(F.col("count") > block_rows).select("bucket", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = (rows.join(crowded, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks"))
    group = ["bucket", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, group):
            node, copies, own, i, j, number = (table[name].to_numpy() for name in ("node", "copies", "own", "i", "j", "table"))
            buckets = table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            a, b = _close_pairs(unit(matrix(table["embedding"].combine_chunks(), length)), starts, least_cosine)
            apart = (own[a] != own[b]) | (i[a] == j[a])  # pairs of one block are compared once
            a, b = a[apart], b[apart]
            new = np.ones(len(a), bool)
            for earlier in range(buckets.shape[1]):
                new &= (number[a] <= earlier) | (buckets[a, earlier] != buckets[b, earlier])
            a, b = a[new], b[new]
            names, place = np.unique(node, return_inverse=True)
            links, root = np.zeros(len(names), np.int64), names.copy()
            np.add.at(links, place[a], copies[b])
            np.add.at(links, place[b], copies[a])
            linked, least = forest(node[a], node[b])
            root[np.searchsorted(names, linked)] = least
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(links[some]), pa.array(root[some])], names=["node", "links", "root"])

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "node bigint, links bigint, root bigint")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding)."""
    shared_dir(vectors.sparkSession)
    length = usual_length(vectors)
    embedding = F.col("embedding")
    usable = vectors.where(is_finite(embedding) & (F.size(embedding) == length) & F.exists(embedding, lambda x: x != 0))
    distinct = usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).checkpoint()
    total = distinct.count()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    share = min(1.0, PLAN_SAMPLE / total)
    sample = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toArrow()["embedding"]
    tables = plan_tables(unit(matrix(sample.combine_chunks(), length)) if len(sample) else np.eye(2, length), total, least_cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(matrix(batch.column("embedding"), length))
            buckets, sketches = tables.buckets(rows), tables.sketches(rows)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * tables.count, pa.int32()), pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed, *(pa.array(part.copy()) for part in sketches.T)], names=[*batch.schema.names, "buckets", *SKETCH])

    entries = distinct.schema["embedding"].dataType.simpleString()
    nodes = (distinct.mapInArrow(hashed, f"embedding {entries}, copies bigint, first_id bigint, buckets array<bigint>, {', '.join(f'{name} bigint' for name in SKETCH)}")
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    rows = nodes.select("node", *SKETCH, F.explode("buckets").alias("bucket"))
    crowded = rows.groupBy("bucket").count().where(F.col("count") > block_rows).select("bucket")
    some = _maybe_linked(rows.join(crowded, "bucket", "left_anti"), least_cosine).union(rows.join(crowded, "bucket", "left_semi").select("node")).distinct()
    found = _compared(nodes.join(some, "node", "left_semi"), length, least_cosine, block_rows).checkpoint()

    roots = connected_components(found.where("root != node").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct().checkpoint())
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (nodes.select("node", "embedding", "copies", "first_id").join(counts, "node", "left").where("copies > 1 OR links > 0")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(first, "root").select("embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (vectors.join(linked, "embedding", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates and its group; the first of a group is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
