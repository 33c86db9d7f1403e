"""Training-order output: token sequences in a random but reproducible global order, in fixed-stride shards.

Documents are ordered by id and text, become token ids, each ended by a separator, and form
one long stream that is cut into sequences of equal length. A keyed Feistel network permutes
the sequence numbers: it maps a power of two onto itself, and numbers that land beyond the
last sequence are mapped again until they don't. Every sequence so has one global slot, known
without sorting or shuffling a list. Ranges of slots become shards in which sequence k starts
at byte k times the stride, so training reads on in order and resumes at any slot.

Equal documents and settings give equal shards, however the input is partitioned and however
many tasks there are. Null and empty texts add only their separator. Only the last sequence is
filled up with separators. An empty table gives no shards.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ornispark.llm.bpe import Encoder, read_ranks, share_ranks
from ornispark.llm.texts import blocks, mixed
from ornispark.sources import model_store as store
from ornispark.sources.tables import new_work_dir, read_table

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 1024
#: The vocabulary's free id, which ends each document.
SEPARATOR = 50256
ORDER_KEY = 20240607


def permuted(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """Each number below `count` to another one below it: a keyed Feistel permutation with cycle-walking."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.uint64(key) + np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    result = numbers.astype(np.uint64)
    walking = np.arange(len(result))
    while len(walking):
        left, right = result[walking] >> half, result[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mixed(right + round_key) & mask)
        result[walking] = (left << half) | right
        walking = walking[result[walking] >= count]
    return result.astype(np.int64)


def ordered_documents(docs: DataFrame) -> DataFrame:
    """The texts in an order that only ids and texts decide, in range partitions; copies may be split between them."""
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("first_hash"), F.hash("text").alias("second_hash"), F.monotonically_increasing_id().alias("copy"))
    keys = ["doc_id", "first_hash", "second_hash", "copy"]
    return marked.repartitionByRange(*keys).sortWithinPartitions(*keys).select("text")


def token_chunks(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows (part, number, size, tokens): the stream of all documents' 16-bit ids, in order of part and number.

    Every chunk holds `length` ids but the last one of a part.
    """
    shared = share_ranks(docs.sparkSession, read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(shared.value), TaskContext.get().partitionId()
        left, number = np.zeros(0, np.uint16), 0

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            ends = np.append(np.arange(0, len(tokens), length), len(tokens)).astype(np.int32)
            count = len(ends) - 1
            data = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(2 * ends), pa.py_buffer(np.ascontiguousarray(tokens))])
            columns = [pa.array(np.full(count, part)), pa.array(np.arange(number, number + count)), pa.array(np.diff(ends)), data]
            return pa.RecordBatch.from_arrays(columns, names=["part", "number", "size", "tokens"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                ids, first = encoder.encode(block)
                tokens = np.concatenate([left, np.insert(ids, first[1:], SEPARATOR).astype(np.uint16)])
                whole = len(tokens) // length * length
                left = tokens[whole:]
                if whole:
                    yield rows(tokens[:whole])
                    number += whole // length
        if len(left):
            yield rows(left)

    return ordered_documents(docs).mapInArrow(pack, "part bigint, number bigint, size int, tokens binary")


def sequence_count(chunks: DataFrame, length: int = SEQUENCE_TOKENS) -> int:
    return -(-(chunks.agg(F.sum("size")).first()[0] or 0) // length)


def in_training_order(chunks: DataFrame, length: int = SEQUENCE_TOKENS, key: int = ORDER_KEY) -> DataFrame:
    """Rows (slot, start, tokens): the pieces of each sequence with its place in the global order, from 0 without gaps.

    A chunk that spans two sequences becomes two pieces; `start` orders them. Reads `chunks`
    three times, twice only their sizes, so they should be written before.
    """
    count = sequence_count(chunks, length)
    sizes = chunks.groupBy("part").agg(F.sum("size").alias("part_size"))  # a row for each task that wrote chunks, so small enough to broadcast
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset"))

    @F.pandas_udf("bigint")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, key))

    placed = chunks.join(F.broadcast(offsets), "part").select((F.col("offset") + F.col("number") * length).alias("start"), "size", "tokens")
    cut = F.least("size", length - F.col("start") % length).cast("int")  # ids that belong to the sequence in which the chunk starts
    head = F.struct("start", F.substring("tokens", F.lit(1), 2 * cut).alias("tokens"))
    tail = F.struct((F.col("start") + cut).alias("start"), F.substring("tokens", 2 * cut + 1, 2 * F.col("size")).alias("tokens"))
    pieces = placed.select(F.explode(F.when(cut < F.col("size"), F.array(head, tail)).otherwise(F.array(head))).alias("piece")).select("piece.*")
    return pieces.select(slot(F.floor(F.col("start") / length)).alias("slot"), "start", "tokens")


def fixed_stride_shards(ordered: DataFrame, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Rows (shard, first_slot, n_sequences, stride, data): the sequence of a slot starts at (slot - first_slot) * stride."""
    stride = 2 * length

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = np.full(length, SEPARATOR, np.uint16).tobytes()
        slot, data = -1, bytearray()

        def row() -> pa.RecordBatch:
            shard = slot // shard_sequences
            values = [shard, shard * shard_sequences, len(data) // stride, stride]
            return pa.RecordBatch.from_arrays([*(pa.array([v], pa.int64()) for v in values), pa.array([bytes(data)], pa.binary())], names=["shard", "first_slot", "n_sequences", "stride", "data"])

        for batch in batches:
            for next_slot, tokens in zip(batch.column("slot").to_pylist(), batch.column("tokens").to_pylist()):
                if next_slot != slot:
                    data += filler[:-len(data) % stride]
                    if data and next_slot // shard_sequences != slot // shard_sequences:
                        yield row()
                        data = bytearray()
                    slot = next_slot
                data += tokens
        if data:
            data += filler[:-len(data) % stride]
            yield row()

    ranges = ordered.withColumn("shard", F.floor(F.col("slot") / shard_sequences)).repartitionByRange("shard").sortWithinPartitions("slot", "start")
    return ranges.select("slot", "tokens").mapInArrow(join, "shard bigint, first_slot bigint, n_sequences bigint, stride bigint, data binary")


def _stored(rows: DataFrame, root: str, name: str) -> DataFrame:
    """The rows as a table below `root`, written only if no earlier run has finished it."""
    spark = rows.sparkSession
    if not store.table_complete(spark, root, name):
        staging = f"{root}/_staging/{name}-{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(staging)
        store.commit_table(spark, staging, root, name)
    return store.read_table(spark, root, name)


def write_training_shards(docs: DataFrame, tokenizer_dir: str, root: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = ORDER_KEY, steps: int = 8) -> DataFrame:
    """Writes all shards below `root` in up to `steps` tables and returns them; after a stop, the same call goes on.

    Finished tables are kept, so a stop costs one step at most. Each step reads the stored tokens
    once. Other settings write other tables; other documents need another `root`.
    """
    chunks = _stored(token_chunks(docs, tokenizer_dir, length), root, f"tokens-{length}")
    shards = -(-sequence_count(chunks, length) // shard_sequences)
    ordered, step = in_training_order(chunks, length, key), max(1, -(-shards // steps))
    tables = []
    for first in range(0, max(1, shards), step):
        within = ordered.filter(F.col("slot").between(first * shard_sequences, (first + step) * shard_sequences - 1))
        tables.append(f"shards-{length}-{shard_sequences}-{key}-{first}-{first + step}")
        _stored(fixed_stride_shards(within, length, shard_sequences), root, tables[-1])
    return docs.sparkSession.read.parquet(*(store.table_path(root, name) for name in tables))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as shards of token sequences in training order; TOKENIZER_DIR names the vocabulary's folder."""
    chunks = token_chunks(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return fixed_stride_shards(in_training_order(_stored(chunks, new_work_dir(spark, "training_order"), "tokens")))
