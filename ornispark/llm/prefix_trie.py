"""Shared openings of conversations, as the nodes of a prefix trie.

A node is a distinct sequence of first turns; its members are the conversations that start
with it. Turns are told apart by SHA-256 of role and text, so texts are never shuffled.
Equal conversations are counted first, however many there are. The distinct ones are sorted
and cut into shards of neighbours. Each shard numbers its turns densely and packs them into
a double-array trie: the child of node s by turn c is slot BASE[s] + c, and CHECK there is s.
Walking all conversations through it gives every node's aggregates. All of them are sums or
minima, so the few upper nodes that neighbouring shards share are merged by adding.

A conversation is one row, as a text is: its turns' digests (about 50 bytes each) must fit
into a task. Turns are taken in order, null first, equal numbers by digest; null roles and
texts are empty. Repeated turns stay. A table without conversations has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ornispark.sources.tables import read_table, shared_dir

#: Turns of distinct conversations in one shard.
SHARD_TURNS = 200_000
#: Free slots that are tried for a node with several children before the arrays grow.
TRIES = 64
NODES = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, spoken bigint, distinct_chars bigint, ends_sha256 string, key binary, parent_key binary, parent_conv_id bigint"


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) for every conversation: the digest and the number of characters of each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).alias("chars")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal sequences: how many ids it has, the first, and the digest of all, joined by commas."""
    current, count, first, digest = None, 0, 0, None
    done = []
    for batch in batches:
        names, ids = batch.column(0), batch.column(1).to_pylist()
        codes = np.frombuffer(b"".join(names.to_pylist()), "V32")
        starts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist()] if len(ids) else []
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            name, joined = codes[start].tobytes(), ",".join(map(str, ids[start:end])).encode()
            if name == current:
                digest.update(b"," + joined)
            else:
                if current is not None:
                    done.append((current, count, first, digest.hexdigest()))
                current, count, first, digest = name, 0, ids[start], hashlib.sha256(joined)
            count += end - start
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=["sequence", "n", "first", "ends"])
            done = []
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (current, count, first, digest.hexdigest())], names=["sequence", "n", "first", "ends"])


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """(turns, n, first, ends) for each distinct conversation: how many there are, the smallest id and the digest of all ids."""
    joined = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    named = conversations.select("conv_id", "turns", F.unhex(F.sha2(joined.cast("binary"), 256)).alias("sequence"))
    ends = (named.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
            .mapInArrow(_hashed_ends, "sequence binary, n bigint, first bigint, ends string"))
    return named.groupBy("sequence").agg(F.any_value("turns").alias("turns")).join(ends, "sequence").drop("sequence")


class DoubleArrayTrie:
    """A trie of integer sequences over the codes 1 to `codes.max()`; slot 0 is the root.

    codes: all sequences in one array, sequence i from first[i] to first[i + 1]; sequences
    with a common start must be neighbours.
    """

    FREE = -2

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        self.codes, self.first = codes, first
        self.top = int(codes.max(initial=0))  # slots up to here are for nodes with BASE 0, whose slot is their turn's code
        self.base, self.check = np.zeros(2 * self.top + 2, np.int64), np.full(2 * self.top + 2, self.FREE, np.int64)
        self.check[0] = -1
        self.next = self.end = self.top + 1  # slots from `end` on are free
        place = np.zeros(len(first) - 1, np.int64)
        for rows, own in self._levels():
            parent = place[rows]
            new = np.concatenate([[True], (parent[1:] != parent[:-1]) | (own[1:] != own[:-1])])
            self._add(parent[new], own[new])
            place[rows] = self.base[parent] + own

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the sequences that go on and their codes there."""
        rows, depth = np.arange(len(self.first) - 1), 0
        while len(rows := rows[self.first[rows + 1] - self.first[rows] > depth]):
            yield rows, self.codes[self.first[rows] + depth]
            depth += 1

    def _add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Adds all children of some nodes; those of one node are neighbours."""
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        ends = np.append(starts[1:], len(parents))
        single = ends - starts == 1
        for start, end in zip(starts[~single].tolist(), ends[~single].tolist()):
            own = codes[start:end]
            base = self._room(own)
            self.base[parents[start]], self.check[base + own] = base, parents[start]
        lone, own = parents[starts[single]], codes[starts[single]]
        free = np.zeros(len(own), bool)
        free[np.unique(own, return_index=True)[1]] = True  # of equal codes one may take their common slot
        free &= self.check[own] == self.FREE
        slots = np.where(free, own, 0)
        slots[~free] = self._next_free(int((~free).sum()))
        self.base[lone], self.check[slots] = slots - own, lone

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, self.FREE)])

    def _next_free(self, count: int) -> np.ndarray:
        """The next free slots beyond those that codes may take for themselves."""
        span = 2 * count + TRIES
        while True:
            self._grow(self.next + span)
            found = np.flatnonzero(self.check[self.next:self.next + span] == self.FREE)
            if len(found) >= count:
                break
            span *= 2
        slots = found[:count] + self.next
        if count:
            self.next = int(slots[-1]) + 1
            self.end = max(self.end, self.next)
        return slots

    def _room(self, codes: np.ndarray) -> int:
        """A base under which the slots of all codes are free."""
        least, most = int(codes.min()), int(codes.max())
        free = np.flatnonzero(self.check[self.next:self.next + 4 * TRIES] == self.FREE)[:TRIES] + self.next
        for base in (0, *(free - least).tolist(), self.end - least):
            self._grow(base + most + 1)
            if (self.check[base + codes] == self.FREE).all():
                break
        self.end = max(self.end, base + most + 1)
        return base

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, the sequences that go on and the nodes that they reach."""
        place = np.zeros(len(self.first) - 1, np.int64)
        for rows, own in self._levels():
            reached = self.base[place[rows]] + own
            if (self.check[reached] != place[rows]).any():
                raise ValueError("a sequence leaves the trie")
            place[rows] = reached
            yield rows, reached


def _keys(digests: np.ndarray) -> list[bytes]:
    """The names of the nodes along a sequence of turns, from the root on."""
    running, keys = hashlib.sha256(), [hashlib.sha256().digest()]
    for digest in digests:
        running.update(digest.tobytes())
        keys.append(running.digest())
    return keys


def shard_nodes(rows: pa.Table, before: int, after: int) -> pa.RecordBatch:
    """All nodes of one shard, as NODES describes them.

    before, after: how many turns its first sequence has in common with the shard before, and
    its last with the shard after; -1 where there is none. Nodes up to there have a `key` and hold
    this shard's share only: what the shard before has counted isn't counted again.
    """
    turns = rows["turns"].combine_chunks()
    flat = turns.flatten()
    digests = np.frombuffer(b"".join(flat.field("digest").to_pylist()), "S32")
    chars = flat.field("chars").to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    trie = DoubleArrayTrie(np.unique(digests, return_inverse=True)[1].astype(np.int64) + 1, first)

    size, n, least = len(trie.check), rows["n"].to_numpy(), rows["first"].to_numpy()
    zeros = lambda: np.zeros(size, np.int64)
    members, smallest, depths, length = zeros(), np.full(size, np.iinfo(np.int64).max), zeros(), zeros()
    members[0], smallest[0] = n.sum(), least.min()
    end, levels, left, right = np.zeros(len(n), np.int64), [np.zeros(1, np.int64)], [0], [0]  # left, right: nodes along the first and last sequence
    for depth, (own, reached) in enumerate(trie.walk(), 1):
        np.add.at(members, reached, n[own])
        np.minimum.at(smallest, reached, least[own])
        depths[reached], length[reached], end[own] = depth, chars[first[own] + depth - 1], reached
        levels.append(np.unique(reached))
        if own[0] == 0:
            left.append(int(reached[0]))
        if own[-1] == len(n) - 1:
            right.append(int(reached[-1]))

    keys: dict[int, bytes] = {}
    for nodes, start, common in ((left, first[0], before), (right, first[-2], after)):
        keys.update(zip(nodes, _keys(digests[start:start + max(0, common)].view("V32")) if common >= 0 else []))
    new = np.ones(size, np.int64)
    new[left[:before + 1]] = 0
    childless = np.ones(size, bool)
    childless[trie.check[np.concatenate(levels)[1:]]] = False
    if after == len(right) - 1:  # the next shard has longer conversations that begin like the last one
        childless[right[-1]] = False
    children, leaves, spoken, distinct = zeros(), childless.astype(np.int64), members * length, new * length
    for level in reversed(levels[1:]):
        parent = trie.check[level]
        np.add.at(children, parent, new[level])
        for total in (leaves, spoken, distinct):
            np.add.at(total, parent, total[level])

    nodes = np.concatenate(levels)
    ends = dict(zip(end.tolist(), rows["ends"].to_pylist()))
    parents = trie.check[nodes].tolist()
    above = [keys.get(parent) for parent in parents]
    own_parent = pa.array([None if key is not None or parent < 0 else int(smallest[parent]) for key, parent in zip(above, parents)], pa.int64())
    columns = [pa.array(values[nodes]) for values in (smallest, depths, members, children, leaves, spoken, distinct)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([ends.get(node) for node in nodes.tolist()], pa.string()), pa.array([keys.get(node) for node in nodes.tolist()], pa.binary()),
                                       pa.array(above, pa.binary()), own_parent], names=[field.split()[0] for field in NODES.split(", ")])


def common_turns(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard that has rows, how many turns its first and last sequence share with the shards before and after."""
    edges = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    order = Window.orderBy("shard")  # one row for each shard

    def common(a: Column, b: Column) -> Column:
        equal = F.zip_with(a, b, lambda x, y: F.coalesce(x["digest"] == y["digest"], F.lit(False)))
        differs = F.array_position(equal, False)
        return F.coalesce(F.when(differs == 0, F.size(equal)).otherwise(differs - 1), F.lit(-1)).cast("int")

    found = edges.select("shard", common(F.lag("high").over(order), F.col("low")).alias("before"), common(F.col("high"), F.lead("low").over(order)).alias("after"))
    return {row["shard"]: (row["before"], row["after"]) for row in found.collect()}


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All trie nodes of (conv_id, turns): conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    `saved_tokens` sums over the node's subtree what its members would not say again if shared
    turns were kept once; `ends_sha256` is the digest of the ids that end at the node.
    """
    shared_dir(conversations.sparkSession)
    distinct = distinct_sequences(conversations).checkpoint()
    total = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = distinct.repartitionByRange(max(1, -(-total // SHARD_TURNS)), "turns").sortWithinPartitions("turns").checkpoint()
    common = common_turns(shards)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if batches:
            yield shard_nodes(pa.Table.from_batches(batches), *common[TaskContext.get().partitionId()])

    nodes = shards.mapInArrow(pack, NODES).checkpoint()
    sums = ["n_convs", "n_children", "n_leaves", "spoken", "distinct_chars"]
    shared = (nodes.where("key IS NOT NULL").groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(name).alias(name) for name in sums], F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")))
    whole = nodes.where("key IS NULL").unionByName(shared.drop("key"), allowMissingColumns=True)
    names = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    below = whole.where("parent_key IS NOT NULL").join(names, "parent_key").withColumn("parent_conv_id", F.col("shared_parent"))
    every = whole.where("parent_key IS NULL").unionByName(below, allowMissingColumns=True)
    return every.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("spoken") - F.col("distinct_chars")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def with_common_openings(conversations: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """Conversations that begin with the first turns of their group's first one, then go on with their own.

    Conversation c takes h = crc32(c as text) modulo (most + 1) turns of conversation c - c % group
    in place of its own first h; fewer where that one is shorter, none where it doesn't exist.
    """
    opening = conversations.where(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("leader"), F.slice("turns", 1, most).alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    joined = conversations.withColumn("leader", F.col("conv_id") - F.col("conv_id") % group).join(opening, "leader", "left").withColumn("taken", taken)
    own = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns"), F.lit(1)))
    shared = F.slice(F.coalesce("opening", F.slice("turns", 1, 0)), F.lit(1), F.col("taken"))
    return joined.select("conv_id", F.concat(shared, own).alias("turns"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each with the opening of its group of a hundred."""
    shared_dir(spark)
    turns = conversation_turns(read_table(spark, data_dir, "conversations")).checkpoint()
    return prefix_nodes(with_common_openings(turns))
