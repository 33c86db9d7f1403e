"""Benchmark decontamination: finds benchmark passages in training texts with an FM-index of each shard.

A window is ten consecutive words of a benchmark item (a shorter item is one
window). Each shard of training text is indexed once: its words become symbols,
their suffixes are sorted, and a wavelet tree over the Burrows-Wheeler transform
counts symbols. All windows are then searched backwards together and located
through sampled suffix positions. Words that no benchmark item holds can't be part
of a window, so only stretches of benchmark words enter the index.

Null and empty texts have no words and no hits. Repeated documents are searched
alike. Benchmark items without words or text match nothing; an item without an id
marks words but isn't listed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ornispark.llm.texts import ALPHANUMERIC, Spans, TextBlock, blocks, map_texts, span_hashes, spans, sums_by_document
from ornispark.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text that one search holds in memory; a larger benchmark is searched in several parts.
PART_BYTES = 16 << 20
MOST_PARTS = 16
#: Training text of one index.
SHARD_BYTES = 2 << 20


class WaveletTree:
    """Counts symbols before any position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray):
        self.zeros = []
        for level in reversed(range(int(symbols.max()).bit_length() or 1)):
            bits = (symbols >> level) & 1 == 1
            self.zeros.append((level, np.concatenate([[0], np.cumsum(~bits)]).astype(np.int32)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start, end = np.zeros_like(positions), positions
        for level, zeros in self.zeros:
            one = (symbols >> level) & 1 == 1
            start_zeros, end_zeros = zeros[start], zeros[end]
            start = np.where(one, zeros[-1] + start - start_zeros, start_zeros)
            end = np.where(one, zeros[-1] + end - end_zeros, end_zeros)
        return end - start


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    size, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        keys = rank * (max(size, int(rank.max())) + 2) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = ranks
        step *= 2
        if ranks[-1] == size - 1 or step >= size:
            return order


class FmIndex:
    """Finds every occurrence of many symbol sequences at once. Symbols are above 0."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0)
        order = sorted_suffixes(text)
        self.transform = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.tree = WaveletTree(self.transform)
        sampled = order % sample_every == 0
        self.sampled, self.sample_ranks, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern (a row of symbols)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.transform), np.int64)
        active = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[active, column]
            low[active] = self.smaller[symbols] + self.tree.rank(symbols, low[active])
            high[active] = self.smaller[symbols] + self.tree.rank(symbols, high[active])
            active = active[low[active] < high[active]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back through the text until a sampled one is met."""
        positions, steps = np.empty(len(rows), np.int64), 0
        waiting, rows = np.arange(len(rows)), rows.copy()
        while len(waiting):
            known = self.sampled[rows]
            positions[waiting[known]] = self.samples[self.sample_ranks[rows[known]]] + steps
            waiting, rows = waiting[~known], rows[~known]
            symbols = self.transform[rows]
            rows = self.smaller[symbols] + self.tree.rank(symbols, rows)
            steps += 1
        return positions


@dataclass
class Phrases:
    """The distinct windows of some benchmark items.

    vocabulary: sorted word hashes; a word's symbol is its place there plus 1.
    windows: for each length, the windows as rows of symbols, and the (window, item) pairs in order of windows.
    """

    vocabulary: np.ndarray
    quick: np.ndarray
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    item_ids: list[str | None]

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each word; 0 if no item holds it."""
        found = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(self.quick[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        same = self.vocabulary[place] == hashes[likely]
        found[likely[same]] = place[same] + 1
        return found


def phrases(items: list[tuple[str | None, str | None]], window_words: int) -> Phrases | None:
    """The windows of (id, text) items; None if none has a word."""
    hashes = []
    for block in blocks(pa.array([text for _, text in items], pa.string())):
        words = spans(block.lowered(), ALPHANUMERIC)
        found = span_hashes(block.lowered().data, words.starts, words.ends)
        hashes += [found[a:b] for a, b in zip(words.first, words.first[1:])]
    if not any(map(len, hashes)):
        return None
    vocabulary = np.unique(np.concatenate(hashes))
    quick = np.zeros(1 << 20, bool)
    quick[vocabulary >> np.uint64(44)] = True
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, found in enumerate(hashes):
        if len(found):
            size = min(len(found), window_words)
            by_size.setdefault(size, []).append((item, np.lib.stride_tricks.sliding_window_view(np.searchsorted(vocabulary, found) + 1, size)))
    windows = []
    for parts in by_size.values():
        distinct, which = np.unique(np.concatenate([rows for _, rows in parts]), axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([which.ravel(), np.repeat([item for item, _ in parts], [len(rows) for _, rows in parts])]), axis=0)
        windows.append((distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
    return Phrases(vocabulary, quick, windows, [None if key is None else str(key) for key, _ in items])


def find_windows(hashes: np.ndarray, first: np.ndarray, known: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of a shard lie in a window, and the distinct (document, item) pairs.

    Words of document i are first[i]:first[i + 1].
    """
    hit, none = np.zeros(len(hashes), bool), np.zeros(0, np.int64)
    symbols = known.symbols(hashes)
    runs = spans(TextBlock((symbols > 0).astype(np.uint8), first), np.array([False, True]))
    long = runs.ends - runs.starts >= min(rows.shape[1] for rows, _, _ in known.windows)
    starts, sizes = runs.starts[long], (runs.ends - runs.starts)[long] + 1  # with one separator after each run
    if not len(starts):
        return hit, none, none
    ends = np.cumsum(sizes)
    word = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
    text = np.append(symbols, 0)[word]
    text[ends - 1] = len(known.vocabulary) + 1
    index = FmIndex(text)
    present = np.zeros(len(known.vocabulary) + 2, bool)
    present[text] = True

    marks, pairs = np.zeros(len(hashes) + 1, np.int64), []
    for rows, item_starts, items in known.windows:
        possible = np.flatnonzero(present[rows].all(axis=1))
        low, high = index.search(rows[possible])
        counts = high - low
        at = word[index.locate(np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum()))]
        np.add.at(marks, at, 1)
        np.add.at(marks, at + rows.shape[1], -1)
        document, window = np.searchsorted(first, at, "right") - 1, np.repeat(possible, counts)
        each = item_starts[window + 1] - item_starts[window]
        shift = np.repeat(item_starts[window] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        pairs.append(np.repeat(document, each) * len(known.item_ids) + items[shift])
    found = np.unique(np.concatenate(pairs))
    return np.cumsum(marks[:-1]) > 0, found // len(known.item_ids), found % len(known.item_ids)


def benchmark_parts(benchmark: DataFrame, window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> list:
    """The benchmark's windows as broadcast variables, each of at most about `part_bytes` of benchmark text.

    All parts stay in memory together, so a benchmark of more than MOST_PARTS parts is refused.
    """
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    count = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    if count > MOST_PARTS:
        raise ValueError(f"the benchmark holds more than {MOST_PARTS * part_bytes} bytes of text; search for its parts one after the other")
    parts = []
    for part in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part).distinct().orderBy("item_id", "text").collect()
        if known := phrases([tuple(row) for row in rows], window_words):
            parts.append(context.broadcast(tuple(vars(known).values())))  # plain values need no class on the executors
    return parts


def _search(block: TextBlock, parts: list) -> tuple[Spans, np.ndarray, list[set[str]]]:
    """The words of a block, which of them are hit, and the items found in each document."""
    lowered = block.lowered()
    words = spans(lowered, ALPHANUMERIC)
    hashes = span_hashes(lowered.data, words.starts, words.ends)
    hit, items = np.zeros(len(hashes), bool), [set() for _ in range(len(block))]
    for part in parts:
        known = Phrases(*part.value)
        more, documents, found = find_windows(hashes, words.first, known)
        hit |= more
        for document, item in zip(documents.tolist(), found.tolist()):
            if (key := known.item_ids[item]) is not None:
                items[document].add(key)
    return words, hit, items


def _passages(words: Spans, hit: np.ndarray) -> Spans:
    """Byte spans of the neighbouring hit words of each document."""
    runs = spans(TextBlock(hit.astype(np.uint8), words.first), np.array([False, True]))
    return Spans(words.starts[runs.starts], words.ends[runs.ends - 1], runs.first)


SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FIELDS = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("passages", ArrayType(SPAN))]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """For each document the struct `row` of the columns `keep`, its words, hit words, items and hit passages.

    `items` holds the ids of items with a window in the text, sorted as strings;
    `passages` the merged spans to remove, in characters, with exclusive ends.
    """
    parts = benchmark_parts(benchmark)

    def measure(block: TextBlock) -> list[pa.Array]:
        words, hit, items = _search(block, parts)
        found = _passages(words, hit)
        characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)]) if len(found.starts) else np.zeros(len(block.data) + 1, np.int64)
        begin = characters[block.offsets[:-1]][found.documents()]
        places = pa.StructArray.from_arrays([pa.array(characters[found.starts] - begin, pa.int64()), pa.array(characters[found.ends] - begin, pa.int64())], names=["start", "end"])
        return [pa.array(words.counts(), pa.int64()), pa.array(sums_by_document(hit, words.first), pa.int64()),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), places)]

    return map_texts(docs, measure, FIELDS, keep, block_bytes=SHARD_BYTES)


def without_passages(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    """The text without the given byte spans."""
    kept, at = [], 0
    for start, end in passages:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with benchmark passages cut out of `text`; all other texts and columns stay as they are.

    Where the words on both sides of a cut form a window again, that is cut out too.
    """
    parts = benchmark_parts(benchmark)

    def measure(block: TextBlock) -> list[pa.Array]:
        texts = [block.text(i) for i in range(len(block))]
        open_, now = list(range(len(block))), block
        while open_:
            words, hit, _ = _search(now, parts)
            found = _passages(words, hit)
            again = []
            for k in np.flatnonzero(found.counts()).tolist():
                spans_ = range(found.first[k], found.first[k + 1])
                begin = now.offsets[k]
                texts[open_[k]] = without_passages(texts[open_[k]], [(found.starts[j] - begin, found.ends[j] - begin) for j in spans_])
                again.append(open_[k])
            open_ = again
            left = [texts[i] for i in open_]
            now = TextBlock(np.frombuffer(b"".join(left), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in left])]).astype(np.int64))
        return [pa.array(texts, pa.binary()).cast(pa.string())]

    others = [name for name in docs.columns if name != "text"]
    is_null = max(docs.columns, key=len) + "_is_null"  # longer than any name, so a new one
    cleaned = map_texts(docs.withColumn(is_null, F.col("text").isNull()), measure, [StructField("text", StringType())], [*others, is_null], block_bytes=SHARD_BYTES)
    text = F.when(~F.col("row").getField(is_null), F.col("text")).alias("text")
    return cleaned.select(*[text if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit words and benchmark items of every document."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "passages")
