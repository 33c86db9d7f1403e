"""Quality rules: word and line statistics, and limits on how well a text compresses.

Text that repeats itself compresses far better than prose, and keys, hashes or
encoded files hardly compress at all. Both are measured with zstandard over the
whole document and over its fixed-size chunks, because a long document can hide
bad stretches. Short texts compress worse than long ones, so limits depend on length.

Null and empty texts have no words and fail the word minimum. Repeated rows are
judged alike; every row gives one result row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from ornispark.llm.texts import NOT_SPACE, TextBlock, byte_set, map_texts, mixed, span_hashes, spans, sums_by_document
from ornispark.sources.tables import read_table

SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
NOT_NEWLINE = ~byte_set((0x0A, 0x0A))

#: Smallest and largest ratio of compressed to plain bytes, by the least length in bytes.
#: Texts under 128 bytes aren't judged: the compressed frame's own bytes would decide.
RATIO_BANDS = ((128, 0.40, 0.98), (256, 0.32, 0.90), (512, 0.30, 0.82), (1024, 0.26, 0.78), (4096, 0.22, 0.76), (16384, 0.18, 0.75))
#: From this many bytes on, text that is nearly all ASCII must compress to this ratio. Prose of that
#: length reaches 0.46; lists of hexadecimal hashes stay above 0.51. Other scripts need more bytes
#: for a letter and shorter texts overlap, so the bands alone judge them.
ASCII_LIMIT = (8192, 0.50)


@dataclass(frozen=True)
class Rules:
    """Limits that a text must keep.

    chunk_bytes: size of the chunks that are compressed on their own.
    bad_chunks: largest share of chunks outside their band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = RATIO_BANDS
    ascii_limit: tuple[int, float] = ASCII_LIMIT
    chunk_bytes: int = 1024
    bad_chunks: float = 0.25
    level: int = 3


FIELDS = [StructField(name, LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType()), StructField("ratio", DoubleType()), StructField("bad_chunk_share", DoubleType())]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts of words, symbols, repeated lines and words in repeated 3-word windows, by document."""
    data, offsets = block.data, block.offsets
    words = spans(block, NOT_SPACE)
    document = words.documents()
    hashes = span_hashes(data, words.starts, words.ends)

    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        window = mixed(mixed(hashes[:-2] + np.uint64(1)) + hashes[1:-1] * np.uint64(3)) + hashes[2:] * np.uint64(5)
        within = np.flatnonzero(document[:-2] == document[2:])
        found = within[_repeated(mixed(window[within] + mixed(document[within].astype(np.uint64))))]
        for shift in range(3):
            covered[found + shift] = True

    lines = spans(block, NOT_NEWLINE)
    with_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_document = lines.documents()[with_word]
    keys = span_hashes(data, lines.starts[with_word], lines.ends[with_word]) + mixed(line_document.astype(np.uint64) + np.uint64(1))
    _, firsts = np.unique(keys, return_index=True)
    per_document = lambda index: np.bincount(index, minlength=len(block))
    return {
        "n_words": words.counts(),
        "word_chars": sums_by_document(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums_by_document(SYMBOLS[data], offsets),
        "n_dup_lines": per_document(line_document) - per_document(line_document[firsts]),
        "n_repeat_words": sums_by_document(covered, words.first),
    }


def _outside(ratio: float, size: int, bands: tuple[tuple[int, float, float], ...]) -> bool:
    """Whether the ratio leaves the band of texts of this size."""
    for least, low, high in reversed(bands):
        if size >= least:
            return not low <= ratio <= high
    return False


def _too_random(text: bytes, ratio: float, limit: tuple[int, float]) -> bool:
    """Whether a long text of nearly only ASCII compresses worse than prose does."""
    return len(text) >= limit[0] and ratio > limit[1] and np.mean(np.frombuffer(text, np.uint8) < 0x80) > 0.9


def compression(text: bytes, rules: Rules, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float, bool]:
    """The ratio of the whole text, the share of its chunks outside their band, and the verdict."""
    if not text:
        return None, 0.0, True
    ratio = len(compressor.compress(text)) / len(text)
    size = rules.chunk_bytes
    if len(text) < 2 * size:  # one chunk would only repeat the whole
        return ratio, 0.0, not _outside(ratio, len(text), rules.bands)
    view, count = memoryview(text), len(text) // size
    ends = [*range(size, count * size, size), len(text)]  # what is left over joins the last chunk
    bad = sum(_outside(len(compressor.compress(view[a:b])) / (b - a), b - a, rules.bands) for a, b in zip([0, *ends], ends)) / count
    good = not _outside(ratio, len(text), rules.bands) and not _too_random(text, ratio, rules.ascii_limit)
    return ratio, bad, good and bad <= rules.bad_chunks


def judge_texts(docs: DataFrame, rules: Rules = Rules(), keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """The columns `keep` as the struct `row`, with each text's statistics, compression ratio and verdict `kept`."""

    def measure(block: TextBlock) -> list[pa.Array]:
        found = text_statistics(block)
        failed = (found["n_words"] < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"])
        compressor = zstandard.ZstdCompressor(level=rules.level)
        ratios, bad, good = zip(*(compression(block.text(i), rules, compressor) for i in range(len(block))))
        return [*(pa.array(values, pa.int64()) for values in found.values()), pa.array(failed), pa.array(~failed & np.array(good)), pa.array(ratios, pa.float64()), pa.array(bad, pa.float64())]

    return map_texts(docs, measure, FIELDS, keep, column)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    judged = judge_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select(F.col("row.doc_id"), *[f.name for f in FIELDS])
