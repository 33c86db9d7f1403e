"""Shared tools of the text operators: running a measure over every text, and finding words in UTF-8 bytes.

Texts reach a measure as blocks of UTF-8 bytes with offsets, so that words, lines
and n-grams of thousands of documents are found with a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text bytes of one block; a longer document is a block of its own.
BLOCK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_PRIME, _PRIME_BASE = np.uint64(2**31 - 1), 1_103_515_245
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SMALL_CODES = np.random.default_rng(8).permutation(np.arange(1, 1024, dtype=np.uint64))[:256]


@dataclass
class TextBlock:
    """Documents i = 0, 1, ... as bytes data[offsets[i]:offsets[i + 1]]; a null text has no bytes."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> TextBlock:
        """The same block with A-Z in lower case."""
        return TextBlock(_LOWER[self.data], self.offsets)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that holds True for the bytes of the (first, last) ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes of words between white space (tab to carriage return, and space).
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Bytes of lower-cased words of digits, letters and anything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts a string array into blocks of whole documents."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield TextBlock(data[ends[start]:ends[end]], ends[start:end + 1] - ends[start])
        start = end


def map_texts(docs: DataFrame, measure: Callable[[TextBlock], Sequence[pa.Array]], fields: list[StructField],
              keep: list[str] | None = None, column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Runs `measure` over every text: one output row per input row.

    The result has the column `row` (a struct of the input's columns `keep`, by
    default all) and one column per field, so no input column can clash with a
    result. Only `keep` and the text column are read.
    """
    keep = docs.columns if keep is None else keep
    schema = StructType([StructField("row", StructType([docs.schema[name] for name in keep]), False), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in blocks(batch.column(column), block_bytes):
                part = batch.slice(start, len(block))
                start += len(block)
                row = pa.StructArray.from_arrays([part.column(name) for name in keep], fields=[part.schema.field(name) for name in keep])
                yield pa.RecordBatch.from_arrays([row, *measure(block)], names=["row", *[f.name for f in fields]])

    return docs.select(*dict.fromkeys([*keep, column])).mapInArrow(run, schema)


@dataclass
class Spans:
    """Byte spans starts[j]:ends[j]; those of document i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document of each span."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def spans(block: TextBlock, inside: np.ndarray) -> Spans:
    """The longest runs of bytes of the table `inside`; none crosses a document's end."""
    mask = inside[block.data]
    edges = block.offsets[1:-1]
    before = np.empty_like(mask)
    before[1:], before[:1] = mask[:-1], False
    before[edges[edges < len(mask)]] = False
    starts = np.flatnonzero(mask & ~before)
    after = np.empty_like(mask)
    after[:-1], after[-1:] = mask[1:], False
    after[edges[edges > 0] - 1] = False
    return Spans(starts, np.flatnonzero(mask & ~after) + 1, np.searchsorted(starts, block.offsets))


_powers_made: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """At least `size` powers of a number and of its inverse, first modulo 2^64, then modulo a prime."""
    if not _powers_made or len(_powers_made[0]) < size:
        size = max(size, min(2 * len(_powers_made[0]), BLOCK_BYTES + 1) if _powers_made else 0)  # grows in few steps
        _powers_made.clear()
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _powers_made.append(np.multiply.accumulate(powers))
        for base in (_PRIME_BASE, pow(_PRIME_BASE, -1, int(_PRIME))):
            powers = np.ones(1, np.uint64)
            while len(powers) < size:
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), int(_PRIME))) % _PRIME])
            _powers_made.append(powers[:size])
    return _powers_made


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the differences of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal bytes have equal hashes in every block.

    Sums modulo 2^64 alone are equal for some long texts of two letters, whatever the
    multiplier, so a second sum modulo a prime tells those apart.
    """
    powers, inverses, prime_powers, prime_inverses = _powers(len(data) + 1)
    sums, prime_sums = np.zeros(len(data) + 1, np.uint64), np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    np.cumsum(_SMALL_CODES[data] * prime_powers[:len(data)] % _PRIME, out=prime_sums[1:])
    second = (prime_sums[ends] - prime_sums[starts]) % _PRIME * prime_inverses[starts] % _PRIME
    lengths = (ends - starts).astype(np.uint64)
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + lengths ^ mixed(second))


def sums_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of values[first[i]:first[i + 1]] for each i."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
