"""Byte-level BPE: texts to token ids by a ranked vocabulary, and back.

A text is split into words by the vocabulary's rules. A word's bytes are merged pair by
pair, the pair of lowest rank first, until no neighbouring pieces form a ranked one.
Only distinct words are merged, all words of one length together: each step folds one
more merge into the array of their pieces, with ranks looked up in a table of pairs.
Decoding joins the pieces' bytes.

Null and empty texts have no tokens. Texts of any length are encoded whole. Special
tokens are not recognised: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from ornispark.llm.texts import TextBlock, map_texts, span_hashes
from ornispark.sources.tables import read_table

#: The rules by which the vocabulary's texts were split into words; `word_starts` follows them.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Words of more bytes are merged one at a time, in time proportional to length times its logarithm.
LONG_WORD = 48
#: Distinct words that a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 400_000
NO_RANK = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each piece, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def character_kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER) for code in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the words of some texts start, as PATTERN would split them.

    codes, kinds: each character; text_starts: the first character of each text that has any.
    """
    first = np.zeros(len(codes) + 3, bool)
    first[text_starts] = True
    first[len(codes):] = True
    starts = first[:len(codes)].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    blank = kinds == SPACE
    starts[1:] &= ~((codes[:-1] == 32) & ~blank[1:]) | first[1:len(codes)]  # a blank belongs to the word after it
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~first[1:len(codes)]  # so the last white space before a word stands apart

    quote = np.flatnonzero(starts & (codes == 39))
    following = np.append(codes, [0, 0])
    one, two = following[quote + 1], following[quote + 2]
    pairs = (one * 128 + two)[:, None] == np.array([ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, np.where(pairs.any(axis=1) & (two < 128) & ~first[quote + 2], 3, 0))
    size[first[quote + 1]] = 0
    quote, size = quote[size > 0], size[size > 0]
    starts[quote + 1] = False
    ends = quote + size
    starts[ends[ends < len(codes)]] = True
    return np.flatnonzero(starts)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word of any length: candidate pairs wait in a heap by rank."""
    end = len(word)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))  # neighbours of the piece that starts at each byte
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(end - 1) if word[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, stop = heapq.heappop(pairs)
        middle = after[start]
        if middle < 0 or middle >= end or after[middle] != stop:
            continue  # one of the two pieces has been merged since
        after[start], after[middle] = stop, -1
        if stop < end:
            before[stop] = start
            if (pair := word[start:after[stop]]) in ranks:
                heapq.heappush(pairs, (ranks[pair], start, after[stop]))
        if (left := before[start]) >= 0 and (pair := word[left:stop]) in ranks:
            heapq.heappush(pairs, (ranks[pair], left, stop))
    ids, start = [], 0
    while start < end:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


def share_ranks(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    """The vocabulary for all executors: ranks, ranks of pairs of pieces, hashes of whole pieces, and character kinds."""
    pairs = sorted((left << 16 | right, rank) for piece, rank in ranks.items() for i in range(1, len(piece))
                   if (left := ranks.get(piece[:i])) is not None and (right := ranks.get(piece[i:])) is not None)
    keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
    data, ends = np.frombuffer(b"".join(ranks), np.uint8), np.cumsum([0, *map(len, ranks)])
    hashes = span_hashes(data, ends[:-1], ends[1:])
    order = np.argsort(hashes)
    return spark.sparkContext.broadcast((ranks, keys.astype(np.uint32), merged.astype(np.int32), hashes[order], np.array(list(ranks.values()), np.int32)[order], character_kinds()))


def _expanded(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... (counts[i] of them) for each i, in one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class Encoder:
    """Turns blocks of texts into token ids, and back; remembers the words that it has merged."""

    def __init__(self, vocabulary: tuple):
        self.ranks, self.pair_keys, self.pair_ranks, self.piece_hashes, self.piece_ids, self.kinds = vocabulary
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = piece
        self.piece_data, self.piece_sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array(list(map(len, pieces)))
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_ranks[place], NO_RANK)

    def _merge(self, pieces: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merges words (rows) of equally many pieces: (row numbers, their token ids) for each number of ids."""
        rows, done = np.arange(len(pieces)), []
        ranks = self._pair_ranks(pieces[:, :-1], pieces[:, 1:])
        while len(rows) and pieces.shape[1] > 1:
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            live = lowest < NO_RANK
            done.append((rows[~live], pieces[~live]))
            rows, best, lowest, pieces, ranks = rows[live], best[live], lowest[live], pieces[live], ranks[live]
            each, width = np.arange(len(rows)), pieces.shape[1]
            left = np.arange(width)[None, :] != best[:, None] + 1  # the right piece of the pair goes
            pieces[each, best] = lowest  # a piece's id is its rank
            pieces = pieces[left].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1)[None, :] != best[:, None]].reshape(len(rows), width - 2)
            for shift in (-1, 0):
                near = np.flatnonzero((best + shift >= 0) & (best + shift < width - 2))
                at = best[near] + shift
                ranks[near, at] = self._pair_ranks(pieces[near, at], pieces[near, at + 1])
        return [*done, (rows, pieces)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Merges new words and remembers their ids."""
        place = np.minimum(np.searchsorted(self.piece_hashes, hashes), len(self.piece_hashes) - 1)
        whole = self.piece_hashes[place] == hashes
        found = [(np.flatnonzero(whole), self.piece_ids[place[whole]][:, None])]
        sizes = np.where(whole, 0, ends - starts)
        for size in np.unique(sizes[sizes > 0]).tolist():
            words = np.flatnonzero(sizes == size)
            if size > LONG_WORD:
                found += [(np.array([i]), np.array([merge_word(data[starts[i]:ends[i]].tobytes(), self.ranks)], np.int32)) for i in words]
            else:
                merged = self._merge(self.byte_ids[data[starts[words][:, None] + np.arange(size)]])
                found += [(words[rows], ids) for rows, ids in merged]
        order = np.concatenate([rows for rows, _ in found])
        counts = np.concatenate([np.full(len(ids), ids.shape[1]) for _, ids in found])
        self.known.update(zip(hashes[order].tolist(), range(len(self.counts), len(self.counts) + len(order))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, *(ids.ravel() for _, ids in found)])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in one array, and where each text's ids start and the last ones end."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(block) + 1, np.int64)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        texts = np.searchsorted(places, block.offsets[:-1][block.lengths() > 0])
        starts = places[word_starts(codes, self.kinds[codes], texts)]
        ends = np.append(starts[1:], len(data))
        distinct, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        rows = np.fromiter(map(self.known.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = rows < 0
        if new.any():
            self._learn(data, starts[at[new]], ends[at[new]], distinct[new])
            rows[new] = np.fromiter(map(self.known.get, distinct[new].tolist()), np.int64)
        rows = rows[which]
        counts = self.counts[rows]
        totals = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[_expanded(self.starts[rows], counts)], totals[np.searchsorted(starts, block.offsets)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where those of each text start and the last ones end."""
        sizes = self.piece_sizes[ids]
        return self.piece_data[_expanded(self.piece_starts[ids], sizes)], np.concatenate([[0], np.cumsum(sizes)])[first]


def encode_texts(docs: DataFrame, shared: Broadcast, keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """The columns `keep` as the struct `row`, the `tokens` of each text, and the bytes that they decode to."""
    encoders: list[Encoder] = []

    def measure(block: TextBlock) -> list[pa.Array]:
        if not encoders:
            encoders.append(Encoder(shared.value))
        ids, first = encoders[0].encode(block)
        data, ends = encoders[0].decode(ids, first)
        decoded = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids)), decoded]

    return map_texts(docs, measure, [StructField("tokens", ArrayType(IntegerType())), StructField("decoded", BinaryType())], keep, column)


def token_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per document the number of tokens, and SHA-256 of the ids joined by spaces and of the decoded bytes."""
    shared = share_ranks(docs.sparkSession, read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")))
    encoded = encode_texts(docs, shared, keep=["doc_id"])
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary")
    return encoded.select("row.doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document; the environment variable TOKENIZER_DIR names the vocabulary's folder."""
    return token_digests(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
