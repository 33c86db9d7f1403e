"""Language identification that sees a document as a mixture of languages.

Each word has a likelihood under each language, from the language's frequencies of
three-byte n-grams. Expectation-maximisation then estimates which share of a
document's words each language wrote. More languages always fit better, so a set of
languages is chosen by its likelihood less a penalty for each language in it.

A text that is null or has no letter is `und` with score 0. Ties go to the language
first in alphabetical order. Rows with a null language or id aren't learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from ornispark.llm.learning import held_out, id_remainder, passage, sample_classes
from ornispark.llm.texts import TextBlock, blocks, byte_set, map_texts, spans
from ornispark.sources.tables import read_table

#: Letters of lower-cased text; every byte beyond ASCII counts as part of one.
LETTERS = byte_set((0x61, 0x7A), (0x80, 0xFF))
#: Documents of each language that the n-gram frequencies are learned from.
TRAINING_TEXTS = 1200
#: Characters that a longer training text gives, from anywhere in it.
PASSAGE_CHARS = 32_768
#: Log-likelihood that each further language must add, in multiples of the logarithm of the number of words.
LANGUAGE_PENALTY = 4.0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """languages: sorted names; scores[l]: the log-probability of each hashed n-gram in language l."""

    languages: list[str]
    scores: np.ndarray


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams around each letter, the place of each word's first one, and each document's first word."""
    lowered = block.lowered()
    words = spans(lowered, LETTERS)
    letter = LETTERS[lowered.data]
    data = np.where(letter, lowered.data, 32).astype(np.uint32)
    around = np.full(len(data) + 2, 32, np.uint32)
    around[1:-1] = data
    at = np.flatnonzero(letter)
    keys = around[at] | (around[at + 1] << np.uint32(8)) | (around[at + 2] << np.uint32(16))
    return (keys * np.uint32(2654435761)) >> np.uint32(16), np.cumsum(words.ends - words.starts) - (words.ends - words.starts), words.first


def train(texts: pa.Table) -> LanguageModel:
    """Learns n-gram frequencies from rows of (text, lang)."""
    languages = sorted(set(texts["lang"].to_pylist())) or [UNDETERMINED]
    counts = np.full((len(languages), 1 << 16), 0.5)
    for number, language in enumerate(languages):
        own = texts.filter(pa.compute.equal(texts["lang"], language))["text"].combine_chunks()
        for block in blocks(own):
            counts[number] += np.bincount(_grams(block)[0], minlength=1 << 16)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(likelihoods: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the mixture's log-likelihood.

    likelihoods: languages x words; first: each document's first word, none without words.
    """
    sizes = np.diff(np.append(first, likelihoods.shape[1]))
    document = np.repeat(np.arange(len(first)), sizes)
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(rounds):
        parts = shares[:, document] * likelihoods
        parts /= parts.sum(axis=0)
        shares = np.add.reduceat(parts, first, axis=1) / sizes
    return shares, np.add.reduceat(np.log((shares[:, document] * likelihoods).sum(axis=0)), first)


def language_shares(block: TextBlock, scores: np.ndarray, penalty: float = LANGUAGE_PENALTY) -> np.ndarray:
    """The share of each language (column) in each document (row); zeros where there are no words."""
    result = np.zeros((len(block), len(scores)))
    grams, starts, first = _grams(block)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return result
    first, words = first[filled], len(starts)
    evidence = np.stack([np.add.reduceat(row[grams], starts) for row in scores])
    evidence = np.maximum(evidence - evidence.max(axis=0), -12)  # one odd word can't rule a language out
    sizes = np.diff(np.append(first, words))

    alone = np.add.reduceat(evidence, first, axis=1)
    best = alone.argmax(axis=0)
    chosen = np.zeros((len(scores), len(filled)), np.float32)
    chosen[best, np.arange(len(filled))] = 1
    value = alone.max(axis=0)
    cost = penalty * np.log(sizes + 1)

    open_ = np.flatnonzero(-value > cost)  # no mixture's likelihood is above 0 here
    if len(open_) and len(scores) > 1:
        inside = np.repeat(np.isin(np.arange(len(filled)), open_), sizes)
        likelihoods = np.exp(evidence[:, inside])
        own_first = np.cumsum(sizes[open_]) - sizes[open_]
        every = np.ones((len(scores), len(open_)), np.float32)
        order = np.argsort(-_mixture(likelihoods, own_first, every, 6)[0], axis=0, kind="stable")
        for count in range(2, len(scores) + 1):
            allowed = np.zeros_like(every)
            np.put_along_axis(allowed, order[:count], 1, axis=0)
            shares, fit = _mixture(likelihoods, own_first, allowed, 6)
            fit = fit - (count - 1) * cost[open_]
            better = fit > value[open_]
            chosen[:, open_[better]] = shares[:, better]
            value[open_[better]] = fit[better]
            if not better.any():
                break
    result[filled] = chosen.T
    return result


FIELDS = [StructField("language", StringType()), StructField("score", DoubleType()), StructField("languages", ArrayType(StringType()))]


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """The columns `keep` as the struct `row`, the main language, its share of the words, and all languages found."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.scores))

    def measure(block: TextBlock) -> list[pa.Array]:
        languages, scores = shared.value
        shares = language_shares(block, scores)
        best = shares.argmax(axis=1)
        ascii_letters = np.add.reduceat(np.append(byte_set((0x41, 0x5A), (0x61, 0x7A))[block.data], False), block.offsets[:-1]) * (block.lengths() > 0) > 0
        names, found = [], []
        for i in range(len(block)):
            if shares[i, best[i]] and (ascii_letters[i] or any(map(str.isalpha, block.text(i).decode()))):
                names.append(languages[best[i]])
                found.append([languages[j] for j in np.argsort(-shares[i], kind="stable") if shares[i, j] > 0])
            else:
                names.append(UNDETERMINED)
                found.append([])
        score = np.where(np.array(names) == UNDETERMINED, 0.0, np.clip(shares.max(axis=1), 0, 1))
        return [pa.array(names), pa.array(score), pa.array(found, pa.list_(pa.string()))]

    return map_texts(docs, measure, FIELDS, keep, column)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, by a model that never saw the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (id_remainder("doc_id", 4) != 2)).select("doc_id", "lang", "text")
    sample, _ = sample_classes(known, "lang", TRAINING_TEXTS)
    found = identify(docs, train(sample.dropDuplicates(["doc_id"]).select(passage(PASSAGE_CHARS).alias("text"), "lang").toArrow()), keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id", 4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "languages")
