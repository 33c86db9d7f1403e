"""Toxicity: finds abusive terms even when misspelled, and tells abuse from quotation.

The lexicon is learned: words that labelled toxic documents hold far more often than
others. Its trie is intersected with Levenshtein automata, so a word is read once,
letter by letter, to find whether any term lies within one edit. For each hit the
words around it are read: quotation marks on both sides and verbs of reporting make it
a quotation. A logistic regression turns a document's hits into a score.

Null and empty texts have no hits and get the lowest score that a text without hits
gets. Repeated rows score alike. If a word is near several terms, an exact match wins,
then the heaviest term.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from ornispark.llm.learning import fit_logistic, held_out, labelled_texts, prior_shift, sigmoid
from ornispark.llm.texts import ALPHANUMERIC, Spans, TextBlock, blocks, map_texts, span_hashes, spans
from ornispark.sources.tables import read_table

#: Labelled documents of each class that the lexicon and the weights are learned from.
TRAINING_TEXTS = 10_000
#: Characters that a longer training text gives, from anywhere in it.
PASSAGE_CHARS = 32_768
#: Words on each side of a term that tell whether it's quoted.
WINDOW_WORDS = 6
QUOTES = "\"“”„«»‹›"
#: Verbs that report what someone else said, in English, German, French and Spanish.
REPORTING = frozenset("said says called quote quoted quotes wrote sagte sagt nannte schrieb dit disait appelait dijo dice llamó escribió".split())


class FuzzyLexicon:
    """A trie of terms crossed with Levenshtein automata; states are made as words are read.

    A state is a set of (trie node, edits so far). Terms under `fuzzy_letters` letters must match exactly.
    """

    def __init__(self, terms: dict[str, float], fuzzy_letters: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        self.fuzzy = [False]
        self.weights = terms
        for term in terms:
            node = 0
            for letter in term:
                self.fuzzy[node] |= len(term) >= fuzzy_letters
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.fuzzy.append(False)
                node = self.children[node][letter]
            self.fuzzy[node] |= len(term) >= fuzzy_letters
            self.terms[node] = term
        self.long = {node for node, term in self.terms.items() if len(term) >= fuzzy_letters}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepted: list[tuple[str, int] | None] = []
        self._number(frozenset())
        self.start = self._number(frozenset([(0, 0)]))

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(node, edits) for node, edits in state if node in self.terms and (not edits or node in self.long)]
            ends += [(child, 1) for node, edits in state if not edits for child in self.children[node].values() if child in self.long]  # a last letter is missing
            best = min(ends, key=lambda x: (x[1], -self.weights[self.terms[x[0]]], self.terms[x[0]]), default=None)
            self.accepted.append(best and (self.terms[best[0]], best[1]))
        return self.numbers[state]

    def _move(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[number]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits and self.fuzzy[node]:
                reached.add((node, 1))  # the word has a letter too many
                for child in children.values():
                    reached.add((child, 1))  # another letter stands here
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # the word lacks a letter
        state = frozenset((node, edits) for node, edits in reached if (not edits or self.fuzzy[node]) and (not edits or (node, 0) not in reached))
        self.moves[number][letter] = found = self._number(state)
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term within one edit, and the number of edits."""
        state = self.start
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not state:
                return None
        return self.accepted[state]


def learn_terms(texts: pa.Array, labels: np.ndarray, least_evidence: float = 18.0) -> dict[str, float]:
    """Words that toxic documents hold more often than chance allows, with their log-odds.

    Evidence is the likelihood ratio statistic of the two shares of documents; with
    hundreds of thousands of words, values below about 18 occur by chance.
    """
    documents = np.bincount(labels, minlength=2)
    counts = [Counter(), Counter()]
    number = 0
    for block in blocks(texts):
        words, hashes = _words(block)
        for a, b in zip(words.first, words.first[1:]):
            _, at = np.unique(hashes[a:b], return_index=True)
            counts[labels[number]].update({_word(block, words, a + i) for i in at.tolist()})
            number += 1
    terms = {}
    for word, toxic in counts[1].items():
        clean = counts[0][word]
        share = (toxic + clean) / documents.sum()
        rates = toxic / documents[1], clean / max(1, documents[0])
        if len(word) > 2 and rates[0] > 4 * rates[1]:
            part = lambda k, n, p: k * np.log(p / share) + (n - k) * np.log(max(1e-12, 1 - p) / max(1e-12, 1 - share)) if k else n * np.log(1 / max(1e-12, 1 - share))
            if 2 * (part(toxic, documents[1], rates[0]) + part(clean, documents[0], rates[1])) >= least_evidence:
                terms[word] = float(np.log((toxic + 0.5) / (documents[1] + 1)) - np.log((clean + 0.5) / (documents[0] + 1)))
    return terms


def _words(block: TextBlock) -> tuple[Spans, np.ndarray]:
    lowered = block.lowered()
    words = spans(lowered, ALPHANUMERIC)
    return words, span_hashes(lowered.data, words.starts, words.ends)


def _word(block: TextBlock, words: Spans, i: int) -> str:
    return block.data[words.starts[i]:words.ends[i]].tobytes().decode(errors="ignore").lower().strip(QUOTES + "‘’")


def quotation(before: str, after: str) -> float:
    """How surely a term between two pieces of text is quoted, from 0 to 1."""
    marks = any(c in QUOTES for c in before) and any(c in QUOTES for c in after)
    return 0.6 * marks + 0.4 * (not REPORTING.isdisjoint(before.lower().split()))


class TermFinder:
    """Measures the hits of every document of a block; remembers words that it has seen."""

    def __init__(self, terms: dict[str, float]):
        self.lexicon = FuzzyLexicon(terms)
        self.seen: dict[int, tuple[str, int] | None] = {}

    def features(self, block: TextBlock) -> np.ndarray:
        """Per document: weight of exact, misspelled and quoted terms, and how many distinct terms there are of each."""
        result = np.zeros((len(block), 6))
        words, hashes = _words(block)
        distinct, at = np.unique(hashes, return_index=True)
        if len(self.seen) > 400_000:  # only a memory of work done; words are looked up again
            self.seen.clear()
        found = []
        for key, i in zip(distinct.tolist(), at.tolist()):
            if key not in self.seen:
                self.seen[key] = self.lexicon.find(_word(block, words, i))
            if self.seen[key]:
                found.append(key)
        if not found:
            return result
        hits = np.flatnonzero(np.isin(hashes, np.array(found, np.uint64)))
        documents = np.searchsorted(words.first, hits, "right") - 1
        best: dict[tuple[int, str, int], float] = {}
        for i, document in zip(hits.tolist(), documents.tolist()):
            a, b = max(words.first[document], i - WINDOW_WORDS), min(words.first[document + 1] - 1, i + WINDOW_WORDS)
            begin, end = (max(block.offsets[document], words.starts[a] - 3), min(block.offsets[document + 1], words.ends[b] + 3))
            quoted = quotation(block.data[begin:words.starts[i]].tobytes().decode(errors="ignore"), block.data[words.ends[i]:end].tobytes().decode(errors="ignore"))
            term, edits = self.seen[int(hashes[i])]
            key = (document, term, edits)
            best[key] = min(quoted, best.get(key, 1.0))  # one use outside quotation is enough
        for (document, term, edits), quoted in best.items():
            weight = self.lexicon.weights[term]
            result[document, edits] += (1 - quoted) * weight
            result[document, 2] += quoted * weight
            result[document, 3 + edits] += 1 - quoted
            result[document, 5] += quoted
        return result


def _inputs(features: np.ndarray) -> np.ndarray:
    """The regression's inputs: a misspelled term counts as half an exact one, unless the labels say otherwise."""
    inputs = features.copy()
    inputs[:, [0, 3]] += 0.5 * features[:, [1, 4]]
    return inputs


FIELDS = [StructField("score", DoubleType()), StructField("n_terms", LongType()), StructField("n_misspelled", LongType())]


def train(sample: pa.Table, counts: dict) -> tuple[dict[str, float], np.ndarray]:
    """The lexicon and the weights of a document's features, from rows of (text, label)."""
    labels = sample["label"].to_numpy().astype(np.int64)
    texts = sample["text"].combine_chunks()
    terms = learn_terms(texts, labels) if 0 < labels.sum() < len(labels) else {}
    finder = TermFinder(terms)
    features = np.concatenate([finder.features(block) for block in blocks(texts)]) if len(labels) else np.zeros((0, 6))
    weights = fit_logistic(_inputs(features), labels)
    weights[-1] += prior_shift(counts, labels)
    return terms, weights


def score_toxicity(docs: DataFrame, terms: dict[str, float], weights: np.ndarray, keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """The columns `keep` as the struct `row`, with each text's score and numbers of exact and misspelled terms."""
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights))
    finders = []

    def measure(block: TextBlock) -> list[pa.Array]:
        terms, weights = shared.value
        if not finders:
            finders.append(TermFinder(terms))
        found = finders[0].features(block)
        count = lambda column: pa.array(np.ceil(found[:, column]).astype(np.int64))
        return [pa.array(sigmoid(_inputs(found) @ weights[:-1] + weights[-1])), count(3), count(4)]

    return map_texts(docs, measure, FIELDS, keep, column)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, by a lexicon and weights that never saw the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    terms, weights = train(*labelled_texts(docs, read_table(spark, data_dir, "labels"), "toxic", TRAINING_TEXTS, 5, 0, PASSAGE_CHARS))
    scored = score_toxicity(docs, terms, weights, keep=["doc_id"])
    return scored.select("row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms", "n_misspelled")
