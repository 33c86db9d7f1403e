"""Quality classifier: a small convolutional network over the bytes of a document.

Learned filters look at four neighbouring bytes. Each filter's strongest response is
taken over overlapping chunks that cover the whole document; a hidden layer judges
each chunk, and the mean over all chunks gives one probability. Chunks of varied prose
wake many filters, repeated or symbol-ridden ones only a few.

Null and empty texts are one empty chunk and get a score like any other. Texts of any
length are read in slices, so memory stays bounded. Repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ornispark.llm.learning import held_out, labelled_texts, prior_shift, sigmoid
from ornispark.llm.texts import TextBlock, map_texts
from ornispark.sources.tables import read_table

WIDTH = 4
#: A chunk is two neighbouring cells, so chunks overlap by half.
CELL_BYTES = 128
#: Labelled documents of each class that the network is trained on.
TRAINING_TEXTS = 5000
#: Of longer training documents, a passage of this length is gathered, so that the driver's memory has a bound.
PASSAGE_CHARS = 32_768
KEEP_FROM = 0.3


@dataclass
class Network:
    """filters: WIDTH x 256 bytes x filters; hidden: filters x units; out: units; bias and shift of the result."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _chunks(texts: list[bytes], count: int, random: np.random.Generator) -> np.ndarray:
    """`count` random chunks of each text, from anywhere in it, padded with zeros."""
    size = 2 * CELL_BYTES
    found = np.zeros((len(texts), count, size + WIDTH - 1), np.uint8)
    for i, text in enumerate(texts):
        cells = max(1, -(-len(text) // CELL_BYTES))
        for j, cell in enumerate(random.integers(0, max(1, cells - 1), count)):
            part = text[cell * CELL_BYTES:cell * CELL_BYTES + size + WIDTH - 1]
            found[i, j, :len(part)] = np.frombuffer(part, np.uint8)
    return found


def _excerpts(texts: list[bytes], share: float, random: np.random.Generator) -> list[bytes]:
    """The texts, a share of them cut down to a few words, so that short texts are judged by what they hold."""
    cut = []
    for text, short in zip(texts, random.random(len(texts)) < share):
        if short:
            at = text.find(b" ", int(random.integers(0, max(1, len(text) - 100)))) + 1
            text = text[at:at + int(random.integers(4, 120))]
        cut.append(text)
    return cut


def train(texts: pa.ChunkedArray, labels: np.ndarray, filters: int = 16, units: int = 16, steps: int = 1500, batch: int = 64, chunks: int = 4, seed: int = 3) -> Network:
    """Fits the network by gradient descent; each step reads random chunks and short excerpts of random documents."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, (WIDTH, 256, filters)), random.normal(0, filters**-0.5, (filters, units)), np.zeros(units), random.normal(0, units**-0.5, units), np.zeros(1)]
    weights = [w.astype(np.float32) for w in weights]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    size = 2 * CELL_BYTES
    for step in range(1, steps + 1):
        pick = random.integers(0, len(texts), batch)
        data = _chunks(_excerpts([texts[i].as_buffer().to_pybytes() for i in pick.tolist()], 0.2, random), chunks, random).reshape(batch * chunks, -1)
        bank, hidden, hidden_bias, out, bias = weights
        response = sum(bank[k][data[:, k:k + size]] for k in range(WIDTH))
        place = response.argmax(axis=1)
        pooled = np.take_along_axis(response, place[:, None], 1)[:, 0]
        units_on = np.tanh(pooled @ hidden + hidden_bias)
        mean = units_on.reshape(batch, chunks, -1).mean(axis=1)
        error = (sigmoid(mean @ out + bias) - labels[pick]).astype(np.float32) / batch

        to_units = np.repeat(error[:, None] * out / chunks, chunks, axis=0) * (1 - units_on**2)
        to_pooled = to_units @ hidden.T
        to_bank = np.zeros_like(bank)
        rows, columns = np.arange(len(data))[:, None], np.arange(bank.shape[2])
        for k in range(WIDTH):
            np.add.at(to_bank[k], (data[rows, place + k], columns), to_pooled)
        slopes = [to_bank, pooled.T @ to_units, to_units.sum(axis=0), mean.T @ error, error.sum(keepdims=True)]
        rate = 0.02 * (1 - step / (steps + 1))
        for w, slope, m, s in zip(weights, slopes, means, squares):
            slope = slope + 1e-5 * w
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return Network(*weights)


def pair_tables(network: Network) -> tuple[np.ndarray, np.ndarray]:
    """The filters' responses to the first and the last two bytes, by pair of bytes."""
    first, second, third, fourth = network.filters
    join = lambda a, b: (a[:, None] + b[None, :]).reshape(1 << 16, -1)
    return join(first, second), join(third, fourth)


def score(block: TextBlock, network: Network, tables: tuple[np.ndarray, np.ndarray], cells_at_once: int = 2048) -> np.ndarray:
    """The probability of label 1 for each document."""
    lengths = block.lengths()
    padded = np.zeros(len(block.data) + WIDTH * (len(block) + 1), np.uint8)
    begins = block.offsets[:-1] + WIDTH * np.arange(len(block))
    padded[np.arange(len(block.data)) + np.repeat(WIDTH * np.arange(len(block)), lengths)] = block.data
    pairs = (padded[:-1].astype(np.uint16) << np.uint16(8)) | padded[1:]

    cells = np.maximum(1, -(-lengths // CELL_BYTES))
    first = np.cumsum(cells) - cells
    place = np.arange(cells.sum()) - np.repeat(first, cells)
    starts = np.repeat(begins, cells) + place * CELL_BYTES
    ends = np.minimum(starts + CELL_BYTES, np.repeat(begins + np.maximum(lengths, 1), cells))
    strongest = np.empty((len(starts), network.filters.shape[2]), np.float32)
    for a in range(0, len(starts), cells_at_once):
        begin, end = starts[a:a + cells_at_once], ends[a:a + cells_at_once]
        response = tables[0][pairs[begin[0]:end[-1] + 1]]
        response += tables[1][pairs[begin[0] + 2:end[-1] + 3]]
        edges = np.column_stack([begin, end]).ravel() - begin[0]
        strongest[a:a + cells_at_once] = np.maximum.reduceat(response, edges, axis=0)[::2]

    chunk = strongest.copy()
    joined = np.flatnonzero(place[1:] > 0)  # a cell and the next one of the same document
    chunk[joined] = np.maximum(strongest[joined], strongest[joined + 1])
    units = np.tanh(chunk @ network.hidden + network.hidden_bias)
    last = (place == np.repeat(cells, cells) - 1) & (np.repeat(cells, cells) > 1)  # already part of the chunk before
    units[last] = 0
    mean = np.add.reduceat(units, first, axis=0) / np.maximum(1, cells - 1)[:, None]
    return sigmoid((mean @ network.out + network.bias).astype(np.float64))


FIELDS = [StructField("score", DoubleType())]


def score_documents(docs: DataFrame, network: Network, keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """The columns `keep` as the struct `row`, and the `score` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(network).values()))
    tables = []

    def measure(block: TextBlock) -> list[pa.Array]:
        network = Network(*shared.value)
        if not tables:
            tables.extend(pair_tables(network))
        return [pa.array(score(block, network, tables))]

    return map_texts(docs, measure, FIELDS, keep, column, block_bytes=1 << 20)


def learned_network(docs: DataFrame, labels: DataFrame) -> Network:
    """A network trained on labelled documents outside the held-out fold.

    Without labels of both kinds every text scores their share.
    """
    sample, counts = labelled_texts(docs, labels, "quality", TRAINING_TEXTS, 5, 0, PASSAGE_CHARS)
    targets = sample["label"].to_numpy()
    if len(set(targets.tolist())) < 2:
        zeros = [np.zeros(shape, np.float32) for shape in ((WIDTH, 256, 1), (1, 1), 1, 1)]
        return Network(*zeros, np.array([prior_shift(counts, np.zeros(0))], np.float32))
    network = train(sample["text"], targets)
    network.bias = network.bias + np.float32(prior_shift(counts, targets))
    return network


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a network that never saw the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, learned_network(docs, read_table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select("row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network doesn't reject, with all their columns."""
    return score_documents(docs, learned_network(docs, labels)).where(F.col("score") >= KEEP_FROM).select("row.*")
