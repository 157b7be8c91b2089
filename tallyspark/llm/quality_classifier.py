"""Score texts for quality with word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed random pattern of a few
signed ones, and a word's vector is the sum of its neighbours' patterns over all texts. Words share
a fixed number of hashed rows, so the table's size does not depend on the corpus.
A text is described by the mean and spread of its words' vectors and the likeness of
neighbouring words; a network with one hidden layer learns labels from that, and
a temperature fitted on texts it was not trained on turns its output into probabilities.

Only the labelled sample for the network has a bound (``max_labelled``); vectors and scores
cover all texts. Defined results: null and empty texts get the score that the network gives
to a text without words; rows without a usable label are not learnt from; with no
labels at all every score is 0.5; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tallyspark.llm import arrays as A
from tallyspark.llm.tables import SCHEMA as TABLE_SCHEMA
from tallyspark.llm.tables import add_up, parts_of

ROWS, WIDTH, REACH = 1 << 15, 32, 2


def _row_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(ROWS)).astype(np.int64)


def add_neighbours(totals: np.ndarray, texts: A.Texts) -> None:
    """Add to each word's row the random patterns of the words up to ``REACH`` places away."""
    starts, ends, rows = A.spans(texts, A.SPACED_WORD)
    hashes = A.hash_spans(texts.data, starts, ends)
    word = _row_of(hashes)
    for shift in (20, 40):
        cell = ((hashes >> np.uint64(shift)) % np.uint64(WIDTH)).astype(np.int64)
        sign = ((hashes >> np.uint64(shift + 12)) & np.uint64(1)).astype(np.float32) * 2 - 1
        for gap in range(1, REACH + 1):
            near = rows[gap:] == rows[:-gap]
            for here, there in ((word[:-gap], slice(gap, None)), (word[gap:], slice(None, -gap))):
                at = (here * WIDTH + cell[there])[near]
                totals += np.bincount(at, sign[there][near], ROWS * WIDTH).astype(np.float32)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vectors of all hashed rows, each of length 1 (0 where no word fell)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ROWS * WIDTH, np.float32)
        for batch in batches:
            for part in A.texts_of(batch.column(0), 4 * A.SLICE_BYTES):
                add_neighbours(totals, part)
        yield parts_of(totals, TaskContext.get().partitionId(), 16)

    vectors = add_up(texts.select("text").mapInArrow(run, TABLE_SCHEMA), ROWS * WIDTH, "float32").reshape(ROWS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def describe(texts: A.Texts, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text."""
    n = len(texts)
    starts, ends, rows = A.spans(texts, A.SPACED_WORD)
    words = vectors[_row_of(A.hash_spans(texts.data, starts, ends))]
    count = A.per_row(rows, n)
    filled = np.flatnonzero(count)
    begin = (np.cumsum(count) - count)[filled]
    out = np.zeros((n, 2 * WIDTH + 2), np.float32)
    if len(filled):
        each = count[filled, None]
        mean = np.add.reduceat(words, begin) / each
        out[filled, :WIDTH] = mean
        out[filled, WIDTH:2 * WIDTH] = np.sqrt(np.maximum(np.add.reduceat(words * words, begin) / each - mean * mean, 0))
        alike = np.zeros(len(words), np.float32)
        alike[1:] = np.einsum("ij,ij->i", words[1:], words[:-1]) * (rows[1:] == rows[:-1])
        out[filled, -2] = np.add.reduceat(alike, begin) / count[filled]
    out[:, -1] = np.log1p(count)
    return out


@dataclass
class Network:
    """Two layers on standardised features, and the temperature of their output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def output(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(features) / self.temperature, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 3000, batch: int = 128,
        rate: float = 3e-3, decay: float = 1e-3, seed: int = 7) -> Network:
    """Train on four fifths of the rows by Adam; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    net = Network(features.mean(0), features.std(0) + 1e-3,
                  [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden),
                   rng.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1)])
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    x, y = (features - net.mean) / net.scale, labels[:, None]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights]
    for step in range(1, steps + 1):
        some = rng.choice(used, batch)
        w1, _, w2, _ = net.weights
        middle = np.tanh(x[some] @ w1 + net.weights[1])
        error = (1 / (1 + np.exp(-(middle @ w2 + net.weights[3]))) - y[some]) / batch
        back = error @ w2.T * (1 - middle ** 2)
        slopes = [x[some].T @ back + decay * w1, back.sum(0), middle.T @ error + decay * w2, error.sum(0)]
        for w, slope, m in zip(net.weights, slopes, moments):
            m[0] += 0.1 * (slope - m[0])
            m[1] += 0.001 * (slope ** 2 - m[1])
            w -= rate * (1 - step / (steps + 1)) * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        out, truth = net.output(features[held]), labels[held]
        loss = lambda t: np.mean(np.logaddexp(0, out / t) - truth * out / t)
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability of label 1. ``labels`` has ids
    and 0/1 labels to learn from; beyond ``max_labelled`` rows, those with the smallest
    hashes are used."""
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(word_vectors(texts))
    known = (labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label"))
             .where("labelled is not null and label in (0, 1)").orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.texts_of(batch.column(1)):
                rows = describe(part, shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)),
                                                  pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])

    # the bounded sample is small enough to send to every task
    sample = texts.join(F.broadcast(known), texts["id"] == known["labelled"]).select("label", "text")
    rows = sample.mapInArrow(features, "label double, features binary").collect()
    network = fit(np.stack([np.frombuffer(r.features, np.float32) for r in rows]).astype(float),
                  np.array([r.label for r in rows])) if rows else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.texts_of(batch.column(1)):
                score = network.score(describe(part, shared.value)) if network else np.full(len(part), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)),
                                                  pa.array(score.astype(float))], [id_col, "score"])

    return texts.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds
