"""Toxicity scores from a convolutional text classifier over hashed word embeddings.

Words are hashed into a fixed table of embeddings.  Filters over one, two and
three words slide along the text, each keeps its strongest response (max
pooling), and a logistic layer weighs them.  The network is small enough to be
trained by numpy on a bounded sample of labelled documents; scoring reads every
document once.  Scores are shifted by a threshold per language, fitted on
sample documents that the network was not trained on, so that 0.5 is the best
cut in each language.  The language is guessed from the text's function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.languages import FUNCTION_WORDS
from scrubkit.llm.staging import documents, fold
from scrubkit.llm.word_arrays import PUNCTUATION, slices, split_words

WIDTHS = (1, 2, 3)


def word_ids(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows (from 1) of the words of every text, and the bounds of the texts among them."""
    words = split_words(texts, PUNCTUATION)
    return (words.hashes() % np.uint64(buckets - 1)).astype(np.int32) + 1, words.first


@dataclass
class TextCnn:
    """The network; row 0 of ``embed`` stands for the empty places after a text."""

    buckets: int = 1 << 16
    size: int = 8
    filters: int = 8
    seed: int = 1
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1, np.float32))

    def __post_init__(self) -> None:
        draw = np.random.default_rng(self.seed)
        n = len(WIDTHS) * self.filters
        self.embed = draw.normal(0, 0.1, (self.buckets, self.size)).astype(np.float32)
        self.embed[0] = 0
        self.conv = [draw.normal(0, 0.3, (w, self.size, self.filters)).astype(np.float32) for w in WIDTHS]
        self.out, self.bias = draw.normal(0, 0.3, n).astype(np.float32), np.float32(-2)
        lists = [pa.array([" ".join(v.split())]) for v in FUNCTION_WORDS.values()]
        self.language_of = np.zeros(self.buckets, np.int8)
        for i, v in enumerate(lists, 1):
            self.language_of[word_ids(v, self.buckets)[0]] = i

    def pooled(self, ids: np.ndarray, first: np.ndarray, trace: bool = False):
        """Strongest response of every filter per text; with ``trace`` also where it lies in the padded ids."""
        pad = max(WIDTHS)
        sizes = np.diff(first) + pad
        begins = np.concatenate([[0], np.cumsum(sizes)])
        padded = np.zeros(begins[-1] + pad, np.int32)
        padded[np.arange(len(ids)) + np.repeat(pad * np.arange(len(sizes)), np.diff(first))] = ids
        n, vectors = begins[-1], self.embed[padded]
        best, places = [], []
        for conv in self.conv:
            z = sum(vectors[j:n + j] @ conv[j] for j in range(len(conv)))
            top = np.maximum.reduceat(z, begins[:-1]) if len(sizes) else np.zeros((0, self.filters), np.float32)
            best.append(top)
            if trace:
                row, col = np.nonzero(z == np.repeat(top, sizes, axis=0))
                doc = np.searchsorted(begins, row, "right") - 1
                place = np.zeros(top.shape, np.int64)
                place[doc[::-1], col[::-1]] = row[::-1]  # the first of equal responses
                places.append(place)
        return (np.maximum(np.hstack(best), 0), places, padded) if trace else np.maximum(np.hstack(best), 0)

    def languages(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Index into ``FUNCTION_WORDS`` plus one of each text's likeliest language; 0 when none of the words occur."""
        counts = np.zeros((len(first) - 1, len(self.thresholds)), np.int64)
        np.add.at(counts, (np.repeat(np.arange(len(first) - 1), np.diff(first)), self.language_of[ids]), 1)
        counts[:, 0] = 0
        return counts.argmax(axis=1)

    def scores(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        z = self.pooled(ids, first) @ self.out + self.bias - self.thresholds[self.languages(ids, first)]
        return 1 / (1 + np.exp(-z.astype(np.float64)))

    def start_from_counts(self, texts: list[np.ndarray], labels: np.ndarray, least: int = 4) -> np.ndarray:
        """Let the first coordinate of a word say how much likelier it is in texts with label 1; returns the usable rows.

        Words in fewer than ``least`` texts would only be learnt by heart. They, and words never seen, stay at zero.
        """
        seen = np.zeros((2, self.buckets))
        for ids, y in zip(texts, labels):
            seen[int(y), np.unique(ids)] += 1
        share = max(labels.mean(), 1e-3)
        prior = 10.0
        odds = np.log((seen[1] + prior * share) / (seen.sum(axis=0) + prior) / share)
        usable = seen.sum(axis=0) >= least
        usable[0] = False
        self.embed[:, 0] = np.maximum(odds, 0)
        self.embed[~usable] = 0
        return usable

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 5, batch: int = 32, rate: float = 0.015) -> None:
        """Adagrad on the logistic loss; every parameter has its own step size."""
        usable = self.start_from_counts(texts, labels)
        params = [self.embed, *self.conv, self.out]
        squares = [np.full(p.shape, 1e-3, np.float32) for p in params]
        square_bias, draw = 1e-3, np.random.default_rng(self.seed)

        def step(k: int, grad: np.ndarray, rows=slice(None)) -> None:
            squares[k][rows] += grad * grad
            params[k][rows] -= rate * grad / np.sqrt(squares[k][rows])

        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                part = order[at:at + batch]
                ids = np.concatenate([texts[i] for i in part])
                first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in part])])
                pooled, places, padded = self.pooled(ids, first, trace=True)
                error = (1 / (1 + np.exp(-(pooled @ self.out + self.bias))) - labels[part]) / len(part)
                back = np.outer(error, self.out) * (pooled > 0)
                touched, grads = [], []
                for i, (conv, place) in enumerate(zip(list(self.conv), places)):
                    g = back[:, i * self.filters:(i + 1) * self.filters]
                    grad = np.zeros_like(conv)
                    for j in range(len(conv)):
                        rows = padded[place + j]
                        grad[j] = np.einsum("dfe,df->ef", self.embed[rows], g)
                        touched.append(rows.ravel())
                        grads.append((g[:, :, None] * conv[j].T[None]).reshape(-1, self.size))
                    step(1 + i, grad)
                rows, where = np.unique(np.concatenate(touched), return_inverse=True)
                grad = np.zeros((len(rows), self.size), np.float32)
                np.add.at(grad, where, np.concatenate(grads))
                step(0, grad[usable[rows]], rows[usable[rows]])
                step(len(params) - 1, error @ pooled)
                square_bias += error.sum() ** 2
                self.bias -= np.float32(rate * error.sum() / np.sqrt(square_bias))

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray, least: int = 20) -> None:
        """Set each language's threshold to the cut with the fewest errors; with under ``least`` positives the common cut holds."""
        if not len(texts):
            return
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        ids = np.concatenate(texts)
        z, language = self.pooled(ids, first) @ self.out + self.bias, self.languages(ids, first)

        def best_cut(z: np.ndarray, y: np.ndarray) -> float:
            order = np.argsort(-z)
            errors = y.sum() + np.concatenate([[0], np.cumsum(1 - 2 * y[order])])
            edges = np.concatenate([[z[order[0]] + 1], (z[order][:-1] + z[order][1:]) / 2, [z[order[-1]] - 1]])
            return float(np.mean(edges[errors == errors.min()]))

        self.thresholds[:] = best_cut(z, labels) if 0 < labels.sum() < len(labels) else 0
        for i in range(1, len(self.thresholds)):
            own = language == i
            if labels[own].sum() >= least:
                self.thresholds[i] = best_cut(z[own], labels[own])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, buckets: int, id_col: str = "doc_id",
                    text: str = "text") -> tuple[list[np.ndarray], np.ndarray]:
    """Word ids and labels of at most ``most`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isNotNull()).select(id_col, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(most))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(0)):
                found, first = word_ids(batch.column(0)[i:j], buckets)
                rows = [found[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)[i:j]], ["ids", "label"])

    rows = (docs.select(id_col, text).join(F.broadcast(chosen), id_col)  # at most `most` ids
            .select(text, "_label").mapInArrow(ids, "ids binary, label int").toArrow())
    return [np.frombuffer(x.as_py(), np.int32) for x in rows["ids"]], rows["label"].to_numpy().astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 10_000, **shape: int) -> TextCnn:
    """A network fitted on at most ``most`` labelled documents; a fifth of them serves to set the thresholds.

    Without any labelled document the network stays as drawn and finds nothing.
    """
    model = TextCnn(**shape)
    texts, y = labelled_sample(docs, labels, label, most, model.buckets)
    held = np.arange(len(texts)) % 5 == 4
    if len(texts):
        model.train([t for t, h in zip(texts, held) if not h], y[~held])
        model.calibrate([t for t, h in zip(texts, held) if h], y[held])
    else:
        model.out[:] = 0
    return model


def score(docs: DataFrame, model: TextCnn, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for i, j in slices(batch.column(1)):
                found = net.scores(*word_ids(batch.column(1)[i:j], net.buckets))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(found, pa.float64())], ["doc_id", "score"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"doc_id {key}, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; each fifth id (by checksum) is held out from learning."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(fold(F.col("doc_id")) != 0)
    return score(docs, fit(docs, labels)).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
