"""Quality scores: random-indexing word vectors, pooled per document, and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from propflow.llm.arrays import PIECES, Words, slabs
from propflow.llm.fitting import sample_texts

# Labelled documents that vectors and network are fitted on, at most.
FIT_DOCUMENTS = 8_000
VOCABULARY, SIZE, REACH = 20_000, 32, 2
HIDDEN, EPOCHS, RATE = 32, 60, 0.003


def index_vectors(hashes: np.ndarray) -> np.ndarray:
    """The fixed sparse vector of each word: four entries of 1 or -1, at places its hash gives."""
    out = np.zeros((len(hashes), SIZE), np.float32)
    for i in range(4):
        bits = (hashes >> np.uint64(16 * i)).astype(np.int64)
        out[np.arange(len(hashes)), bits % SIZE] += np.where(bits >> 8 & 1, 1, -1)
    return out


class WordVectors:
    """Sums of the index vectors of a word's neighbours; rare words share one vector."""

    def __init__(self, texts: pa.Array):
        slabs_ = [w for _, _, w in slabs(texts, classes=PIECES)]
        hashes = np.concatenate([w.hashes for w in slabs_] or [np.empty(0, np.uint64)])
        words, counts = np.unique(hashes, return_counts=True)
        self.words = np.sort(words[np.argsort(-counts, kind="stable")][:VOCABULARY])
        sums = np.zeros((len(self.words) + 1, SIZE))
        for w in slabs_:
            at, rows, vectors = self.find(w.hashes), w.rows(), index_vectors(w.hashes)
            for reach in range(1, REACH + 1):
                near = rows[reach:] == rows[:-reach]
                for own, other in ((at[reach:][near], vectors[:-reach][near]), (at[:-reach][near], vectors[reach:][near])):
                    for i in range(SIZE):
                        sums[:, i] += np.bincount(own, other[:, i], len(sums))
        self.vectors = (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def pool(self, words: Words) -> np.ndarray:
        """Mean and spread of each document's word vectors, the share of words that repeat the one before,
        and the length; zero without words."""
        out = np.zeros((len(words.counts), 2 * SIZE + 2), np.float32)
        full = np.flatnonzero(words.counts)
        if len(full):
            vectors, n = self.vectors[self.find(words.hashes)], words.counts[full, None]
            mean = np.add.reduceat(vectors, words.bounds[full], axis=0) / n
            square = np.add.reduceat(vectors * vectors, words.bounds[full], axis=0) / n
            same = np.append(False, words.hashes[1:] == words.hashes[:-1]).astype(np.float32)
            repeated = np.add.reduceat(same, words.bounds[full])[:, None] / n
            out[full] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0)), repeated, np.log1p(n)], axis=1)
        return out


class Network:
    """Two layers, fitted by Adam; one temperature, fitted on other rows, makes the scores probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 1):
        random = np.random.Generator(np.random.PCG64(seed))
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x, held = (x - self.mean) / self.scale, np.arange(len(x)) % 5 == 0
        p = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(v) for v in p], [np.zeros_like(v) for v in p], 0
        fit = np.flatnonzero(~held) if (~held).any() else np.arange(len(x))
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
                a, step = x[rows], step + 1
                h = np.maximum(a @ p[0] + p[1], 0)
                error = (1 / (1 + np.exp(-(h @ p[2] + p[3]))) - y[rows]) / len(rows)
                back = np.outer(error, p[2]) * (h > 0)
                for i, g in enumerate([a.T @ back + 1e-4 * p[0], back.sum(0), h.T @ error, error.sum(keepdims=True)]):
                    first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
                    p[i] = p[i] - RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        self.weights = p
        logits, temperatures = self._logits(x[held]), np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, np.where(y[held] > 0, -1, 1) * logits / t).mean() for t in temperatures]
        self.temperature = temperatures[int(np.argmin(losses))]

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.weights[0] + self.weights[1], 0) @ self.weights[2] + self.weights[3]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits((x - self.mean) / self.scale) / self.temperature, -30, 30)))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that a document is good: ``doc_id, score`` per row.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; at most 8,000 labelled documents are fitted on, and
    every whole text is scored.  Null and empty texts get the score of a text without words.  Without
    labelled documents every score is 0.5.
    """
    rows = sample_texts(docs, labels, FIT_DOCUMENTS)
    if not len(rows):
        model = None
    else:
        texts, y = rows["text"].chunk(0), rows["label"].to_numpy().astype(float)
        vectors = WordVectors(texts)
        model = vectors, Network(np.concatenate([vectors.pool(w) for _, _, w in slabs(texts, classes=PIECES)]), y)
    sent = spark.sparkContext.broadcast(model)  # at most VOCABULARY vectors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.full(batch.num_rows, 0.5)]
            if sent.value:
                vectors, network = sent.value
                scores = [network.predict(vectors.pool(w)) for _, _, w in slabs(batch.column("text"), classes=PIECES)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores or [np.empty(0)]), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
