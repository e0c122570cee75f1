"""Language of texts by a linear-chain conditional random field over their words.

Each word of a text has a language.  Its features are character trigrams (those at its edges are its
affixes), longer affixes and the word itself; learned transitions make neighbours agree, so a text may
switch languages.  Forward-backward gives each word's probabilities, and their mean the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrays import Words, row_ranges, slabs
from propflow.llm.fitting import sample_texts

# Labelled documents that the field is fitted on, at most.
FIT_DOCUMENTS = 500
UNKNOWN = "und"
SLOTS = 1 << 17
# Words of a training chain, made of runs from different documents, and of each such run.
CHAIN, RUN = 64, 16
STEPS, RATE = 20, 0.2
CHAINS_BYTES = 8 << 20


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the trigrams around every byte of the words, and of the three features of a whole word."""
    data = words.data.astype(np.uint32)
    data = np.where((data >= 65) & (data < 91), data + 32, data)
    inside = np.zeros(len(data) + 2, np.uint32)
    at = np.repeat(words.starts - np.cumsum(words.ends - words.starts) + (words.ends - words.starts), words.ends - words.starts)
    at = at + np.arange(len(at))
    inside[at + 1] = data[at]
    edge = np.zeros(len(data) + 1, bool)
    edge[words.starts], edge[words.ends] = True, True
    before, after = np.where(edge[at], 0, inside[at]), np.where(edge[at + 1], 0, inside[at + 2])
    trigrams = (before << np.uint32(16) | inside[at + 1] << np.uint32(8) | after) * np.uint32(2654435769) >> np.uint32(15)
    spread = lambda x, seed: (x * np.uint32(2654435769) + np.uint32(seed)) * np.uint32(2246822519) >> np.uint32(15)
    long_ = words.ends - words.starts >= 4
    four = lambda i: sum(np.where(long_, data[np.minimum(i + k, len(data) - 1)], 0).astype(np.uint32) << np.uint32(8 * k) for k in range(4))
    whole = np.stack([spread(four(words.starts), 1), spread(four(np.maximum(words.ends - 4, 0)), 2), (words.hashes >> np.uint64(47)).astype(np.uint32)])
    return trigrams, whole


def forward_backward(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's probabilities in chains of ``counts`` words that follow one another in ``scores``.

    All chains take a step together; they are sorted by length, so only those that go on take part.
    """
    order = np.argsort(-counts, kind="stable")
    first, length = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, moves = np.empty_like(local), np.exp(moves - moves.max()).astype(local.dtype)
    for t, n in enumerate(alive):
        at = first[:n] + t
        state = local[at] if t == 0 else (state[:n] @ moves) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    back = np.ones((len(counts), scores.shape[1]), local.dtype)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        state = (back[: alive[t]] * local[at]) @ moves.T
        ahead[at - 1] *= state
        back[: alive[t]] = state / state.sum(axis=1, keepdims=True)
    return ahead / ahead.sum(axis=1, keepdims=True)


class Field:
    """The fitted weights of features and transitions."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.languages, y = np.unique(labels, return_inverse=True)
        n = len(self.languages)
        trigrams, whole, sizes, gold = [], [], [], []
        for lo, hi, words in slabs(texts, fold_case=True):
            t, w = _slots(words)
            trigrams.append(t)
            whole.append(w)
            sizes.append(words.ends - words.starts)
            gold.append(y[lo:hi][words.rows()])
        trigrams, whole, sizes, gold = np.concatenate(trigrams), np.concatenate(whole, axis=1), np.concatenate(sizes), np.concatenate(gold)
        # Chains of runs from random places, so that languages switch within a chain.
        runs = len(gold) // RUN
        places = np.random.Generator(np.random.PCG64(3)).permutation(runs)[: runs - runs % (CHAIN // RUN)]
        chain = (places[:, None] * RUN + np.arange(RUN)).ravel()
        counts, truth = np.full(len(chain) // CHAIN, CHAIN), np.eye(n, dtype=np.float32)[gold[chain]]
        self.weights, self.moves = np.zeros((SLOTS, n), np.float32), np.zeros((n, n))
        squares = np.full((SLOTS, n), 1e-6)
        inner = np.arange(len(chain)) % CHAIN > 0
        pairs = np.bincount(gold[chain][np.flatnonzero(inner) - 1] * n + gold[chain][inner], minlength=n * n).reshape(n, n)
        starts, spans = np.cumsum(sizes) - sizes, sizes
        for _ in range(STEPS if len(chain) else 0):
            scores = self._scores(trigrams, whole, starts)[chain]
            given = forward_backward(scores, counts, self.moves)
            wrong = np.zeros((len(gold), n), np.float32)
            wrong[chain] = truth - given
            for i in range(n):
                g = np.bincount(trigrams, np.repeat(wrong[:, i], spans), SLOTS)
                for w in whole:
                    g += np.bincount(w, wrong[:, i], SLOTS)
                squares[:, i] += g * g
                self.weights[:, i] += RATE * g / np.sqrt(squares[:, i])
            expected = given[np.flatnonzero(inner) - 1].T @ given[inner]
            self.moves += 2.0 * (pairs - expected) / len(chain)

    def _scores(self, trigrams: np.ndarray, whole: np.ndarray, starts: np.ndarray) -> np.ndarray:
        scores = sum(self.weights[w] for w in whole)
        return scores + np.add.reduceat(self.weights[trigrams], starts, axis=0) if len(starts) else scores

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language number and its mean probability over the text's words."""
        scores, counts = [], []
        for _, _, words in slabs(texts, fold_case=True):
            sizes = words.ends - words.starts
            scores.append(self._scores(*_slots(words), np.cumsum(sizes) - sizes))
            counts.append(words.counts)
        counts = np.concatenate(counts)
        mean, full = np.zeros((len(counts), len(self.languages))), np.flatnonzero(counts)
        if len(full):
            given = forward_backward(np.concatenate(scores), counts, self.moves)
            mean[full] = np.add.reduceat(given, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64) / counts[full, None]
        return mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)


def identify_languages(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score`` per row.

    ``labels`` has ``doc_id`` and ``label``; at most 500 labelled documents are fitted on, as many of
    each language as there are, up to an equal share.  A text that is null or has no letter is ``und`` with score 0, and so is every text if there are no labels.
    """
    rows = sample_texts(docs, labels, FIT_DOCUMENTS, even=True)
    sent = spark.sparkContext.broadcast(Field(rows["text"].chunk(0), np.array(rows["label"].to_pylist())) if len(rows) else None)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_ranges(batch.column("text"), CHAINS_BYTES):
                part = batch.slice(lo, hi - lo)
                known = np.array(part.column("lettered").to_pylist(), bool) & (sent.value is not None)
                names, scores = np.full(hi - lo, UNKNOWN, object), np.zeros(hi - lo)
                if known.any():
                    best, given = sent.value.label(part.column("text"))
                    names[known], scores[known] = sent.value.languages[best[known]], given[known]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names.tolist(), pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(label, "doc_id long, lang_pred string, score double")
