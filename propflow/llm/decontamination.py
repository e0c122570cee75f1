"""Benchmark passages inside documents, by MinHash containment search over size partitions.

A short item resembles a long document too little for MinHash.  So items are partitioned by size,
and for each partition a document is a row of overlapping windows, each two blocks long, where a
block has as many shingles as the partition's largest item.  An item's passage then lies in one window and
makes up a good part of it.  An item and a window that agree in one of ``HASHES`` minima are a candidate;
the exact containment of the item's shingles in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrays import shingles, slabs

WORDS = 5
HASHES = 64
# Items that are searched for at once; a larger benchmark takes more passes over the documents.
ITEMS_AT_ONCE = 50_000
_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per hash function, the smallest value of each run of shingles."""
    low = hashes.astype(np.uint32)
    return np.stack([np.minimum.reduceat((low ^ m) * f, starts) for m, f in zip(_MASKS, _FACTORS)])


def _blocks(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every block of ``size`` entries, cut anew in each document, and its document."""
    blocks = -(-counts // size)
    doc = np.repeat(np.arange(len(counts)), blocks)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return (np.cumsum(counts) - counts)[doc] + place * size, doc


class Items:
    """Benchmark items, partitioned by the power of two that their number of shingles reaches."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids, self.sets = [], []
        for lo, hi, words in slabs(texts, fold_case=True):
            hashes, rows = shingles(words, WORDS)
            for i in np.flatnonzero(words.counts >= WORDS):
                self.ids.append(int(ids[lo + i]))
                self.sets.append(np.unique(hashes[rows == i]))
        levels = np.array([(len(s) - 1).bit_length() for s in self.sets], int)
        self.partitions = {}
        for level in np.unique(levels):
            own = np.flatnonzero(levels == level)
            minima = _minima(np.concatenate([self.sets[i] for i in own]), np.cumsum([0] + [len(self.sets[i]) for i in own[:-1]]))
            order = np.argsort(minima, axis=1)
            known = np.zeros(1 << 22, bool)  # of the minima's upper bits, to pass over most windows at once
            known[minima >> 10] = True
            self.partitions[int(level)] = own, np.take_along_axis(minima, order, 1), order, known

    def candidates(self, hashes: np.ndarray, counts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (document, item) that agree in a minimum; ``hashes`` are grouped by document."""
        pairs: set[tuple[int, int]] = set()
        minima = None
        for level, (own, known_minima, order, known) in self.partitions.items():
            if minima is None:
                starts, doc = _blocks(counts, 1 << level)
                minima = _minima(hashes, starts)
            else:  # larger blocks are made of the smaller ones
                starts, owner = _blocks(np.bincount(doc, minlength=len(counts)), 1 << (level - last))
                minima, doc = np.minimum.reduceat(minima, starts, axis=1), owner
            last = level
            windows = minima.copy()
            np.minimum(minima[:, :-1], minima[:, 1:], out=windows[:, :-1], where=doc[:-1] == doc[1:])
            k, w = np.nonzero(known[windows >> 10])
            for f in np.unique(k):
                at, values = w[k == f], windows[f, w[k == f]]
                lo, hi = np.searchsorted(known_minima[f], values, "left"), np.searchsorted(known_minima[f], values, "right")
                for i in np.flatnonzero(hi > lo):
                    pairs.update((int(doc[at[i]]), int(own[j])) for j in order[f, lo[i] : hi[i]])
        return pairs


def find_benchmark_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that contain at least ``percent`` of an item's distinct 5-word shingles.

    Returns ``doc_id, item_id, n_shingles, n_found``, a row per document row and item.  A-Z counts as
    lower case.  Null texts and items of fewer than five words contain and match nothing, and so do
    rows without an id.  Of items contained in one passage, one in 10**5 is missed at 80 percent, and
    practically none at 100.  The benchmark goes to the tasks in slices of 50,000 items.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().dropDuplicates()
    slices = max(1, -(-items.count() // ITEMS_AT_ONCE))
    docs = docs.select("doc_id", "text").dropna()
    found = None
    for n in range(slices):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == n).toPandas()
        wanted = spark.sparkContext.broadcast(Items(rows["item_id"].to_numpy(), pa.array(rows["text"], pa.string())))
        part = docs.mapInArrow(_search(wanted, percent), "doc_id long, item_id long, n_shingles long, n_found long")
        found = part if found is None else found.union(part)
    return found


def _search(wanted, percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = wanted.value
        for batch in batches:
            ids, out = batch.column("doc_id").to_numpy(), []
            for lo, hi, words in slabs(batch.column("text"), fold_case=True):
                hashes, rows = shingles(words, WORDS)
                bounds = np.searchsorted(rows, np.arange(hi - lo + 1))
                for doc, item in sorted(items.candidates(hashes, np.diff(bounds))) if len(hashes) else ():
                    shared = int(np.isin(items.sets[item], hashes[bounds[doc] : bounds[doc + 1]]).sum())
                    if 100 * shared >= percent * len(items.sets[item]):
                        out.append((int(ids[lo + doc]), items.ids[item], len(items.sets[item]), shared))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], ["doc_id", "item_id", "n_shingles", "n_found"])

    return search
