"""Near-duplicate documents: one-permutation hashing, banded buckets, exact confirmation.

1. A document's word shingles are dealt to bins by one hash; each bin keeps its smallest value.
   Empty bins copy a filled one, chosen by a fixed random order of bins (optimal densification).
2. Bands of bins are bucket keys.  Each document of a bucket gets one edge, to the bucket's smallest
   id, so edges grow with the documents and never with their pairs.  Two documents that share a
   bucket are always in one component of these edges.
3. Inside each component the exact similarity of full shingle sets decides which documents are
   linked.  Components with much text are compared block by block, so no task holds a whole one.

Documents with equal shingle sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrays import mix, shingles, slabs
from propflow.llm.components import connected_components
from propflow.session import cut_lineage

WORDS = 5
BANDS, BAND_BINS = 32, 6
BINS = BANDS * BAND_BINS
BLOCK_BYTES = 16 << 20
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# For each bin, the order in which it looks for a filled one.
_ORDER = np.argsort(np.random.Generator(np.random.PCG64(7)).random((BINS, BINS)), axis=1)
_RANK = np.argsort(_ORDER, axis=1)


def bin_minima(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The densified sketch of each row's hashes; rows without hashes stay empty."""
    sketch = np.full(n_rows * BINS, _EMPTY)
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(sketch, rows * BINS + bins, hashes & np.uint64(0xFFFFFFFF))
    sketch = sketch.reshape(n_rows, BINS)
    filled = sketch != _EMPTY
    r, b = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in range(16):
        donor = _ORDER[b, step]
        found = filled[r, donor]
        sketch[r[found], b[found]] = sketch[r[found], donor[found]]
        r, b = r[~found], b[~found]
    for row in np.unique(r):  # few bins are filled: rank those alone
        own, empty = np.flatnonzero(filled[row]), b[r == row]
        sketch[row, empty] = sketch[row, own[_RANK[np.ix_(empty, own)].argmin(axis=1)]]
    return sketch


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketch), 1))
    for i in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, i::BAND_BINS])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, words in slabs(batch.column("text"), fold_case=True):
            hashes, rows = shingles(words, WORDS)
            keys = _band_keys(bin_minima(hashes, rows, hi - lo))
            sets = [np.unique(x) for x in np.split(hashes, np.searchsorted(rows, np.arange(1, hi - lo)))]
            sizes = np.array([len(x) for x in sets])
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, np.where(sizes > 0, BANDS, 0))), pa.int32()), pa.array(keys[sizes > 0].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), pa.array(sizes, pa.int64()), pa.array([blake2b(x, digest_size=16).digest() for x in sets], pa.binary()), bands], ["doc_id", "n_shingles", "set_id", "bands"])


def similar_pairs(hashes: np.ndarray, rows: np.ndarray, n_rows: int, percent: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect all rows whose sets have at least this similarity; no pair is superfluous.

    ``hashes`` are distinct within a row, and ``rows`` ascends.
    """
    bounds, size = np.searchsorted(rows, np.arange(n_rows + 1)), np.bincount(rows, minlength=n_rows)
    order = np.argsort(hashes, kind="stable")
    holders = rows[order]  # rows by hash
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    run = np.empty(len(hashes), np.int64)
    run[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
    length = np.diff(np.append(first, len(hashes)))
    group, pairs = np.arange(n_rows), []
    for i in range(1, n_rows):
        own = run[bounds[i] : bounds[i + 1]]
        own = own[length[own] > 1]
        n = length[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=n_rows)[:i]
        linked = np.flatnonzero((shared > 0) & (100 * shared >= percent * (size[i] + size[:i] - shared)))
        for g, j in zip(*np.unique(group[linked], return_index=True)):
            if g != group[i]:
                pairs.append((i, int(linked[j])))
                group[group == g] = group[i]
    return pairs


def _confirm(percent: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, hashes, rows = table.column("doc_id").to_numpy(), [], []
        for lo, _, words in slabs(table.column("text").combine_chunks(), fold_case=True):
            h, r = shingles(words, WORDS)
            for row in np.unique(r):
                hashes.append(np.unique(h[np.searchsorted(r, row) : np.searchsorted(r, row, "right")]))
                rows.append(np.full(len(hashes[-1]), lo + row))
        pairs = np.array(similar_pairs(np.concatenate(hashes), np.concatenate(rows), len(ids), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return links


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents linked by a shingle similarity of at least ``percent``, as components.

    Returns ``doc_id, n_shingles, component_id, kept`` per row: the size of its set of 5-word
    shingles (A-Z in lower case), the smallest id reachable over links, and whether that is its own.
    Texts of one to four words are one shingle.  Null, empty and blank texts have no shingle and no
    link.  Rows that share a ``doc_id`` count as one document; a null ``doc_id`` is never linked and
    always kept.  A pair at 85 percent shares no bucket with probability 3e-7, at 80 percent 6e-5.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(spark, docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    buckets = filled.join(nodes, (filled.set_id == nodes.set_id) & (filled.doc_id == nodes.node)).select("node", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).filter("centre < last")
    families = connected_components(spark, buckets.join(centres, "band").select("node", "centre"))

    families = families.union(families.select("component", "component").distinct())
    texts = docs.join(families.hint("merge"), F.col("doc_id") == F.col("node")).select("component", "doc_id", "text").dropDuplicates(["doc_id"])
    texts = cut_lineage(spark, texts, "families")
    blocks = texts.groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") > 1, F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own"))).otherwise(F.array(F.lit(0).cast("long"))))
    dealt = texts.join(blocks, "component").withColumn("own", own).withColumn("other", other)
    dealt = dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "text")
    links = dealt.groupBy("component", "i", "j").applyInArrow(_confirm(percent), "a long, b long")

    same_set = filled.join(nodes, "set_id").select("doc_id", "node")
    components = connected_components(spark, links.union(same_set))
    found = F.coalesce("component", "doc_id")
    return sketches.join(components, sketches.doc_id == components.node, "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept"))
