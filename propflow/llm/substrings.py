"""Removal of passages that occur earlier in the corpus, found through difference-cover anchors.

A window is ``WINDOW`` consecutive words of a document.  Positions whose remainder by ``PERIOD`` is in
``COVER`` are anchors: for any two positions, some common shift below ``PERIOD`` makes both anchors.  So
two equal windows always contain a pair of equal, aligned anchor runs of ``RUN`` words.

1. Only anchor runs are hashed and dealt out by hash; those that occur once are forgotten.
2. An anchor run that repeats is extended to all windows that contain it.  The first occurrence of each
   such window stays; words under any other one go.

Hashes travel packed in arrays, one row per task and hash range.  Repeats within an array are settled
before it leaves, so a passage in a third of all documents adds one entry per array, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrays import Words, row_ranges, slabs

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
RUN = WINDOW - PERIOD + 1
# Text whose hashes are packed together, and text of the whole corpus per range of hashes or bucket of documents.
PACKED_BYTES, PART_BYTES = 16 << 20, 16 << 20
PACKED = pa.schema({"part": pa.int32(), "hashes": pa.binary(), "docs": pa.binary(), "positions": pa.binary()})
PACKED_SQL = "part int, hashes binary, docs binary, positions binary"
NO_ID = -(2**63)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_PRIME, _FACTOR = 2**31 - 1, 1_103_515_245


def _positions(values: np.ndarray) -> bytes:
    """32-bit numbers with equal bytes together, which a shuffle compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _read(rows: list[dict], hash_kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, documents and positions of packed rows."""
    join = lambda arrays, kind: np.concatenate([np.empty(0, kind), *arrays])
    planes = (np.frombuffer(r["positions"], np.uint8).reshape(4, -1) for r in rows)
    return (join((np.frombuffer(r["hashes"] or b"", hash_kind) for r in rows), hash_kind), join((np.frombuffer(r["docs"], np.int64) for r in rows), np.int64),
            join((np.ascontiguousarray(x.T).view("<u4").ravel() for x in planes), np.uint32))


def _pack(part: np.ndarray, docs: np.ndarray, positions: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per part."""
    order = np.argsort(part, kind="stable")
    rows = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
    columns = [[int(part[x[0]]) for x in rows], [None if hashes is None else hashes[x].tobytes() for x in rows], [docs[x].tobytes() for x in rows], [_positions(positions[x]) for x in rows]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACKED.types)], schema=PACKED)


class _Found:
    """Runs of words: hash, document and position of each."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray, positions: np.ndarray):
        self.hashes, self.docs, self.positions = hashes, docs, positions
        order = np.lexsort((positions, docs, hashes)) if len(hashes) else np.empty(0, np.int64)
        first = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
        start = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        self.first = np.zeros(len(hashes), bool)
        self.first[order[first]] = True
        self.later = np.empty(len(hashes), bool)
        self.later[order] = (docs[order] != docs[start]) | (positions[order] != positions[start])
        self.repeated = self.later.copy()
        self.repeated[start[self.later[order]]] = True

    def packed(self, parts: int, settled: np.ndarray, kind: type) -> Iterator[pa.RecordBatch]:
        """First occurrences by hash range; then, without hashes, the settled ones, which only pass through."""
        part = ((self.hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
        yield _pack(part[self.first], self.docs[self.first], self.positions[self.first], self.hashes[self.first].astype(kind))
        yield _pack(part[settled], self.docs[settled], self.positions[settled])


def _settle(which: str, parts: int, kind: type):
    """A function that finds the repeated (or only the later) entries of one hash range, by bucket of documents."""

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        found = _Found(*_read([r for r in rows if r["hashes"] is not None], kind))
        _, docs, positions = _read([r for r in rows if r["hashes"] is None])
        chosen = getattr(found, which)
        docs, positions = np.concatenate([found.docs[chosen], docs]), np.concatenate([found.positions[chosen], positions])
        return pa.Table.from_batches([_pack((docs % _PRIME * _FACTOR % _PRIME % parts).astype(np.int32), docs, positions)])

    return settle


def _bucket(parts: int) -> Column:
    """The bucket of a document, as ``_settle`` computes it."""
    key = F.coalesce("doc_id", F.lit(0))
    return F.pmod(F.pmod(key, F.lit(_PRIME)) * _FACTOR % _PRIME, F.lit(parts)).cast("int").alias("part")


def _marked(ids: np.ndarray, words: Words, docs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Numbers of the words that the found positions of these documents mean; ``docs`` ascends."""
    lo, hi = np.searchsorted(docs, ids, "left"), np.searchsorted(docs, ids, "right")
    n = hi - lo
    at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
    return positions[at] + np.repeat(words.bounds[:-1], n)


def _under(starts: np.ndarray, before: int, after: int, words: Words) -> np.ndarray:
    """Which words lie from ``before`` words before a start up to ``after`` words behind it, in any document."""
    change = np.bincount(np.maximum(starts - before, 0), minlength=len(words.starts) + 1)[: len(words.starts) + 1]
    return np.cumsum(change - np.bincount(np.minimum(starts + after, len(words.starts)), minlength=len(words.starts) + 1))[:-1] > 0


def _anchors(words: Words) -> np.ndarray:
    place = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], words.counts)
    return np.flatnonzero(_IN_COVER[place % PERIOD] & (words.left() >= RUN))


def _pack_anchors(parts: int):
    """A function that packs the anchor runs of documents."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_ranges(batch.column("text"), PACKED_BYTES):
                ids, runs = batch.column("doc_id").slice(lo, hi - lo).to_numpy(), []
                for a, b, words in slabs(batch.column("text").slice(lo, hi - lo)):
                    at = _anchors(words)
                    doc = np.searchsorted(words.bounds, at, "right") - 1
                    runs.append((words.runs(RUN)[at], ids[a:b][doc], (at - words.bounds[doc]).astype(np.uint32)))
                found = _Found(*map(np.concatenate, zip(*runs)))
                yield from found.packed(parts, found.repeated, np.uint32)

    return pack


def _columns(texts: pa.Table, found: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    texts = texts.combine_chunks()
    _, docs, positions = _read(found.to_pylist())
    order = np.argsort(docs, kind="stable")
    ids = texts.column("doc_id").combine_chunks()
    text = texts.column("text").combine_chunks()
    return ids, text, ids.fill_null(NO_ID).to_numpy(), docs[order], positions[order]


def _extend(parts: int):
    """A function that packs all windows which contain a repeated anchor run."""

    def extend(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        _, text, ids, docs, positions = _columns(texts, anchors)
        windows = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint32))]
        for lo, hi, words in slabs(text):
            near = _under(_marked(ids[lo:hi], words, docs, positions), WINDOW - RUN, 1, words)
            at = np.flatnonzero(near & (words.left() >= WINDOW))
            doc = np.searchsorted(words.bounds, at, "right") - 1
            windows.append((words.runs(WINDOW)[at], ids[lo:hi][doc], (at - words.bounds[doc]).astype(np.uint32)))
        found = _Found(*map(np.concatenate, zip(*windows)))
        return pa.Table.from_batches(found.packed(parts, found.later, np.uint64))

    return extend


def _remove(texts: pa.Table, windows: pa.Table) -> pa.Table:
    """The texts without the words under the found windows."""
    ids, text, keys, docs, positions = _columns(texts, windows)
    kept, counts, removed = [], [], []
    for lo, hi, words in slabs(text):
        gone = _under(_marked(keys[lo:hi], words, docs, positions), 0, WINDOW, words)
        stays = (~gone).tolist()
        for i, t in enumerate(text.slice(lo, hi - lo).cast(pa.binary()).to_pylist()):
            own = stays[words.bounds[i] : words.bounds[i + 1]]
            kept.append(b" ".join(compress((t or b"").split(), own)))
            counts.append(len(own))
            removed.append(own.count(False))
    return pa.table({"doc_id": ids, "text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Remove every word under a window of 20 words that starts earlier in the corpus too.

    Earlier means in a smaller ``doc_id``, or before it in the same document.  Words are runs without
    ASCII white space, unchanged; windows are judged on the input.  Returns per row ``doc_id, text,
    n_words, n_removed``, the text being the kept words joined by one space.  Null text has no words.
    Rows that share a ``doc_id`` count as one document and never shorten each other; rows without one
    keep all words.  Windows are compared by 64-bit hashes: among n windows some two differing ones
    share a hash with probability n * n / 2**65.
    """
    docs = docs.select("doc_id", "text")
    named = docs.filter("doc_id is not null and text is not null")
    parts = -(-(named.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    bucket = _bucket(parts)
    anchors = named.mapInArrow(_pack_anchors(parts), PACKED_SQL).groupBy("part").applyInArrow(_settle("repeated", parts, np.uint32), PACKED_SQL)
    windows = named.select("*", bucket).groupBy("part").cogroup(anchors.groupBy("part")).applyInArrow(_extend(parts), PACKED_SQL)
    windows = windows.groupBy("part").applyInArrow(_settle("later", parts, np.uint64), PACKED_SQL)
    return docs.select("*", bucket).groupBy("part").cogroup(windows.groupBy("part")).applyInArrow(_remove, "doc_id long, text string, n_words long, n_removed long")
