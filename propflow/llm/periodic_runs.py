"""Periodic passages inside texts, found by recompression.

A text is turned into a run-length grammar by taking turns: blocks of one repeated symbol become one
symbol, then neighbouring pairs become one.  Equal passages are cut alike but for their edges, so two places
of a text are compared by climbing the grammar and coming down again, in as many steps as it has levels.
Every run has a pair of places, one period apart, on a grid that gets wider with the period.  Two comparisons,
forwards and backwards, give the exact ends of the run around such a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from propflow.llm.arrays import mix, row_ranges

# Texts of together about this many bytes share one grammar, and this many comparisons are made at once.
SLAB_BYTES = 2 << 20
COMPARED = 1 << 20


class Grammar:
    """The levels of a run-length grammar over symbols; negative symbols are unique ends of texts and never joined.

    ``symbols[h]`` is the text in symbols of level ``h``.  ``starts[h]`` tells where each symbol of level
    ``h + 1`` begins in level ``h``, and ``parents[h]`` which one each symbol of level ``h`` belongs to.
    ``right[h]`` marks the symbols that can only be second in a pair; it is None where blocks were joined.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.starts, self.parents, self.right = [symbols], [], [], []
        self.names = int(symbols.max(initial=0)) + 1
        turn = 0
        while True:
            s = self.symbols[-1]
            inner = (s[1:] >= 0) & (s[:-1] >= 0)
            if not inner.any():
                break
            if (s[1:] == s[:-1]).any():
                starts = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
                self._add(s, starts, np.diff(np.append(starts, len(s))), None)
                continue
            turn += 1
            side = mix(s.astype(np.uint64) + np.uint64(turn << 40)) >> np.uint64(63) == 1
            second = np.append(False, inner & ~side[:-1] & side[1:])
            if second.any():
                starts = np.flatnonzero(~second)
                ends = np.append(starts[1:], len(s)) - 1
                self._add(s, starts, np.where(second[ends], s[ends] + 2, 1), side)

    def _add(self, s: np.ndarray, starts: np.ndarray, rest: np.ndarray, right: np.ndarray | None) -> None:
        """Add a level whose symbols begin at ``starts``; ``rest`` tells what follows the first symbol, 1 for nothing."""
        upper = s[starts]
        joined = np.flatnonzero(rest > 1)
        upper[joined] = self.names + pd.factorize(upper[joined] << 32 | rest[joined])[0]
        self.names = max(self.names, int(upper.max()) + 1)
        first = np.zeros(len(s), np.int64)
        first[starts] = 1
        self.starts.append(np.append(starts, len(s)))
        self.parents.append(np.cumsum(first) - 1)
        self.right.append(right)
        self.symbols.append(upper)

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols of a text agree from the places ``i`` and ``j`` of it on, or (``back``) up to them."""
        step = -1 if back else 1
        x, y = i.copy(), j.copy()
        stopped, active = [], np.arange(len(i))
        for h, s in enumerate(self.symbols):  # climb while the symbols are equal
            equal = s[x[active]] == s[y[active]]
            stopped.append(active[~equal])
            active = active[equal]
            if not len(active):
                break
            a, b, starts, parents = x[active], y[active], self.starts[h], self.parents[h]
            if self.right[h] is not None:
                # A symbol of the right side always ends its pair, and one of the left side begins it.  Where that
                # is the far edge, the symbol is taken by itself, so that both places are at the near edge of a pair.
                taken = step * (self.right[h][a] ^ back)
                a, b = a + taken, b + taken
            else:
                left = (a - starts[parents[a]] + 1, b - starts[parents[b]] + 1) if back else (starts[parents[a] + 1] - a, starts[parents[b] + 1] - b)
                taken = step * np.minimum(*left)
                a, b, same = a + taken, b + taken, left[0] == left[1]
                x[active], y[active] = a, b
                stopped[-1] = np.concatenate([stopped[-1], active[~same]])
                active, a, b = active[same], a[same], b[same]
            x[active], y[active] = parents[a], parents[b]
        down = np.empty(0, np.int64)
        for h in range(len(stopped) - 1, -1, -1):  # the symbols differ: find the first difference inside them
            down = np.concatenate([down, stopped[h]])
            if h and len(down):
                s, starts = self.symbols[h - 1], self.starts[h - 1]
                a, b = x[down], y[down]
                first = starts[a + 1] - 1 if back else starts[a], starts[b + 1] - 1 if back else starts[b]
                length = np.minimum(starts[a + 1] - starts[a], starts[b + 1] - starts[b])
                taken = step * np.where(s[first[0]] == s[first[1]], length if self.right[h - 1] is None else 1, 0)
                x[down], y[down] = first[0] + taken, first[1] + taken
        return np.abs(x - i)


def find_runs(ids: np.ndarray, counts: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts of ``counts`` words that follow one another in ``ids``: text, start, length and period.

    They are sorted by text, start and period.
    """
    order = np.argsort(-counts, kind="stable")  # long texts first, so that long periods only look at those
    length, begins = counts[order], (np.cumsum(counts) - counts)[order]
    ends = np.cumsum(length + 1)
    starts = ends - length
    symbols = np.full(int(ends[-1]) + 1 if len(ends) else 1, -1)
    place = np.arange(int(length.sum()))
    text = np.repeat(np.arange(len(length)), length)
    symbols[place + text + 1] = ids[place - (np.cumsum(length) - length)[text] + begins[text]]
    symbols[np.append(0, ends)] = -1 - np.arange(len(ends) + 1)
    grammar, found, pairs, waiting = Grammar(symbols), [], [], 0

    def extend() -> None:
        i, p = np.concatenate([x for x, _ in pairs]), np.repeat([p for _, p in pairs], [len(x) for x, _ in pairs])
        after, before = grammar.common(i, i + p), grammar.common(i - 1, i + p - 1, back=True)
        whole = before + p + after
        good = whole >= np.maximum(least, times * p)
        found.append(np.stack([i - before, whole, p])[:, good])

    longest = int(length[0]) if len(length) else 0
    for p in range(1, longest // times + 1):
        shortest = max(least, times * p)
        texts = int(np.searchsorted(-length, -shortest, "right"))
        if not texts:
            break
        end, step = int(ends[texts - 1]), shortest - p
        i = np.flatnonzero(symbols[1 : end - p : step] == symbols[1 + p : end : step]) * step + 1
        if len(i):
            i = i[np.searchsorted(ends, i) == np.searchsorted(ends, i + p)]
            pairs.append((i, p))
            waiting += len(i)
            if waiting > COMPARED:
                extend()
                pairs, waiting = [], 0
    if pairs:
        extend()
    start, whole, p = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    # A stretch is found again with multiples of its period; the smallest one counts.
    by = np.lexsort([p, whole, start])
    start, whole, p = start[by], whole[by], p[by]
    new = np.append(True, (start[1:] != start[:-1]) | (whole[1:] != whole[:-1]))[: len(p)]
    start, whole, p = start[new], whole[new], p[new]
    text = np.searchsorted(ends, start)
    result = order[text], start - starts[text], whole, p
    by = np.lexsort([result[3], result[1], result[0]])
    return tuple(x[by] for x in result)


def collapse_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut down to its first period.

    A run is a longest stretch of words whose smallest period fits at least ``times`` times and that has at least
    ``least`` words; ``times`` is 2 or more.  Returns per row ``doc_id``, ``runs`` (an array of ``start, length,
    period`` in words, by start and period) and ``text``: the words outside runs and in any run's first period
    only, joined by one space.  Words are separated by ASCII white space and compared byte by byte.  Null and
    empty texts have no runs and an empty text; repeated rows are treated alike; other columns are ignored.
    """
    if times < 2:
        raise ValueError("a run has at least two periods")
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_ranges(batch.column("text"), SLAB_BYTES):
                part = batch.slice(lo, hi - lo)
                words = [(t or "").encode().split() for t in part.column("text").to_pylist()]
                counts = np.array([len(w) for w in words])
                ids = pa.array(chain.from_iterable(words), pa.binary(), size=int(counts.sum())).dictionary_encode().indices.to_numpy().astype(np.int64)
                text, start, length, period = find_runs(ids, counts, least, times)
                bounds = np.searchsorted(text, np.arange(len(words) + 1))
                for i in np.unique(text):
                    own = slice(bounds[i], bounds[i + 1])
                    change = np.bincount(start[own] + period[own], minlength=counts[i] + 1) - np.bincount(start[own] + length[own], minlength=counts[i] + 1)
                    words[i] = list(compress(words[i], np.cumsum(change[: counts[i]]) == 0))
                runs = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.StructArray.from_arrays([start, length, period], fields=list(run)))
                texts = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, texts], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
