"""Main text of web pages by a linear-chain conditional random field over their blocks of text.

A page's leaf blocks, such as paragraphs, headings and list items, are a chain in page order.  A block's
features are its element, the elements and the class, id and role names around it, and the form of its text:
length, share of links and final punctuation.  Weights and transitions are learned from labelled pages,
and Viterbi decoding tells which blocks are part of the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrays import row_ranges
from propflow.llm.language import forward_backward

# Labelled pages that the field is fitted on, and the longest of them in bytes.
FIT_PAGES, FIT_BYTES = 2_000, 200_000
STEPS, RATE, SHRINK = 80, 0.3, 1e-4
SLAB_BYTES = 4 << 20
# Deeper elements count as part of the one at this depth.
DEEPEST = 200

# A comment, an element whose content is no text of the page, a tag (slash, name, attributes) or a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements that end when one of these begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def blocks_of(html: str) -> list[tuple[str, tuple[int, int, bool, bool], str]]:
    """The leaf blocks of a page: the path of elements around each, the form of its text, and the text.

    Character references are decoded and white space becomes single spaces.
    """
    out, parts, linked, in_link = [], [], 0, False
    tags, paths = [], [""]

    def end_block() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            form = min((text.count(" ") + 1).bit_length(), 7), min(4 * linked // len(text), 4), text[-1] in ".!?…。\"”»", any(c in text for c in "©|·")
            out.append((paths[-1], form, text))
        parts.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        name = m[3] and m[3].lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not m[2]
        elif name:
            end_block()
            if m[2]:
                if name in tags:
                    keep = len(tags) - 1 - tags[::-1].index(name)
                    del tags[keep:], paths[keep + 1 :]
            elif name not in VOID:
                if tags and (tags[-1] == "p" or tags[-1] in _ENDED_BY.get(name, ())):
                    tags.pop()
                    paths.pop()
                if len(tags) < DEEPEST:
                    names = " ".join(x.lower() for g in _NAMES.findall(m[4]) for x in _NAME.findall("".join(g))) if m[4] else ""
                    tags.append(name)
                    paths.append(f"{paths[-1]}/{name} {names}")
    parts.append(html[at:])
    end_block()
    return out


def features(path: str, form: tuple[int, int, bool, bool]) -> list[str]:
    """Names of the features that a block has."""
    elements = [e.split() for e in path.split("/")[1:]] or [[""]]
    words, linked, ended, marked = form
    own = elements[-1][0]
    around = {f"in {e[0]}" for e in elements} | {f"named {name}" for e in elements for name in e[1:]}
    parent = elements[-2][0] if len(elements) > 1 else ""
    return ["any", f"{own} under {parent}", f"{own} of {words}", f"words {words} linked {linked}", f"words {words} ended {ended}", f"marked {marked}", *sorted(around)]


def viterbi(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of chains of ``counts`` blocks that follow one another in ``scores``.

    All chains take a step together; they are sorted by length, so only those that go on take part.
    """
    order = np.argsort(-counts, kind="stable")
    first, length = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    best, came = scores.copy(), np.zeros(scores.shape, np.int8)
    for t, n in enumerate(alive[1:], 1):
        at = first[:n] + t
        ways = best[at - 1][:, :, None] + moves
        came[at] = ways.argmax(axis=1)
        best[at] += ways.max(axis=1)
    labels = best.argmax(axis=1)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        labels[at - 1] = came[at, labels[at]]
    return labels


class Field:
    """The fitted weights of features and transitions; label 1 is main text."""

    def __init__(self, pages: list[tuple[str, str]]):
        """``pages``: the HTML of each labelled page and its main text, one block a line."""
        self.numbers: dict[str, int] = {}
        rows, slots, gold, counts = [], [], [], []
        for html, text in pages:
            lines, line, blocks = (text or "").split("\n"), 0, blocks_of(html)
            counts.append(len(blocks))
            for path, form, block in blocks:
                own = [self.numbers.setdefault(f, len(self.numbers)) for f in features(path, form)]
                rows += [len(gold)] * len(own)
                slots += own
                main = line < len(lines) and block == lines[line]
                line += main
                gold.append(int(main))
        rows, slots, gold, counts = np.array(rows, int), np.array(slots, int), np.array(gold, int), np.array(counts, int)
        inner = np.setdiff1d(np.arange(len(gold)), np.cumsum(counts) - counts)
        pairs = np.bincount(2 * gold[inner - 1] + gold[inner], minlength=4).reshape(2, 2)
        self.weights, self.moves, squares = np.zeros((len(self.numbers), 2)), np.zeros((2, 2)), 1e-6
        for _ in range(STEPS if len(gold) else 0):
            scores = np.stack([np.bincount(rows, self.weights[slots, k], len(gold)) for k in (0, 1)], axis=1)
            given = forward_backward(scores, counts, self.moves)
            wrong = np.eye(2)[gold] - given
            slope = np.stack([np.bincount(slots, wrong[rows, k], len(self.weights)) for k in (0, 1)], axis=1) - SHRINK * len(gold) * self.weights
            squares = squares + slope**2
            self.weights += RATE * slope / np.sqrt(squares)
            self.moves += 2.0 * (pairs - given[inner - 1].T @ given[inner]) / len(gold)
        self.score = lru_cache(1 << 16)(self._score)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "score"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.score = lru_cache(1 << 16)(self._score)

    def _score(self, path: str, form: tuple[int, int, bool, bool]) -> np.ndarray:
        return self.weights[[self.numbers[f] for f in features(path, form) if f in self.numbers]].sum(axis=0)

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page, one block a line."""
        blocks = [blocks_of(html or "") for html in pages]
        counts = np.array([len(b) for b in blocks])
        scores = np.array([self.score(path, form) for page in blocks for path, form, _ in page]).reshape(-1, 2)
        labels = iter(viterbi(scores, counts, self.moves).tolist())
        return ["\n".join([text for _, _, text in page if next(labels)]) for page in blocks]


def extract_main_text(spark: SparkSession, pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The main text of every whole page: ``page_id, url, text`` per row; blocks are joined by a line break.

    ``labelled`` has ``html`` and ``text``, the main text with one block a line; an empty text marks a page
    without one.  At most 2,000 of its pages of up to 200,000 bytes are fitted on, drawn at random.  A null or empty page has an empty
    text, and so has every page if there are no labelled ones.  Repeated rows are extracted again; other
    columns are ignored.
    """
    known = labelled.select("html", "text").filter(F.octet_length("html") <= FIT_BYTES)
    rows = known.orderBy(F.xxhash64("html"), "html", "text").limit(FIT_PAGES).collect()
    sent = spark.sparkContext.broadcast(Field([tuple(r) for r in rows]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_ranges(batch.column("html"), SLAB_BYTES):
                part = batch.slice(lo, hi - lo)
                texts = sent.value.main_texts(part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
