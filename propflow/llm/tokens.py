"""Token ids of whole texts from a tokenizer file, with a memory for words seen before."""

from __future__ import annotations

import os
import threading
import time
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propflow.llm.arrays import ranges

# Marks that a pre-tokenizer always cuts from a letter before them, and keeps together.
MARKS = ".,;:!?#$%&*"
# Letters before this one go to the model one by one as they are.
LATIN_END = "\u0130"
# New words after which a Python process forgets those it has not met since the last time it forgot some.
REMEMBERED_WORDS = 200_000
# Pieces up to this length are remembered even if they are joined from others, as with "the,".
SHORT_PIECE = 6
# Ids of texts that are joined at once.
JOINED_IDS = 1 << 20
# Seconds without a text after which a Python process forgets its encoders, so that later jobs have their memory.
IDLE_SECONDS = 10.0


class _Letters(dict):
    """How the model sees a letter, for ``str.translate``."""

    def __init__(self, show):
        self.show = show

    def __missing__(self, code: int) -> str:
        shown = self.show(chr(code))
        if len(shown) != 1:
            raise ValueError(f"no single piece: {code}")
        self[code] = shown[0][0]
        return self[code]


class _Pieces(dict):
    """The ids of pieces of text that all follow the same ``space`` (one or none)."""

    def __init__(self, tokenizer, space: str, heads: _Pieces | None = None):
        show = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)
        self.tokenizer, self.model, self.space, self.heads = tokenizer, tokenizer.model, space, self if heads is None else heads
        self.letters, shown = _Letters(show), show(f"{space}ab")
        self.letters[10] = "\n"  # stands between words that are looked up together
        self.mark = shown[0][0].removesuffix("ab")
        self.plain = [x for x, _ in shown] == [f"{self.mark}ab"]
        self.earlier: dict[str, bytes | None] = {}

    def forget(self) -> None:
        """Keep the present words aside, from where those that are met again come back."""
        self.earlier = dict(self)
        self.clear()

    def learn(self, pieces: list[str]) -> None:
        """Look up new Latin words together, which takes less time than one by one."""
        latin = [p for p in pieces if self.plain and p.isalpha() and (p.isascii() or max(p) < LATIN_END) and p not in self.earlier]
        model, mark = self.model.tokenize, self.mark
        for piece, shown in zip(latin, "\n".join(latin).translate(self.letters).split("\n")):
            self[piece] = array("I", [t.id for t in model(mark + shown)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids(self, piece: str) -> bytes | None:
        if self.space and (not piece or piece[0].isspace()):
            return None  # the space before it belongs to a longer run
        if self.plain and piece.isalpha() and (piece.isascii() or max(piece) < LATIN_END):
            return array("I", [t.id for t in self.model.tokenize(self.mark + piece.translate(self.letters))]).tobytes()
        return self.whole(self.space + piece)

    def _joined(self, piece: str) -> bytes | None:
        """The ids of a word with marks after it, or of lines, from those of their parts; None for other pieces."""
        if piece.isalpha() or not piece or self.space and piece[0].isspace():
            return None
        word = piece.rstrip(MARKS)
        if len(word) < len(piece) and word[-1:].isalpha():
            return self[word] + self.heads[piece[len(word) :]]
        if "\n" in piece:
            lines = piece.split("\n")
            if all(x and not x[0].isspace() and not x[-1].isspace() for x in lines):
                return self.heads["\n"].join([self[lines[0]], *(self.heads[x] for x in lines[1:])])
        return None

    def __missing__(self, piece: str) -> bytes | None:
        if piece in self.earlier:
            ids = self.earlier[piece]
        elif (ids := self._joined(piece)) is None:
            ids = self._ids(piece)
        elif len(piece) > SHORT_PIECE:
            return ids
        if len(piece) < 60:
            self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts exactly as ``tokenizers`` does, but each distinct word only once.

    Byte-pair merges never cross the pieces that a pre-tokenizer cuts.  It always cuts before a
    space that precedes a visible character, and around a single line break, and between letters
    and full stops or commas.  So the ids of a text are those of its words, one after another, each
    taken with the space before it.  A text with other uses of the space is encoded whole.
    """

    def __init__(self, file: str, end_id: int | None = None):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.end = b"" if end_id is None else array("I", [end_id]).tobytes()
        self.heads = _Pieces(self.tokenizer, "")
        self.words = _Pieces(self.tokenizer, " ", self.heads)
        self.used = time.monotonic()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, then the end id, as little-endian unsigned 32-bit numbers."""
        self.used = time.monotonic()
        for pieces in (self.heads, self.words):
            if len(pieces) > REMEMBERED_WORDS:
                pieces.forget()
        if not texts:
            return []
        texts = [t or "" for t in texts]
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.words.learn([w for w in distinct if w not in self.words])
        ids = list(map(self.words.__getitem__, distinct))
        # Each text is the first word without a space, the others with one, and the end; all are numbers of entries.
        first, order = words.offsets.to_numpy(), coded.indices.to_numpy().astype(np.int32)
        order[first[:-1]] = len(ids) + np.arange(len(texts))
        order = np.insert(order, first[1:], len(ids) + len(texts))
        ids += [self.heads[t.partition(" ")[0]] for t in texts]
        ids.append(self.end)
        bounds = first + np.arange(len(first))
        odd = np.array([x is None for x in ids])
        whole = np.flatnonzero(np.add.reduceat(odd[order], bounds[:-1]))
        sizes = np.array([len(x or b"") for x in ids]) // 4
        table, starts = np.frombuffer(b"".join(filter(None, ids)), np.uint32), np.cumsum(sizes) - sizes
        del words, coded, distinct, ids, odd
        out: list[bytes] = []
        for lo, hi in ranges(np.append(0, np.cumsum(np.add.reduceat(sizes[order], bounds[:-1]))), JOINED_IDS):
            own = order[bounds[lo] : bounds[hi]]
            counts = sizes[own]
            after = np.append(0, np.cumsum(counts))
            joined = table[np.repeat(starts[own] - after[:-1], counts) + np.arange(after[-1])].tobytes()
            ends = (4 * after[bounds[lo : hi + 1] - bounds[lo]]).tolist()
            out += [joined[a:b] for a, b in zip(ends, ends[1:])]
        for i in whole:
            out[i] = self.heads.whole(texts[i]) + self.end
        del table, order
        pa.default_memory_pool().release_unused()  # Arrow keeps freed memory, which other processes need
        self.used = time.monotonic()
        return out


def _forget_when_idle(encoder: WordEncoder) -> None:
    while (left := encoder.used + IDLE_SECONDS - time.monotonic()) > 0:
        time.sleep(left)
    word_encoder.cache_clear()
    for pieces in (encoder.heads, encoder.words):
        pieces.clear()
        pieces.earlier.clear()


@cache
def word_encoder(file: str, end_id: int) -> WordEncoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones, until it is idle."""
    encoder = WordEncoder(file, end_id)
    threading.Thread(target=_forget_when_idle, args=(encoder,), daemon=True).start()
    return encoder
