"""Packing by power-of-two decomposition: sequences that never cross documents and need no padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.arrays import row_ranges
from propflow.llm.tokens import word_encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two, each at most ``longest``, falling."""
    return [longest] * (n // longest) + [1 << i for i in reversed(range(longest.bit_length())) if n % longest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, longest: int = 1024) -> DataFrame:
    """Cut every document's token ids into pieces whose lengths are powers of two.

    A document is its text's ids and ``end_id``; null text is empty, so each row gives at least one
    piece.  A piece is a training sequence of its own, and batches are drawn from sequences of equal
    ``length``: write the result partitioned by that column to get the buckets as folders.  Returns
    ``doc_id, start, length, doc_tokens, sequence_id, offset, tokens``; ``tokens`` holds the ids as
    little-endian unsigned 32-bit numbers and ``offset`` is always 0.  Repeated rows are packed again.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, end_id)
        for batch in batches:
            for lo, hi in row_ranges(batch.column("text")):
                row, start, length, tokens, total = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(batch.column("text").slice(lo, hi - lo).to_pylist()), lo):
                    lengths, at = piece_lengths(len(ids) // 4, longest), 0
                    row += [i] * len(lengths)
                    total += [len(ids) // 4] * len(lengths)
                    length += lengths
                    for n in lengths:
                        start.append(at)
                        tokens.append(ids[4 * at : 4 * (at + n)])
                        at += n
                columns = [batch.column("doc_id").take(pa.array(row)), *(pa.array(np.array(x, np.int64)) for x in (start, length, total)), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "tokens"])

    out = docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return out.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
