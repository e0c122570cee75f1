"""Token files compressed by Re-Pair: frequent pairs of ids become grammar rules, block by block.

A token file is a Parquet table with one row per block of documents.  Its columns:

* ``shard``, ``block``, ``first``: the ascending shard, the block's place in it, and the number of
  the shard's ids before the block;
* ``doc_ids``, ``symbol_ends``: each document's id and where its symbols end;
* ``rules``: the two symbols of each rule; rule ``k`` is symbol ``VOCABULARY + k``;
* ``lengths``: how many ids each rule expands to, so a reader can skip to any id without expanding;
* ``symbols``: the compressed ids.  All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propflow.llm.arrays import ranges, row_ranges
from propflow.llm.tokens import word_encoder

# Ids of the vocabulary lie below this; rules fill the rest of 16 bits.
VOCABULARY = 50_000
BLOCK_IDS = 2_000_000
# Text that is encoded at once; the more there is, the more words it repeats.
ENCODED_BYTES = 16 << 20
# Ids that a reader returns in one batch; one longer document is a batch of its own.
OUTPUT_IDS = 1_000_000
# A pair becomes a rule if it occurs this often in what is left of a block.
LEAST_COUNT = 200
SCHEMA = "shard int, block int, first long, n_ids long, doc_ids binary, symbol_ends binary, rules binary, lengths binary, symbols binary"


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(2654435769)) >> np.uint32(14)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs until none is left: ``(symbols, ends, rules)``.

    ``ends`` are the documents' ends in ``ids``, ascending; no pair reaches over one.  Each round
    replaces all pairs that are at least an eighth as frequent as the most frequent one.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends - 1] = True
    rules = np.empty((0, 2), np.uint32)
    while len(rules) < 65536 - VOCABULARY and len(symbols) > 1:
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        slots = _slot(pairs)
        # Only pairs in a slot that is met often enough can be frequent; just those are counted one by one.
        likely = np.flatnonzero((np.bincount(slots, minlength=1 << 18) >= LEAST_COUNT)[slots] & ~last[:-1])
        ordered = np.sort(pairs[likely])
        at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, int)
        counts = np.diff(np.append(at, len(ordered)))
        if not len(counts) or counts.max() < LEAST_COUNT:
            break
        frequent = np.flatnonzero(counts >= max(LEAST_COUNT, counts.max() // 8))
        chosen = ordered[at[frequent[np.argsort(-counts[frequent], kind="stable")]]][: 65536 - VOCABULARY - len(rules)]
        # Pairs are looked up by their slot; of two in one slot the rarer one waits for the next round.
        table = np.zeros(1 << 18, np.uint16)
        table[_slot(chosen)[::-1]] = np.arange(len(chosen), 0, -1)
        chosen_at = table[_slot(chosen)] == np.arange(1, len(chosen) + 1)
        number = np.cumsum(chosen_at) - 1
        rule = table[slots[likely]]
        hit = np.flatnonzero(rule)
        hit = hit[chosen[rule[hit] - 1] == pairs[likely[hit]]]
        rule, hit = rule[hit], likely[hit]
        starts = np.append(True, np.diff(hit) > 1)  # of overlapping pairs, take every second
        place = np.arange(len(hit))
        taken = (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0
        rule, hit = rule[taken], hit[taken]
        symbols[hit] = VOCABULARY + len(rules) + number[rule - 1]
        last[hit] = last[hit + 1]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, last = symbols[keep], last[keep]
        new = chosen[chosen_at]
        rules = np.concatenate([rules, np.stack([new >> np.uint32(16), new & np.uint32(65535)], axis=1)])
    return symbols, np.flatnonzero(last) + 1, rules


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule only refers to earlier ones."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - VOCABULARY] if a >= VOCABULARY else 1) + (lengths[b - VOCABULARY] if b >= VOCABULARY else 1))
    return np.array(lengths, np.uint32)


class Block:
    """One row of a token file."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.ends = np.append(0, np.frombuffer(row["symbol_ends"], "<u4")).astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], "<u2")
        self.rules = np.frombuffer(row["rules"], "<u2").reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(VOCABULARY, np.int64), np.frombuffer(row["lengths"], "<u4")])

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, one after another, and where each document ends."""
        starts = np.arange(VOCABULARY + len(self.rules))
        starts[VOCABULARY:] += np.cumsum(self.lengths[VOCABULARY:] - 1) - (self.lengths[VOCABULARY:] - 1)
        table = np.arange(int(starts[-1] + self.lengths[-1]), dtype=np.uint32)
        for (a, b), at in zip(self.rules.tolist(), starts[VOCABULARY:].tolist()):  # a rule only refers to earlier ones
            n, m = self.lengths[a], self.lengths[b]
            table[at : at + n] = table[starts[a] : starts[a] + n]
            table[at + n : at + n + m] = table[starts[b] : starts[b] + m]
        counts = self.lengths[self.symbols]
        after = np.append(0, np.cumsum(counts))
        return table[np.repeat(starts[self.symbols] - after[:-1], counts) + np.arange(after[-1])], after[self.ends[1:]]

    def read(self, i: int, start: int, n: int) -> list[int]:
        """``n`` ids of document ``i`` from its id number ``start`` on, expanding only the symbols that hold them."""
        symbols = self.symbols[self.ends[i] : self.ends[i + 1]]
        after = np.cumsum(self.lengths[symbols])
        k = int(np.searchsorted(after, start, "right"))
        out: list[int] = []
        skip = start - (int(after[k - 1]) if k else 0)
        while k < len(symbols) and len(out) < skip + n:
            stack = [int(symbols[k])]
            while stack:
                s = stack.pop()
                if s < VOCABULARY:
                    out.append(s)
                else:
                    stack += self.rules[s - VOCABULARY][::-1].tolist()
            k += 1
        return out[skip : skip + n]


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id``.

    Null text is empty and a null ``doc_id`` is written as the smallest long.  ``path`` must be new.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, number, shard = word_encoder(tokenizer_file, end_id), 0, 0, 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            ids, ends = np.frombuffer(b"".join(texts), "<u4"), np.cumsum([len(x) // 4 for x in texts])
            if len(ids) and ids.max() >= VOCABULARY:
                raise ValueError(f"the vocabulary has ids from {VOCABULARY} on")
            symbols, symbol_ends, rules = compress(ids, ends)
            row = {"shard": shard, "block": number, "first": first, "n_ids": len(ids), "doc_ids": np.array(doc_ids, "<i8").tobytes(), "symbol_ends": symbol_ends.astype("<u4").tobytes(),
                   "rules": rules.astype("<u2").tobytes(), "lengths": expansion_lengths(rules).astype("<u4").tobytes(), "symbols": symbols.astype("<u2").tobytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        size = 0
        for batch in batches:
            for lo, hi in row_ranges(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(lo, hi - lo)
                shard = part.column("shard")[0].as_py()
                doc_ids += part.column("doc_id").to_pylist()
                texts += (new := encoder.encode(part.column("text").to_pylist()))
                size += sum(map(len, new)) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    first, number, size = first + size, number + 1, 0
                    doc_ids, texts = [], []
        if texts:
            yield block()

    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.withColumn("shard", F.spark_partition_id()).mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a token file: ``doc_id``, ``start`` (ids of all documents before it) and ``tokens``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                ids, ends = block.ids()
                starts = np.append(0, ends[:-1])
                for lo, hi in ranges(np.append(0, ends), OUTPUT_IDS):
                    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(4 * np.append(starts[lo], ends[lo:hi]).astype(np.int64)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([pa.array(block.doc_ids[lo:hi]), pa.array(row["start"] + starts[lo:hi]), tokens.cast(pa.binary())], ["doc_id", "start", "tokens"])

    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # as many rows as the file has shards
    before = shards.select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rows = blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("first"))
    return rows.mapInArrow(documents, "doc_id long, start long, tokens binary")
