"""Shards of nearly equal size from sampled splitters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_OVERHEAD = 16
# Ranges per shard at least, rows per range at most, and sampled keys per range, all on average.
RANGES, RANGE_ROWS, SAMPLED = 16, 1_000_000, 32
# Equal texts stay in one shard if they take up no more than this share of one.
WHOLE_GROUP = 0.01


def choose_splitters(keys: np.ndarray, hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of a sample as ``(hash, key)`` splitters.

    A splitter lies before all texts with its hash, but a text that fills several ranges is divided by key.
    """
    order = np.lexsort((keys, hashes))
    at = order[np.unique(np.arange(1, ranges) * len(order) // ranges)] if len(order) else order
    h, k = hashes[at], keys[at].copy()
    k[np.append(True, h[1:] != h[:-1])[: len(h)]] = np.iinfo(np.int64).min
    return h, k


def shard_documents(spark: SparkSession, docs: DataFrame, path: str, n_shards: int) -> DataFrame:
    """Write documents into ``n_shards`` shards of nearly equal bytes and return them as read back.

    A document's size is its text's UTF-8 bytes (none if null) plus 16.  Sizes weigh a sample of the
    order (text hash, ``doc_id``); its quantiles cut the order into ranges, their exact sizes are
    summed, and a range that reaches over a shard's end is subdivided at that byte.  Equal texts are
    neighbours and share a shard unless they take over one percent of one.  ``path`` must be new; it
    gets a folder ``shard=N`` for each.  The result has the input's columns, ``shard``, ``size`` and
    the gapless ``slot``; input columns of these names are replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("size", "slot", "shard")
    inner = {"_hash": F.xxhash64("text"), "_key": F.coalesce(F.col("doc_id"), F.lit(-(2**63) + 1)), "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long")}
    keyed = docs.withColumns(inner)
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count("*")).first()
    ranges = max(RANGES * n_shards, -(-rows // RANGE_ROWS))
    chance = F.col("size") * float(ranges * SAMPLED / total)
    draw = F.pmod(F.xxhash64("_key", "_hash", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    sample = keyed.filter(draw < chance).select("_hash", "_key").toPandas()
    hashes, keys = choose_splitters(sample["_key"].to_numpy(np.int64), sample["_hash"].to_numpy(np.int64), ranges)

    @F.pandas_udf("int")
    def range_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for h, k in batches:
            h, k = h.to_numpy(), k.to_numpy()
            low, high = np.searchsorted(hashes, h, "left"), np.searchsorted(hashes, h, "right")
            for i in np.flatnonzero(high > low):
                low[i] += np.searchsorted(keys[low[i] : high[i]], k[i], "right")
            yield pd.Series(low.astype(np.int32))

    ranged = keyed.withColumn("_range", range_of("_hash", "_key"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranged.groupBy("_range").agg(F.sum("size").alias("bytes"))
    starts = sizes.select("_range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("_range").orderBy("_hash", "_key")
    group = Window.partitionBy("_range", "_hash")
    running = ranged.join(starts, "_range").withColumn("_end", F.col("_start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    group_start, group_end = F.min(F.col("_end") - F.col("size")).over(group), F.max("_end").over(group)
    middle = F.when(group_end - group_start <= WHOLE_GROUP * total / n_shards, (group_start + group_end) / 2).otherwise(F.col("_end") - F.col("size") / 2)
    placed = running.withColumn("shard", F.least(F.floor(middle * n_shards / total), F.lit(n_shards - 1)).cast("int"))
    in_range = Window.partitionBy("_range", "shard").orderBy("_hash", "_key")
    placed = placed.withColumn("_place", F.row_number().over(in_range) - 1).drop("_start", "_end", "_hash", "_key")
    placed.write.partitionBy("shard").parquet(path)
    return with_slots(spark.read.schema(placed.schema).parquet(path))


def with_slots(placed: DataFrame) -> DataFrame:
    """Turn places within (shard, range) into gapless slots within each shard."""
    runs = placed.groupBy("shard", "_range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    return placed.join(runs, ["shard", "_range"]).withColumn("slot", F.col("_first") + F.col("_place")).drop("_first", "_place", "_range")
