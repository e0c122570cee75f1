"""Seeded, partition-independent splits, folds and samples.

Rows are ordered by a portable hash of their key and a seed, so a split depends
only on the key and the seed.  Exact per-stratum quotas need ranks; to avoid one
huge window per stratum (a stratum can hold most rows), rows are grouped into
65,536 hash buckets per stratum, bucket counts give running offsets, and only
rows of the one bucket per stratum that straddles the quota are ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checked_broadcast


def key_hash(cols, seed: int) -> Column:
    """32-bit order key: the first 8 hex digits of MD5 over ``key|seed``; reproducible in any SQL engine."""
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols], F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _bucketed(df: DataFrame, keys, strata, seed: int):
    rows = df.withColumn("_h", key_hash(keys, seed)).withColumn("_b", F.shiftright(F.col("_h"), 16))
    counts = rows.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_stratum = Window.partitionBy(*strata) if strata else Window.partitionBy(F.lit(0))
    before = by_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(by_stratum)))
    return rows, counts


def select_first(df: DataFrame, keys, strata, seed: int, quota, out: str = "selected") -> DataFrame:
    """Mark the first ``quota(n)`` rows of each stratum in hash order (ties by key).

    ``quota`` maps the stratum size column to the number of rows to select.
    """
    strata = list(strata)
    rows, counts = _bucketed(df, keys, strata, seed)
    counts = counts.withColumn("_q", quota(F.col("_n")))
    counts = counts.withColumn("_state", F.when(F.col("_before") + F.col("_c") <= F.col("_q"), F.lit(1))
                               .when(F.col("_before") >= F.col("_q"), F.lit(0)).otherwise(F.lit(2)))
    joined = rows.join(checked_broadcast(counts.select(*strata, "_b", "_before", "_q", "_state")), [*strata, "_b"])
    whole = joined.filter(F.col("_state") != 2).withColumn(out, F.col("_state") == 1)
    w = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    edge = (joined.filter(F.col("_state") == 2)
            .withColumn(out, F.col("_before") + F.row_number().over(w) <= F.col("_q")))
    cols = [*df.columns, out]
    return whole.select(*cols).unionByName(edge.select(*cols))


def assign_folds(df: DataFrame, keys, strata, seed: int, k: int, out: str = "fold") -> DataFrame:
    """Fold ``rank mod k`` by hash rank within each stratum, so folds differ in size by at most one."""
    strata = list(strata)
    rows, counts = _bucketed(df, keys, strata, seed)
    joined = rows.join(checked_broadcast(counts.select(*strata, "_b", "_before")), [*strata, "_b"])
    w = Window.partitionBy(*strata, "_b").orderBy("_h", *keys)
    ranked = joined.withColumn(out, ((F.col("_before") + F.row_number().over(w) - 1) % F.lit(k)).cast("int"))
    return ranked.select(*df.columns, out)


def round_half_up_share(n: Column, share: float) -> Column:
    """``round(share * n)`` with halves rounded up, in exact decimal arithmetic."""
    return F.floor(n.cast("decimal(38,0)") * F.lit(Decimal(str(share))) + F.lit(Decimal("0.5"))).cast("long")


def stratified_split(df: DataFrame, key: str, strata_cols, test: float = 0.2, seed: int = 42) -> DataFrame:
    """``(key, stratum, split)``: exactly round(test * n) rows of each stratum are test."""
    strata = df.select(key, F.concat_ws("", *[F.coalesce(F.col(c).cast("int"), F.lit(0)).cast("string")
                                              for c in strata_cols]).alias("stratum"))
    marked = select_first(strata, [key], ["stratum"], seed, lambda n: round_half_up_share(n, test), "test")
    return marked.select(key, "stratum", F.when(F.col("test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def shuffle_split(df: DataFrame, keys, n_train: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n_train, rows)`` rows are train, chosen by seeded hash order; the rest validate."""
    marked = select_first(df.select(*keys), list(keys), [], seed, lambda n: F.least(n, F.lit(n_train)), "train")
    return marked.select(*keys, F.when(F.col("train"), F.lit("train")).otherwise(F.lit("validation")).alias("split"))


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows in seeded hash order (a bounded top-n)."""
    return df.withColumn("_h", key_hash([key], seed)).orderBy("_h", key).limit(n).drop("_h")


def preview(df: DataFrame, order, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
