"""Report tables behind the daily stacked-series and share charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_compact_date
from ..functions.text import round_half_up_text

# Display names of the coded region series; other codes are shown as they are.
SERIES_NAMES = {"814": "North", "835": "East", "851": "West"}


def _series_name(code) -> F.Column:
    expr = code
    for k, v in SERIES_NAMES.items():
        expr = F.when(code == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def stacked_series(daily: DataFrame, names: dict | None = None) -> DataFrame:
    """Per (day, region): value = new + old (null as 0), stacked in region-code order within each day."""
    rows = daily.distinct()
    per = (rows.groupBy(parse_compact_date(F.col("p_date")).alias("day"), "region_code")
           .agg(F.sum(F.coalesce("new_users", F.lit(0)) + F.coalesce("old_users", F.lit(0))).alias("value")))
    w = Window.partitionBy("day").orderBy("region_code").rowsBetween(Window.unboundedPreceding, -1)
    bottom = F.coalesce(F.sum("value").over(w), F.lit(0))
    return per.select("day", "region_code", _series_name(F.col("region_code")).alias("series"), "value",
                      bottom.alias("bottom")).withColumn("top", F.col("bottom") + F.col("value"))


def _pct(part, total) -> F.Column:
    return F.when(total != 0, F.lit(100.0) * part.cast("double") / total.cast("double"))


def region_shares(daily: DataFrame) -> DataFrame:
    """Per (day, region): total, new and returning percentages and a one-decimal new label."""
    rows = daily.distinct()
    per = rows.groupBy(parse_compact_date(F.col("p_date")).alias("day"), "region_code").agg(
        F.sum("new_users").alias("new_users"), F.sum("old_users").alias("old_users"))
    total = F.col("new_users") + F.col("old_users")
    out = per.select("day", "region_code", total.alias("total"), "new_users", "old_users")
    out = out.select("day", "region_code", "total", _pct(F.col("new_users"), F.col("total")).alias("new_pct"),
                     _pct(F.col("old_users"), F.col("total")).alias("old_pct"))
    return out.withColumn("new_label", round_half_up_text(F.col("new_pct")))


def daily_shares(daily: DataFrame) -> DataFrame:
    """Per day: new and returning totals, shares, label texts and label midpoints for a stacked share chart."""
    rows = daily.distinct()
    per = rows.groupBy(parse_compact_date(F.col("p_date")).alias("day")).agg(
        F.coalesce(F.sum("new_users"), F.lit(0)).alias("new_users"),
        F.coalesce(F.sum("old_users"), F.lit(0)).alias("old_users"))
    per = per.withColumn("total", F.col("new_users") + F.col("old_users"))
    per = (per.withColumn("new_pct", _pct(F.col("new_users"), F.col("total")))
           .withColumn("old_pct", _pct(F.col("old_users"), F.col("total"))))
    return per.select("day", "new_users", "old_users", "total", "new_pct", "old_pct",
                      round_half_up_text(F.col("new_pct")).alias("new_label"),
                      round_half_up_text(F.col("old_pct")).alias("old_label"),
                      (F.col("new_users") / 2.0).alias("new_mid"),
                      (F.col("new_users") + F.col("old_users") / 2.0).alias("old_mid"))
