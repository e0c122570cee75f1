"""What marketing brought in: touches, reach and credited conversions per channel and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm_label
from ..session import one_per_key
from ..spec import FUNNEL_STAGES
from .behaviour import attribute_conversions


def campaign_performance(touch_log: DataFrame, conversions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """One row per ``(channel, product_code)``, null products included.

    A conversion counts for the group of the user's last touch before it; repeated rows of either log count once.
    """
    action = norm_label(F.col("action"))
    touches = one_per_key(touch_log.select("touch_id", "channel", "product_code", "uid", action.alias("action")), "touch_id")
    reached = touches.groupBy("channel", "product_code").agg(
        F.count("*").alias("touches"), F.count_distinct("uid").alias("users"), F.count_if(F.col("action") == "send").alias("sends"), F.count_if(F.col("action") == "click").alias("clicks"))
    amount = F.max(F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0))).alias("amount")
    amounts = conversions.groupBy("uid", F.lower(F.trim("stage")).alias("stage"), "event_ts").agg(amount)
    credited = attribute_conversions(conversions, touch_log, lookback_days).filter(F.col("touch_id").isNotNull()).join(amounts, ["uid", "stage", "event_ts"])
    earned = credited.groupBy(F.col("channel").alias("_channel"), F.col("product_code").alias("_product")).agg(
        *[F.count_if(F.col("stage") == s).alias(s) for s in FUNNEL_STAGES], F.sum(F.when(F.col("stage") == "paid", F.col("amount"))).alias("paid_amount"))
    joined = reached.join(earned, (F.col("channel") == F.col("_channel")) & F.col("product_code").eqNullSafe(F.col("_product")), "left")
    return joined.select(*reached.columns, *[F.coalesce(s, F.lit(0)).alias(s) for s in FUNNEL_STAGES], F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"))
