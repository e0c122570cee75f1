"""Rows that the data tables hardly hold, made up for each test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

HEADS = [("a", "ya", "pa"), ("b", "yb", "pb")]


@pytest.mark.parametrize("value", ["rand(2) + 1", "floor(rand(3) * 5) + 1", "pow(10, rand(4) * 300)"])
def test_median_of_a_large_column(spark, tmp_path, value):
    from propflow.operators.features import exact_lower_medians

    spark.range(300_000).select(F.expr(value).cast("double").alias("x"), F.lit(None).cast("double").alias("none")).write.parquet(f"{tmp_path}/x")
    df = spark.read.parquet(f"{tmp_path}/x")
    ordered = np.sort(df.select("x").toPandas()["x"].to_numpy())
    assert exact_lower_medians(df, ["x", "none"]) == {"x": ordered[(len(ordered) + 1) // 2 - 1], "none": None}


def test_cards_after_broken_markup_and_inside_cards():
    from propflow.operators.web import parse_cards

    card = lambda n, more="": f'<div class="x live-card-wrapper"><a href="/user/{n}/"></a><span class="nickname"> n{n} </span><i class="online-count">{n}</i>{more}</div>'
    cards = parse_cards(card(1, card(2)) + "<![ 5 ]>" + card(3))
    assert [(c["name"], c["href"], c["viewers"], c["closed"]) for c in cards] == [(f"n{n}", f"/user/{n}/", str(n), True) for n in (1, 2, 3)]


def test_workbook_keeps_carriage_returns():
    from propflow.sources.spreadsheets import parse_workbook, workbook_bytes

    text = "x\ry\r\nz _x000D_"
    assert text in str(list(parse_workbook(workbook_bytes(["a"], [[text]])))).encode().decode("unicode_escape")


def test_last_touch_before_a_conversion(spark):
    from propflow.operators.behaviour import attribute_conversions

    touches = spark.createDataFrame([(1, "u", 0), (2, "u", 5 * 86400), (3, "u", 5 * 86400), (3, "u", 5 * 86400), (4, "u", 40 * 86400), (5, None, 0)], "touch_id long, uid string, s long")
    touches = touches.select("touch_id", "uid", F.timestamp_seconds("s").alias("ts"), *[F.lit(None).cast("string").alias(c) for c in ("action", "channel", "product_code")])
    days = [(0, None), (5, 1), (6, 3), (35, 3), (36, None), (40, None), (70, 4)]
    events = spark.createDataFrame([("u", " Paid", d * 86400) for d, _ in days] * 2 + [("v", "paid", 0), ("u", "other", 0)], "uid string, stage string, s long")
    got = attribute_conversions(events.select("uid", "stage", F.timestamp_seconds("s").alias("event_ts")), touches)
    assert sorted((r.uid, r.d, r.touch_id) for r in got.withColumn("d", F.unix_seconds("event_ts") / 86400).collect()) == [*(("u", d, t) for d, t in days), ("v", 0, None)]
