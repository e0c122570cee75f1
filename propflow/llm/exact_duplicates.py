"""Exact duplicates by most-significant-digit radix partitioning of whole texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Bytes that split the groups first; each later pass takes so many times more.
FIRST_DIGITS, GROWTH = 64, 32


def exact_duplicates(spark: SparkSession, docs: DataFrame, row: str | None = None) -> DataFrame:
    """Rows whose texts are identical once white space is deleted.

    Each pass splits every open group by the next bytes of its texts.  A group is closed when one
    row is left in it or its texts have ended, so equality is that of the bytes themselves.  Returns
    per row ``doc_id, keep_id, group_size, kept, text_sha256``: the row with the most code points in
    its original text stays, of those the smallest ``doc_id`` (null last).  Null text counts as empty.
    Identical rows are told apart by a row number, so exactly one of them stays.  ``row`` may name a
    column that has such numbers; it is then returned too.
    """
    text = F.coalesce("text", F.lit(""))
    rest = F.regexp_replace(text, WHITE_SPACE, "").cast("binary")
    rows = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", F.length(text).alias("chars"), rest.alias("rest"))
    rows = cut_lineage(spark, rows.withColumn("sha", F.sha2("rest", 256)).withColumn("group", F.lit(0).cast("long")), "digits")
    columns, closed, width = ["group", "row", "doc_id", "chars", "sha"], [], FIRST_DIGITS
    while True:
        digits = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = digits.groupBy("group", "digit").agg(F.min("row").alias("next"), F.count("*").alias("n"))
        rest = F.when((F.col("n") > 1) & (F.length("digit") == width), F.expr(f"substring(rest, {width + 1})"))
        split = digits.join(groups, ["group", "digit"]).select(F.col("next").alias("group"), *columns[1:], rest.alias("rest"))
        split = cut_lineage(spark, split, "digits")
        closed.append(split.filter("rest is null").select(columns))
        rows = split.filter("rest is not null")
        if rows.isEmpty():
            break
        width *= GROWTH
    rows = reduce(DataFrame.union, closed)
    best = F.struct(F.col("chars"), F.coalesce(-F.col("doc_id"), F.lit(-(2**63))), -F.col("row"))
    groups = rows.groupBy("group").agg(F.count("*").alias("group_size"), F.max_by(F.struct("doc_id", "row"), best).alias("keep"))
    return rows.join(groups, "group").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"), *([F.col("row").alias(row)] if row else []))
