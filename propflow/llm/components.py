"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.session import cut_lineage


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links ``(node, other)`` with the smallest of ``node`` and all its others as ``least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its smallest node.

    ``links`` has two long columns, in any order and direction.  Each round is written to the
    shared folder, and ends when no link changes.  Nodes without a link to another have no row.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node <> other").distinct()
    links, before = cut_lineage(spark, links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("other", "component")
        before = state
        large = _towards_smallest(links.union(links.select("other", "node"))).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        stars = _towards_smallest(large)
        small = stars.select(F.col("other").alias("node"), F.col("least").alias("other")).union(stars.select("node", "least"))
        links = cut_lineage(spark, small.filter("node <> other").distinct(), "links")
