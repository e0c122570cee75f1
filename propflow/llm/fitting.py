"""Bounded samples of labelled documents, from which the classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.session import checked_broadcast

# Texts longer than this are not fitted on, so a sample's size has a bound.
LONGEST_BYTES = 1 << 20


def thinned(rows: DataFrame, chance: Column, most: int) -> DataFrame:
    """About twice ``most`` rows of each label, those of the smallest ``chance`` (a 64-bit hash), or all if it has fewer.

    So ranking a label's rows afterwards takes one small task, however many rows the label has.
    """
    sizes = rows.groupBy("label").agg(F.count("*").alias("_rows"))  # as many rows as there are labels
    share = F.least((2 * most + 100) / F.col("_rows"), F.lit(1.0))
    kept = rows.join(checked_broadcast(sizes), "label").filter(F.pmod(chance, F.lit(1 << 40)) <= share * float(1 << 40))
    return kept.select(rows.columns)


def sample_texts(docs: DataFrame, labels: DataFrame, most: int, even: bool = False) -> pa.Table:
    """At most ``most`` random rows ``(text, label)``; ``labels`` has ``doc_id`` and ``label``, null labels are ignored.

    ``even`` gives every label the same share, as far as it has rows, so that a rare one is not missed.
    """
    labels, chance = labels.select("doc_id", "label").dropna(), F.xxhash64("doc_id", F.lit("fit"))
    if even:
        labels = thinned(labels.distinct(), chance, most)
    place = F.row_number().over(Window.partitionBy("label").orderBy(chance, "doc_id")) if even else F.lit(1)
    chosen = labels.withColumn("place", place).filter(F.col("place") <= most).orderBy("place", chance, "doc_id", "label").limit(most)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= LONGEST_BYTES)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("place", F.xxhash64("doc_id", F.lit("order")), "doc_id").limit(most)
    return rows.select("text", "label").toArrow().combine_chunks()
