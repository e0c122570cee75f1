import pytest
from pyspark.sql import functions as F


def test_shuffle_split_exact_count(spark):
    from propflow.operators.splits import shuffle_split

    df = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    out = shuffle_split(df, ["a", "b"], 321, seed=3)
    assert out.filter(F.col("split") == "train").count() == 321
    other = shuffle_split(df, ["a", "b"], 321, seed=4)
    assert sorted(out.filter("split = 'train'").collect()) != sorted(other.filter("split = 'train'").collect())
