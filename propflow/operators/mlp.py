"""A softmax multilayer-perceptron classifier on flat vectors (Spark ML).

Spark ML trains the network with L-BFGS on the cross-entropy of a softmax output layer, one
data-parallel gradient pass over the partitions per iteration, so the work grows with the rows
while the driver holds only the weights (here 64x300 + 300x100 + 100x10 for 64-wide inputs).
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = (300, 100)
CLASSES = 10


def vector_rows(df: DataFrame, key: str, x: str, y: str, width: int) -> DataFrame:
    """``(key, label, features)``: null vectors and labels skipped, null elements as 0, padded to ``width``."""
    arr = F.transform(F.col(x), lambda v: F.coalesce(v.cast("double"), F.lit(0.0)))
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(arr), F.lit(0)))
    full = F.slice(F.concat(arr, pad), 1, width)
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return rows.select(key, F.col(y).cast("int").alias("label"), array_to_vector(full).alias("features"))


def classifier(width: int, seed: int = 42, max_iter: int = 100) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label_d", layers=[width, *HIDDEN, CLASSES],
                                          maxIter=max_iter, seed=seed, blockSize=128)


def predictions(scored: DataFrame, key: str) -> DataFrame:
    """``(key, label, predicted, p_max, p_label)``; predicted is the lowest class of highest probability."""
    p = vector_to_array(F.col("probability"))
    best = F.array_max(p)
    return scored.select(key, "label", (F.array_position(p, best) - 1).cast("int").alias("predicted"),
                         best.alias("p_max"), F.element_at(p, (F.col("label") + 1).cast("int")).alias("p_label"))


def test_metrics(preds: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean sparse categorical cross-entropy (probabilities clipped to [eps, 1-eps]) and accuracy."""
    clipped = F.least(F.greatest(F.col("p_label"), F.lit(eps)), F.lit(1 - eps))
    return preds.agg(F.avg(-F.log(clipped)).alias("cross_entropy"),
                     F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
                     F.count("*").alias("n_test"))
