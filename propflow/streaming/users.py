"""Conversion scores of users that arrive in a stream, by the saved feature transform and tree model.

Each micro-batch is scored on its own and written to ``<out>/scores/batch=<id>`` with overwrite, so a batch
that is retried after a stop replaces its own output.  Progress is saved under ``<out>/checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trees
from ..plans.models import train_propensity_trees
from ..session import work_path
from .files import BATCH_BYTES, parquet_stream


def score_user_stream(spark: SparkSession, source: str, model_dir: str, out: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Score every user now under ``source`` that earlier runs with the same ``out`` have not scored; return all scores.

    ``model_dir`` must have a saved ``transform`` and ``model``; nothing is fitted.
    """
    transform, model = trees.load_scorer(f"{model_dir}/transform", f"{model_dir}/model")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trees.score(batch, transform, model).write.mode("overwrite").parquet(f"{out}/scores/batch={batch_id}")

    query = (parquet_stream(spark, source, batch_bytes).writeStream.option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/scores").select("uid", "probability", "predicted_class")


def train_then_stream_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train and save the tree model, then score the snapshot as a stream from the saved files only."""
    out = out or work_path(spark, "user-stream")
    train_propensity_trees(spark, folder, f"{out}/model")
    return score_user_stream(spark, f"{folder.rstrip('/')}/user_snapshot.parquet", f"{out}/model", out)
