"""Domain labels maintained from model answers read as a stream.

Per content the stream keeps the best answer with a result: latest ``answered_at``, then the
higher attempt, then the smaller result text.  That is a minimum over one ordering struct, a
streaming aggregate whose state is one row per content, so an answer that arrives after a
later one for the same content never replaces it.  Each micro-batch adds the category set of
its updated rows (taxonomy terms are a static, size-checked list) and writes them to
``<out>/labels/batch=<id>`` with overwrite; a retried batch replaces its own output.  The label
table is the upsert of these batches by content: per content, the row of the latest batch.
Progress is saved under ``<out>/checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.labelling import category_matches, normalize_categories, taxonomy_terms
from ..session import work_path
from ..sources.tables import read_table
from .files import BATCH_BYTES, parquet_stream


def best_answer_stream(answers: DataFrame) -> DataFrame:
    """Streaming plan: per content, the latest answer with a non-null result."""
    key = F.struct((-F.unix_micros("answered_at")).alias("t"), (-F.col("attempt")).alias("a"),
                   F.col("result").alias("r"), F.col("answered_at").alias("ts"))
    best = answers.filter(F.col("result").isNotNull()).groupBy("content").agg(F.min(key).alias("b"))
    return best.select("content", F.col("b.r").alias("result"), F.col("b.ts").alias("answered_at"))


def run_label_stream(spark: SparkSession, answers_source: str, terms: list[str], out: str,
                     batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream every answer file now under ``answers_source`` into ``out``; return the label table."""
    stream = parquet_stream(spark, answers_source, batch_bytes)
    labels = f"{out}/labels"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.withColumn("category", normalize_categories(category_matches(F.col("result"), terms)))
        labelled.write.mode("overwrite").parquet(f"{labels}/batch={batch_id}")

    query = (best_answer_stream(stream).writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return label_table(spark, labels)


def label_table(spark: SparkSession, labels: str) -> DataFrame:
    """Upsert of the per-batch label rows: per content, the row written by the latest batch."""
    rows = spark.read.parquet(labels)
    latest = F.max_by(F.struct("result", "answered_at", "category"), "batch")
    return rows.groupBy("content").agg(latest.alias("l")).select("content", "l.result", "l.answered_at", "l.category")


def stream_label_answers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labels of ``<folder>/model_answers.parquet`` streamed in file order, against the folder's taxonomy."""
    out = out or work_path(spark, "label-stream")
    terms = taxonomy_terms(read_table(spark, folder, "taxonomy_terms"))
    return run_label_stream(spark, f"{folder.rstrip('/')}/model_answers.parquet", terms, out)


STREAM_LABEL_ANSWERS_SQL = """
WITH p AS (SELECT string_agg(regexp_escape(term), '|' ORDER BY line_no) AS pattern FROM taxonomy_terms
           WHERE regexp_replace(term, '^\\s+|\\s+$', '', 'g') <> ''),
ok AS (SELECT content, result, answered_at FROM (
  SELECT content, result, answered_at,
         row_number() OVER (PARTITION BY content ORDER BY answered_at DESC, attempt DESC, result) AS rn
  FROM model_answers WHERE result IS NOT NULL) WHERE rn = 1)
SELECT content, result, answered_at,
  coalesce(array_to_string(list_sort(list_distinct(
    CASE WHEN pattern IS NULL THEN []::VARCHAR[] ELSE regexp_extract_all(result, pattern) END)), '|'), '') AS category
FROM ok, p
"""
