"""Daily touch counts maintained from the touch log read as a stream.

Each micro-batch drops the touches whose ``touch_id`` came before and counts the rest per (uid, action,
product_line, day):

* de-duplication has no time bound: a copy is dropped however late it arrives, and no row is
  dropped for being late (the log holds rows with unset clocks at 1970, so an event-time
  watermark would discard valid rows).  The ids are a table that each batch joins and adds to, so they
  take no memory and are read in bulk instead of one by one;
* a batch writes its ids to ``<out>/ids/batch=<id>`` and its counts to ``<out>/updates/batch=<id>`` with
  overwrite, and joins only the ids of earlier batches.  So a retried batch replaces its own output and never
  double-counts;
* progress is saved under ``<out>/checkpoint``; a restart from it neither loses nor re-counts rows.

The final table adds up each key's counts of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators.behaviour import clean_touches
from ..session import work_path
from .files import BATCH_BYTES, parquet_stream

KEYS = ["uid", "action", "product_line", "day"]


def new_touches(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Valid touches with their UTC day, one per ``touch_id``, without those whose id is in ``seen``."""
    touches = clean_touches(batch).dropDuplicates(["touch_id"]).select("touch_id", "uid", "action", "product_line", utc_date(F.col("ts")).alias("day"))
    if seen is None:
        return touches
    seen = seen.select(F.col("touch_id").alias("seen_id"))
    return touches.join(seen, F.col("touch_id").eqNullSafe(F.col("seen_id")), "left_anti")


def run_daily_touch_counts(spark: SparkSession, source: str, out: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream every file now present under ``source`` into ``out``, then return the final counts.

    Calling it again with the same ``out`` resumes from the saved progress and reads only new files.
    """
    ids, updates = f"{out}/ids", f"{out}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = session.read.parquet(ids).filter(F.col("batch") < batch_id) if batch_id else None
        new_touches(batch, seen).write.mode("overwrite").parquet(f"{ids}/batch={batch_id}")
        counts = session.read.parquet(f"{ids}/batch={batch_id}").groupBy(*KEYS).agg(F.count("*").alias("touches"))
        counts.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    query = (parquet_stream(spark, source, batch_bytes).writeStream.option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return total_counts(spark, updates)


def total_counts(spark: SparkSession, updates: str) -> DataFrame:
    """Per key, the sum of the counts of all micro-batches."""
    return spark.read.parquet(updates).groupBy(*KEYS).agg(F.sum("touches").alias("touches"))


def stream_touch_daily_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily touch counts of ``<folder>/touch_log.parquet`` streamed in file order."""
    out = out or work_path(spark, "touch-daily-stream")
    return run_daily_touch_counts(spark, f"{folder.rstrip('/')}/touch_log.parquet", out)


STREAM_TOUCH_DAILY_COUNTS_SQL = """
WITH t AS (
  SELECT DISTINCT touch_id, uid, ts, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS action,
         lower(regexp_replace(product_line, '^\\s+|\\s+$', '', 'g')) AS product_line
  FROM touch_log WHERE uid IS NOT NULL)
SELECT uid, action, product_line, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS touches
FROM t
WHERE action IN ('send','click','call','pick','call_send','call_click') AND product_line IN ('insure','loan')
GROUP BY uid, action, product_line, CAST(timezone('UTC', ts) AS DATE)
"""
