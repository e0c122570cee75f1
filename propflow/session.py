"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

# Largest lookup side, in bytes of its values, that a join broadcasts to every executor.
BROADCAST_BYTE_LIMIT = 128 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a
    local-mode session without one gets a fresh private folder, which is then registered
    as its checkpoint directory; a cluster session without a shared folder is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="propflow-")
    spark.sparkContext.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _value_bytes(field: StructField) -> Column:
    """About how much memory a value takes: strings and numbers, and arrays of them."""
    c, kind = F.col(field.name), field.dataType
    if isinstance(kind, ArrayType):
        text = F.octet_length(F.concat_ws("", c)) if isinstance(kind.elementType, StringType) else F.lit(0)
        return F.coalesce(F.greatest(F.size(c), F.lit(0)) * 8 + text, F.lit(0)) + 16
    return F.coalesce(F.octet_length(c), F.lit(0)) + 16 if isinstance(kind, StringType) else F.lit(8)


def checked_broadcast(lookup: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``lookup`` only when its values are measured to take at most ``limit`` bytes.

    Larger lookups are returned unchanged, so the planner falls back to a shuffle join.
    """
    row = sum((_value_bytes(f) for f in lookup.schema), F.lit(16)).cast("long")
    size = lookup.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(lookup) if size <= limit else lookup


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row of each ``key``, for keys that seldom repeat.

    Rows are sent to their key's partition first.  ``dropDuplicates`` alone would also sort every task's input before that,
    in memory that grows with the files, and find next to nothing to drop.
    """
    return rows.repartition(key).dropDuplicates([key])


def cut_lineage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used before jobs that iterate over the same input, so retries after a lost executor
    re-read files instead of recomputing the whole upstream plan.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
