"""Parquet tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bytes of files that a micro-batch takes.  Each one reads and saves all state partitions, whatever it brings.
BATCH_BYTES = 1 << 30


def parquet_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``source`` in arrival order, about ``batch_bytes`` and at least one file per micro-batch.

    The schema is read once from the current files.  A table stored as a single file is streamed
    from its folder, restricted to that file name, since the file source watches folders.
    """
    batch = spark.read.parquet(source)
    reader = spark.readStream.schema(batch.schema).option("maxBytesPerTrigger", batch_bytes)
    files = batch.inputFiles()
    source = source.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(source.split("://")[-1]):
        parent, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)
