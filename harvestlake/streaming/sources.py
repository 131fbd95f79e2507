"""Streaming sources and the batch-keyed sink helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestlake.sources import storage


def stream_files(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    Files are picked up oldest first, at most ``max_files_per_trigger`` per
    micro-batch (None: all that wait); a file is read whole within one batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a query that processes all available input, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per-batch output: replaying a batch overwrites its own folder only."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def committed_batches(spark: SparkSession, folder: str, schema: T.StructType,
                      before: int | None = None) -> DataFrame:
    """Rows written by ``write_batch`` (with their batch_id), optionally only earlier batches."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not storage.path_exists(spark, folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(folder)
    return df.where(F.col("batch_id") < before) if before is not None else df
