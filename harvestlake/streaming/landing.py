"""Continuous ingestion of landing-zone files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestlake.schema import BRONZE_SCHEMA, REQUIRED_COLUMNS
from harvestlake.sources import landing
from harvestlake.streaming.sources import committed_batches, run_to_completion, write_batch

REJECTED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                T.StructField("missing_required", T.ArrayType(T.StringType()))])


def bronze_stream(spark: SparkSession, lines: DataFrame, bronze: str, rejected: str, checkpoint: str) -> DataFrame:
    """Append each micro-batch of whole landing files to bronze, exactly once.

    A batch's files are parsed and accepted or rejected by the same rules as
    the batch load; accepted rows go to ``bronze/batch_id=N`` and rejected
    file names to ``rejected/batch_id=N``, both overwritten on a replay. The
    checkpoint records which source files are committed, so a restart resumes
    after the last committed batch: no file is ingested twice or skipped.
    Each source file must hold whole landing files (a landing file is never
    split across micro-batches); a batch with lines of a file but not its
    header raises an error and writes nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        headless = batch.groupBy("file_name").agg(F.min("line_no").alias("first")).where("first > 1").first()
        if headless:
            raise ValueError(f"lines of {headless['file_name']} came without their header")
        write_batch(landing.parse_landing(batch, REQUIRED_COLUMNS, reject_missing=True), bronze, batch_id)
        write_batch(landing.rejected_files(batch, REQUIRED_COLUMNS), rejected, batch_id)

    run_to_completion(lines.writeStream.foreachBatch(process), checkpoint)
    return committed_batches(spark, bronze, BRONZE_SCHEMA).drop("batch_id")


def rejected_stream_files(spark: SparkSession, rejected: str) -> DataFrame:
    """The landing files rejected so far by ``bronze_stream``, with their missing columns."""
    return committed_batches(spark, rejected, REJECTED_SCHEMA).drop("batch_id")
