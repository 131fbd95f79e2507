"""Reading the corpus and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.session import new_work_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to the shared work folder and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """128 bits that stand for a row's doc_id and text, so that it can be found again without moving its text."""
    text = text_or_empty()
    return F.struct(F.xxhash64("doc_id", text).alias("a"), F.xxhash64(text, "doc_id", F.length(text)).alias("b"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names.

    Jobs read it once where they start and send it along, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def in_pieces(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``most_bytes`` of text, or one row if that is longer."""
    for batch in batches:
        column = batch.column(text)
        sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        start = filled = 0
        for row, size in enumerate(sizes):
            if filled and filled + size > most_bytes:
                yield batch.slice(start, row - start)
                start, filled = row, 0
            filled += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
