"""Counting tokens with a cache: a text seen before, under the same tokenizer, is never encoded again.

The cache is a folder of Parquet files with one row per text: the digest of its
content and its number of tokens, below a folder for each tokenizer version. A
run looks up all documents by digest, encodes one copy of each text that has no
entry, and appends those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.llm.tables import in_pieces, saved, text_or_empty

CACHE_SCHEMA = "digest binary, n_tokens long"


def content_digest(text: str = "text") -> Column:
    """SHA-256 of the text as the tokenizer sees it: a missing text is empty, and nothing else is altered."""
    return F.unhex(F.sha2(text_or_empty(text), 256))


def cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The entries below ``folder``; none if nothing was written yet. Runs that overlapped may have left equal entries."""
    try:
        found = spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def encode_misses(texts: DataFrame, model: bytes) -> DataFrame:
    """``digest`` and ``n_tokens`` for rows of ``digest`` and ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in in_pieces(batches):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(map(len, ids), pa.int64())], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, model: bytes, cache: str) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` under the sentencepiece ``model``.

    Needs the columns ``doc_id`` and ``text``; others are ignored, whatever their names. A missing text
    counts as empty and has 0 of both. Repeated rows stay repeated. ``cache`` is a folder on storage that
    all executors share; entries for this model are read from it and new ones are appended.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"
    rows = docs.select("doc_id", "text", content_digest().alias("digest"))
    keys = saved(rows.select("doc_id", "digest", F.octet_length(text_or_empty()).cast("long").alias("n_bytes")), "text-digests")
    # One row stands for all copies of a text. Only these rows' texts are wanted, and doc_id spreads them evenly.
    missing = (keys.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
               .join(cached_counts(spark, folder), "digest", "left_anti").withColumnRenamed("digest", "first_digest"))
    chosen = rows.join(missing, rows["doc_id"].eqNullSafe(missing["first_id"])
                       & (rows["digest"] == missing["first_digest"]), "left_semi")
    encode_misses(chosen, model).write.mode("append").parquet(folder)
    return keys.join(cached_counts(spark, folder), "digest", "left").select("doc_id", "n_bytes", "n_tokens")
