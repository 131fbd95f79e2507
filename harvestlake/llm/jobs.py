"""Jobs over the corpus tables of a data folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.llm import (
    bpe, byte_bpe, line_dedup, quality_rules, repeated_passages, secret_scan, simhash, source_divergence, source_mixing,
    token_counts, toxicity, whitening,
)
from harvestlake.llm.tables import documents, tokenizer_file
from harvestlake.session import lasting_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
LONGEST_CONTEXT = 4096


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of its lines repeat an earlier line of the corpus."""
    return line_dedup.find_repeated_lines(documents(spark, root))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents in an order that holds every source in its target proportion throughout."""
    return source_mixing.mix_sources(documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels; the rest is held out."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, all spans, and a digest of those of known form."""
    spans = F.col("spans")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    def listed(some):
        name = lambda s: F.element_at(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"] + 1)
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter(spans, lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return secret_scan.find_secrets(documents(spark, root)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans"))


def unrepeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more that stand earlier in the corpus."""
    return repeated_passages.remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text that they decode to."""
    encoded = bpe.encode_documents(documents(spark, root), tokenizer_file(WORD_TOKENIZER))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of each document, and whether they exceed the longest context. Each data folder has its own cache."""
    cache = f"{lasting_dir(spark)}/token-counts/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    counted = token_counts.count_tokens(documents(spark, root), tokenizer_file(PIECE_TOKENIZER), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > LONGEST_CONTEXT)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    return quality_rules.rate_quality(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "votes", "good_probability")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the smallest doc_id of its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, root))


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """For each source of a language, its distance from every other source and the terms it overuses most."""
    return source_divergence.source_divergence(documents(spark, root))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def byte_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and a digest of the bytes that they decode to."""
    return byte_bpe.encode_documents(documents(spark, root), tokenizer_file(BYTE_TOKENIZER)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
