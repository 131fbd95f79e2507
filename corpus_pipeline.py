"""From raw documents to token ids for training: filter, remove repeats, mix the sources, encode.

Every stage works on what the one before it kept. ``run`` writes each stage's
result as Parquet to the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.llm import bpe, line_dedup, quality_rules, simhash, source_mixing
from harvestlake.llm.jobs import WORD_TOKENIZER
from harvestlake.llm.tables import documents, saved, tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that repeat an earlier one go; every document stays."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the ``position`` that mixes the sources in their target proportions."""
    return source_mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, the text that they decode to, and its ``position``, by which the rows are sorted.

    Spark reads files by size, so the order in which they were written is lost and has to be made again.
    """
    return bpe.encode_documents(docs.orderBy("position"), tokenizer_file(WORD_TOKENIZER), ("position",))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
