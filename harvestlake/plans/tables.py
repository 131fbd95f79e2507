"""Access to the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_observations")


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_drops")


def weather_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_feed")


def field_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fields")
