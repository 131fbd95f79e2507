"""Streaming jobs on tables stored as folders of part files, in no order, and called again."""

import os

import pytest
from pyspark.sql import functions as F

from harvestlake.streaming import jobs, landing

from compare import assert_same_rows, spark_rows
from data_folders import scale_dir

JOBS = [(jobs.weather_stream_dedup, "weather_feed"), (jobs.weather_hourly_stream, "weather_feed"),
        (jobs.streaming_row_features, "field_observations"), (jobs.regional_rainfall_stream, "field_observations"),
        (jobs.bronze_stream_ingest, "csv_drops")]


@pytest.mark.parametrize("job,table", JOBS, ids=lambda x: getattr(x, "__name__", x))
def test_shuffled_parts_give_the_same_rows_once(spark, scratch, job, table):
    whole = scale_dir("sf0.001")
    spark.read.parquet(f"{whole}/{table}.parquet").repartition(5).write.parquet(f"{scratch}/{table}.parquet")
    expected = spark_rows(job(spark, whole))
    assert expected
    assert_same_rows(spark_rows(job(spark, scratch)), expected)
    assert_same_rows(spark_rows(job(spark, scratch)), expected)  # nothing is added by a second call


def test_lines_without_their_header_are_an_error(spark, scratch):
    lines = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "csv_drops.parquet"))
    lines.where(F.col("line_no") > 1).write.parquet(f"{scratch}/lines")
    stream = spark.readStream.schema(lines.schema).parquet(f"{scratch}/lines")
    with pytest.raises(Exception, match="without their header"):
        landing.bronze_stream(spark, stream, f"{scratch}/bronze", f"{scratch}/rejected", f"{scratch}/checkpoint")
