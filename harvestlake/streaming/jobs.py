"""Streaming jobs of (spark, root): each streams one raw table's files from ``root``
into a lasting folder of its own and returns the final table.

A job that is called again goes on where it stopped: it takes in files that came
since, and adds nothing for those it has read. If a file that it has read was
replaced or removed, it starts afresh in a new folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.plans import sqltext as _q
from harvestlake.plans.tables import read_table
from harvestlake.session import lasting_dir
from harvestlake.sources import storage
from harvestlake.streaming import landing, observations, weather
from harvestlake.streaming.sources import stream_files


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream of the table, stored as one file or as a folder of part files.

    Part files need not be in order of arrival, so all that wait are taken as one batch.
    """
    table = read_table(spark, root, name)
    one_file = any(f.endswith(f"/{name}.parquet") for f in table.inputFiles())
    folder, pattern = (root, f"{name}.parquet") if one_file else (f"{root}/{name}.parquet", "*.parquet")
    return stream_files(spark, folder, pattern, table.schema, max_files_per_trigger=None)


FILES = "path string, size long, changed long"


def _files(spark: SparkSession, root: str, name: str) -> set[tuple]:
    """The table's files as they are now: path, size and time of the last change."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(f"{root.rstrip('/')}/{name}.parquet"))
    return {tuple(r) for r in found.select("path", "length", F.unix_micros("modificationTime")).collect()}


@contextmanager
def _work(spark: SparkSession, root: str, job: str, name: str) -> Iterator[str]:
    """Where a job keeps its progress and result for the table ``name`` of the data folder ``root``.

    The stream itself knows files only by their path. So the files that it may have read are listed beside its
    progress, before it starts and, for those that came meanwhile, when it has ended.
    """
    base = f"{lasting_dir(spark)}/streams/{job}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    version = 1
    while storage.path_exists(spark, f"{base}/{version + 1}"):
        version += 1
    listed = lambda: f"{base}/{version}/files"
    known = set()
    if storage.path_exists(spark, listed()):
        known = {tuple(r) for r in spark.read.schema(FILES).parquet(listed()).collect()}
    files = _files(spark, root, name)
    if not known <= files:
        version, known = version + 1, set()

    def note(new: set[tuple]) -> None:
        if new:
            spark.createDataFrame(sorted(new), FILES).coalesce(1).write.mode("append").parquet(listed())

    note(files - known)
    yield f"{base}/{version}"
    note(_files(spark, root, name) - files)


def weather_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The weather feed streamed with each reading passed on once."""
    with _work(spark, root, "weather-first-arrivals", "weather_feed") as work:
        return weather.dedup_stream(spark, _stream(spark, root, "weather_feed"), f"{work}/out", f"{work}/checkpoint")


def weather_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly regional windows of on-time readings from the streamed weather feed."""
    with _work(spark, root, "hourly-weather", "weather_feed") as work:
        return weather.hourly_windows_stream(spark, _stream(spark, root, "weather_feed"), f"{work}/out",
                                             f"{work}/checkpoint")


def rain_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rain events per station, with duration, total and peak, from the streamed weather feed."""
    with _work(spark, root, "station-rain", "weather_feed") as work:
        return weather.rain_events_stream(spark, _stream(spark, root, "weather_feed"), f"{work}/out",
                                          f"{work}/checkpoint")


def streaming_row_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-level silver features computed as observations arrive."""
    with _work(spark, root, "row-features", "field_observations") as work:
        return observations.row_features_stream(spark, _stream(spark, root, "field_observations"), f"{work}/out",
                                                f"{work}/checkpoint")


def regional_rainfall_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each region's running mean rainfall as observations stream in."""
    with _work(spark, root, "regional-rainfall", "field_observations") as work:
        return observations.regional_rainfall_stream(spark, _stream(spark, root, "field_observations"),
                                                     f"{work}/out", f"{work}/checkpoint")


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landing files ingested continuously into bronze, surviving restarts."""
    with _work(spark, root, "bronze-stream", "csv_drops") as work:
        return landing.bronze_stream(spark, _stream(spark, root, "csv_drops"), f"{work}/bronze", f"{work}/rejected",
                                     f"{work}/checkpoint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

WEATHER_STREAM_DEDUP_SQL = f"SELECT * FROM {_q.FIRST_ARRIVALS_SQL}"

WEATHER_HOURLY_STREAM_SQL = f"""
SELECT region, time_bucket(INTERVAL 1 HOUR, read_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (time_bucket(INTERVAL 1 HOUR, read_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n, sum(rainfall_mm) AS total_rain_mm, avg(temperature_c) AS mean_temp_c
FROM {_q.FIRST_ARRIVALS_SQL} WHERE arrived_at <= read_at + INTERVAL 2 HOUR GROUP BY 1, 2, 3
"""

RAIN_EVENT_STREAM_SQL = f"""
WITH wet AS (SELECT station_code, read_at, rainfall_mm,
                    coalesce(read_at - lag(read_at) OVER w >= INTERVAL 6 HOUR, true) AS starts
             FROM {_q.FIRST_ARRIVALS_SQL}
             WHERE arrived_at <= read_at + INTERVAL 2 HOUR AND isfinite(rainfall_mm) AND rainfall_mm > 0
             WINDOW w AS (PARTITION BY station_code ORDER BY read_at)),
     numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY station_code ORDER BY read_at) AS event FROM wet)
SELECT station_code, min(read_at) AS event_start, max(read_at) AS event_end, count(*) AS n,
       sum(rainfall_mm) AS total_rain_mm, max(rainfall_mm) AS max_rain_mm
FROM numbered GROUP BY station_code, event
"""

STREAMING_ROW_FEATURES_SQL = f"""
SELECT obs_id, loaded_at, {_q.r2(_q.r2('Rainfall_mm') + ' / 10')} AS Rainfall_cm,
       {_q.r2('Temperature_Celsius')} AS Temperature_C,
       CAST(Fertilizer_Used AS INTEGER) AS Fertilizer_Used, CAST(Irrigation_Used AS INTEGER) AS Irrigation_Used,
       {_q.r2('CAST(CAST(N AS BIGINT) + P + K AS DOUBLE) / 3')} AS Soil_Fertility_Index,
       {_q.r2(_q.ratio('N', 'P'))} AS N_to_P, {_q.r2(_q.ratio('P', 'K'))} AS P_to_K,
       {_q.r2(_q.ratio('N', 'K'))} AS N_to_K,
       CAST(Fertilizer_Used AS INTEGER) + CAST(Irrigation_Used AS INTEGER) AS Support_Level,
       CASE WHEN Weather_Condition = 'Sunny' THEN 1 ELSE 0 END AS Weather_Sunny,
       CASE WHEN Weather_Condition = 'Rainy' THEN 1 ELSE 0 END AS Weather_Rainy,
       CASE WHEN Weather_Condition = 'Cloudy' THEN 1 ELSE 0 END AS Weather_Cloudy
FROM field_observations
"""

REGIONAL_RAINFALL_STREAM_SQL = f"""
SELECT Region, count(Rainfall_cm) AS n, avg(Rainfall_cm) AS mean_rainfall_cm, {_q.r2('avg(Rainfall_cm)')} AS Avg_Rainfall
FROM (SELECT Region, {_q.r2(_q.r2('Rainfall_mm') + ' / 10')} AS Rainfall_cm FROM field_observations) GROUP BY 1
"""

BRONZE_STREAM_INGEST_SQL = (
    f"SELECT {_q.LANDING_COLUMNS_SQL} FROM {_q.LANDING_ROWS_SQL} WHERE len(missing_required) = 0")
