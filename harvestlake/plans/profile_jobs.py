"""Profiling, versioning and data-quality jobs over the observations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators import profiling, quality, versions
from harvestlake.plans import sqltext as _q
from harvestlake.plans.tables import observations
from harvestlake.schema import LABEL_COLUMNS, MEASURES, WEATHER_VOCABULARY


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and each column's name and type."""
    return profiling.table_profile(observations(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column in one pass."""
    return profiling.null_counts(observations(spark, root))


def column_means(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table mean of every measure: the imputation fill values."""
    return profiling.column_means(observations(spark, root), MEASURES)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten observations by obs_id then loaded_at."""
    return profiling.preview(observations(spark, root), 10, ["obs_id", "loaded_at"])


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every raw label value with its row count and, for weather, its vocabulary flag."""
    return profiling.label_vocabulary(observations(spark, root), LABEL_COLUMNS,
                                      {"Weather_Condition": WEATHER_VOCABULARY})


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, NaN counts, mean, spread and range of each measure."""
    return profiling.feature_summary(observations(spark, root), MEASURES)


def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The observations without exact duplicate rows."""
    return versions.drop_exact_copies(observations(spark, root))


def latest_observation_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered version of each observation."""
    return versions.latest_versions(observations(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed more than seven days after they were recorded."""
    return versions.late_rows(observations(spark, root), days=7.0)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of exact copies and superseded versions."""
    return versions.duplicate_report(observations(spark, root))


def load_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: volume, files and counts of missing or unexpected values."""
    return quality.load_quality_daily(observations(spark, root), WEATHER_VOCABULARY)


def rainfall_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall readings more than three standard deviations from their region's mean."""
    return quality.group_outliers(observations(spark, root), "Rainfall_mm", ["Region"], 3.0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _q.OBSERVATION_COLUMNS_SQL.split(", ")
) + " FROM field_observations"

COLUMN_MEANS_SQL = "SELECT " + ", ".join(f"avg({c}) AS {c}" for c in MEASURES) + " FROM field_observations"

PREVIEW_SQL = "SELECT * FROM field_observations ORDER BY obs_id, loaded_at LIMIT 10"

LABEL_VOCABULARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, "
    + ("coalesce(" + c + " IN ('Sunny', 'Rainy', 'Cloudy'), false)" if c == "Weather_Condition" else "CAST(NULL AS BOOLEAN)")
    + f" AS in_vocabulary FROM field_observations GROUP BY {c}"
    for c in LABEL_COLUMNS
)

FEATURE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, count(*) FILTER (WHERE isnan(x)) AS n_nan, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS x, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS v "
    f"FROM field_observations)"
    for c in MEASURES
)

OBSERVATION_DEDUP_SQL = "SELECT DISTINCT * FROM field_observations"

LATEST_OBSERVATION_VERSION_SQL = f"SELECT * FROM {_q.LATEST_OBSERVATIONS_SQL}"

LATE_ARRIVALS_SQL = (
    "SELECT obs_id, recorded_at, loaded_at, (epoch_us(loaded_at) - epoch_us(recorded_at)) / 3600000000.0 AS lag_hours "
    "FROM field_observations WHERE recorded_at IS NOT NULL "
    "AND epoch_us(loaded_at) - epoch_us(recorded_at) > 7 * 86400000000")

DUPLICATE_REPORT_SQL = """
WITH ranked AS (
  SELECT obs_id, loaded_at, max(loaded_at) OVER (PARTITION BY obs_id) AS latest FROM field_observations)
SELECT
  (SELECT count(*) FROM field_observations) AS n_rows,
  (SELECT count(DISTINCT obs_id) FROM field_observations) AS n_ids,
  (SELECT count(*) FROM field_observations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM field_observations))
    AS exact_copies,
  (SELECT count(*) FROM (SELECT obs_id FROM field_observations GROUP BY obs_id HAVING count(DISTINCT loaded_at) > 1))
    AS ids_with_versions,
  (SELECT count(*) FROM ranked WHERE loaded_at < latest) AS superseded_rows
"""

LOAD_QUALITY_DAILY_SQL = f"""
SELECT CAST({_q.utc('loaded_at')} AS DATE) AS load_date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
  count(*) FILTER (WHERE Yield_tons_per_hectare IS NULL) AS n_null_yield,
  count(*) FILTER (WHERE Region IS NULL OR Region = '') AS n_null_region,
  count(*) FILTER (WHERE Weather_Condition IS NOT NULL AND Weather_Condition NOT IN ('Sunny', 'Rainy', 'Cloudy'))
    AS n_bad_weather,
  count(*) FILTER (WHERE isnan(Rainfall_mm) OR Rainfall_mm < 0 OR Rainfall_mm > 10000) AS n_bad_rainfall
FROM field_observations GROUP BY 1
"""

RAINFALL_OUTLIERS_SQL = """
SELECT obs_id, loaded_at, Region, Rainfall_mm, (Rainfall_mm - m) / s AS z FROM (
  SELECT *, avg(Rainfall_mm) OVER (PARTITION BY Region) AS m, stddev_pop(Rainfall_mm) OVER (PARTITION BY Region) AS s
  FROM field_observations WHERE Rainfall_mm IS NOT NULL AND NOT isnan(Rainfall_mm))
WHERE s > 0 AND abs(Rainfall_mm - m) > 3 * s
"""

TABLE_PROFILE_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM field_observations) AS n_rows, CAST(count(*) OVER () AS INTEGER) AS n_columns
FROM (DESCRIBE field_observations)
"""
