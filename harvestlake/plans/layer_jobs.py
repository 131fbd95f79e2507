"""Layer jobs: bronze, silver and gold builds, the full refresh and layer maintenance.

Each job writes under a fresh folder of the shared checkpoint folder and
returns the layer read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators import versions
from harvestlake.plans import layers
from harvestlake.plans import sqltext as _q
from harvestlake.plans.tables import landing_lines, observations
from harvestlake.schema import PARTITION_COLUMNS, partitioned_schema
from harvestlake.session import lasting_dir, new_work_dir
from harvestlake.sources import landing, storage

# Start of the incremental merge in the upsert job: rows loaded from then on are merged.
UPSERT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landing files into typed bronze, rejecting files without a required column."""
    return layers.build_bronze(spark, landing_lines(spark, root), new_work_dir(spark, "bronze"))


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """The observations cleaned and featured into the partitioned silver layer."""
    return layers.build_silver(spark, observations(spark, root), new_work_dir(spark, "silver"))


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver built from the observations, then projected into the gold layer."""
    work = new_work_dir(spark, "gold")
    silver = layers.build_silver(spark, observations(spark, root), work)
    return layers.build_gold(spark, silver, work)


def insight_report(spark: SparkSession, root: str) -> DataFrame:
    """The three chart feeds aggregated from the stored gold layer."""
    work = new_work_dir(spark, "insights")
    silver = layers.build_silver(spark, observations(spark, root), work)
    layers.build_gold(spark, silver, work)
    gold = storage.read_layer(spark, layers.layer_paths(work, "gold")[0])
    return layers.insight_feeds(gold)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Landing files through bronze, silver and gold in one run; the gold rows.

    Each data folder has a lasting lake, so a call after a stop resumes the unfinished run.
    """
    lake = f"{lasting_dir(spark)}/lakes/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    gold, _counts = layers.medallion_refresh(spark, landing_lines(spark, root), lake)
    return gold


def silver_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest versions before the cutoff, then later rows merged in by obs_id."""
    obs = observations(spark, root)
    work = new_work_dir(spark, "upsert")
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp")
    start = versions.latest_versions(obs.where(F.col("loaded_at") < cutoff))
    storage.write_layer(start, f"{work}/v0")
    incoming = obs.where(F.col("loaded_at") >= cutoff)
    merged = versions.merge_latest(storage.read_layer(spark, f"{work}/v0"), incoming)
    storage.write_layer(merged, f"{work}/v1")
    return storage.read_layer(spark, f"{work}/v1")


def crop_partition_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """A Crop/Region layer whose Maize folders alone are rewritten without exact copies."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "crop-rewrite")
    storage.write_layer(obs, path, partition_by=PARTITION_COLUMNS)
    layers.rewrite_partitions(obs, path, "Crop", "Maize")
    return storage.read_layer(spark, path, partitioned_schema(obs.schema))


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landing data line that cannot load cleanly, with its reason, stored as a table of its own."""
    path = new_work_dir(spark, "quarantine")
    storage.write_layer(landing.quarantine(landing_lines(spark, root)), path)
    return storage.read_layer(spark, path)


def csv_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each landing file's header against the expected observation columns."""
    return landing.header_drift(landing_lines(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SILVER_BUILD_SQL = _q.SILVER_READBACK_SQL

GOLD_BUILD_SQL = _q.GOLD_SQL

INSIGHT_REPORT_SQL = f"""
WITH gold AS ({_q.GOLD_SQL})
SELECT 'yield_by_support' AS chart, CAST(Support_Level AS BIGINT) AS x_bin, CAST(NULL AS BIGINT) AS y_bin,
       count(*) AS n, avg(Yield_tons_per_hectare) AS mean_y
FROM gold WHERE Support_Level IS NOT NULL AND Yield_tons_per_hectare IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'yield_vs_rainfall', CAST(floor(Rainfall_Deviation / 5.0) AS BIGINT), CAST(floor(Yield_tons_per_hectare) AS BIGINT),
       count(*), avg(Yield_tons_per_hectare)
FROM gold WHERE {_q.finite('Rainfall_Deviation')} AND {_q.finite('Yield_tons_per_hectare')} GROUP BY 1, 2, 3
UNION ALL
SELECT 'yield_vs_climate_stress', CAST(floor(Climate_Stress_Index / 1.0) AS BIGINT),
       CAST(floor(Yield_tons_per_hectare) AS BIGINT), count(*), avg(Yield_tons_per_hectare)
FROM gold WHERE {_q.finite('Climate_Stress_Index')} AND {_q.finite('Yield_tons_per_hectare')} GROUP BY 1, 2, 3
"""

SILVER_UPSERT_SQL = f"SELECT * FROM {_q.LATEST_OBSERVATIONS_SQL}"

CROP_PARTITION_REWRITE_SQL = f"""
WITH rows AS (
  SELECT * FROM field_observations WHERE Crop IS DISTINCT FROM 'Maize'
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM field_observations WHERE Crop = 'Maize'))
SELECT {_q.observation_select(drop=("Crop", "Region"))}, nullif(Crop, '') AS Crop, nullif(Region, '') AS Region
FROM rows
"""

BRONZE_INGEST_SQL = f"SELECT {_q.LANDING_COLUMNS_SQL} FROM {_q.LANDING_ROWS_SQL} WHERE len(missing_required) = 0"

MEDALLION_REFRESH_SQL = _q.gold_from(
    f"(SELECT * FROM {_q.LANDING_ROWS_SQL} WHERE len(missing_required) = 0)",
    f"(SELECT * FROM {_q.LANDING_ROWS_SQL} WHERE len(missing_required) = 0)")

CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line,
         CASE WHEN len(missing_required) > 0 THEN 'missing_columns'
              WHEN len(fields) <> len(header) THEN 'field_count'
              WHEN {_q.LANDING_BAD_VALUE_SQL} THEN 'bad_value' END AS reason
  FROM {_q.LANDING_BOUND_SQL})
WHERE reason IS NOT NULL
"""

CSV_HEADER_DRIFT_SQL = f"""
WITH counts AS (SELECT file_name, count(*) AS data_lines FROM csv_drops
                WHERE line_no > 1 AND NOT {_q.BLANK_SQL} GROUP BY file_name)
SELECT h.file_name, CAST(len(header) AS INTEGER) AS n_columns, coalesce(c.data_lines, 0) AS data_lines,
       list_filter({_q.EXPECTED_HEADER_SQL}, lambda x: NOT list_contains(header, x)) AS missing,
       list_filter(header, lambda x: NOT list_contains({_q.EXPECTED_HEADER_SQL} || ['obs_id'], x)) AS extra,
       list_filter(header, lambda x: list_contains({_q.EXPECTED_HEADER_SQL}, x))
         <> list_filter({_q.EXPECTED_HEADER_SQL}, lambda x: list_contains(header, x)) AS reordered,
       len(list_filter(['N', 'P', 'K', 'Soil_Fertility_Index'], lambda x: NOT list_contains(header, x))) > 0
         AS rejected
FROM {_q.LANDING_HEADERS_SQL} h LEFT JOIN counts c USING (file_name)
"""
