"""Source and sink jobs: each writes the observations to a fresh folder under the
shared checkpoint folder and reads the written layer back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.plans import sqltext as _q
from harvestlake.plans.tables import landing_lines, observations
from harvestlake.schema import PARTITION_COLUMNS, partitioned_schema
from harvestlake.session import new_work_dir
from harvestlake.sources import landing, storage


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The observations as stored, with their stored schema."""
    return storage.read_layer(spark, f"{root.rstrip('/')}/field_observations.parquet")


def partitioned_scan(spark: SparkSession, root: str) -> DataFrame:
    """Observations written as Crop=/Region= folders, read back with the known schema."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "partitioned-scan")
    storage.write_layer(obs, path, partition_by=PARTITION_COLUMNS)
    return storage.read_layer(spark, path, partitioned_schema(obs.schema))


def csv_layer_scan(spark: SparkSession, root: str) -> DataFrame:
    """Observations written as several header CSV files and read back from every .csv file."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "csv-layer")
    storage.write_layer(obs, path, "csv")
    return storage.read_layer(spark, path, obs.schema, fmt="csv")


def parquet_sink_compact(spark: SparkSession, root: str) -> DataFrame:
    """Observations written as exactly one Parquet file; the folder read back."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "parquet-compact")
    storage.write_layer(obs, path, files=1)
    return storage.read_layer(spark, path)


def csv_sink_compact(spark: SparkSession, root: str) -> DataFrame:
    """Observations written as exactly one header CSV file; the folder read back."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "csv-compact")
    storage.write_layer(obs, path, "csv", files=1)
    return storage.read_layer(spark, path, obs.schema, fmt="csv")


def parquet_sink_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Observations written as Crop=/Region= Parquet folders, replacing the layer."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "parquet-partitioned")
    storage.write_layer(obs, path, partition_by=PARTITION_COLUMNS)
    return storage.read_layer(spark, path, partitioned_schema(obs.schema))


def csv_sink_parallel(spark: SparkSession, root: str) -> DataFrame:
    """Observations written by parallel tasks as header CSV files; the folder read back."""
    obs = observations(spark, root)
    path = new_work_dir(spark, "csv-parallel")
    storage.write_layer(obs, path, "csv")
    return storage.read_layer(spark, path, obs.schema, fmt="csv")


def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file parsed by its own header into one typed table; no file rejected."""
    return landing.parse_landing(landing_lines(spark, root), reject_missing=False)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Read back from Crop=/Region= folders: partition columns last, empty labels as NULL.
_PARTITIONED_READBACK = (
    "SELECT " + _q.observation_select(drop=("Crop", "Region"))
    + ", nullif(Crop, '') AS Crop, nullif(Region, '') AS Region FROM field_observations")

PARQUET_SCAN_SQL = "SELECT * FROM field_observations"
PARTITIONED_SCAN_SQL = _PARTITIONED_READBACK
PARQUET_SINK_PARTITIONED_SQL = _PARTITIONED_READBACK
PARQUET_SINK_COMPACT_SQL = "SELECT * FROM field_observations"

# Read back from header CSV files: values exact, empty strings as NULL.
_CSV_READBACK = "SELECT " + _q.observation_select(
    {c: f"nullif({c}, '')" for c in ["Region", "Soil_Type", "Crop", "Weather_Condition", "source_file", "notes"]}
) + " FROM field_observations"

CSV_LAYER_SCAN_SQL = _CSV_READBACK
CSV_SINK_COMPACT_SQL = _CSV_READBACK
CSV_SINK_PARALLEL_SQL = _CSV_READBACK

CSV_INGEST_SQL = f"SELECT {_q.LANDING_COLUMNS_SQL} FROM {_q.LANDING_ROWS_SQL}"
