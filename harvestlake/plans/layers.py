"""Bronze, silver and gold layers and the jobs that build them.

Each ``build_*`` writes Parquet (the source of truth) and exports its CSV
copy from the Parquet just written, so the layer's plan runs once. Layers go
to ``<root>/<layer>/parquet`` and ``<root>/<layer>/csv``.
"""

from __future__ import annotations

import decimal
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestlake.functions.numeric import is_finite_double
from harvestlake.operators import cleaning, columns, features
from harvestlake.schema import (
    GOLD_COLUMNS, MEASURES, PARTITION_COLUMNS, REQUIRED_COLUMNS, WEATHER_VOCABULARY, YIELD, partitioned_schema,
)
from harvestlake.session import new_work_dir
from harvestlake.sources import landing, storage


def layer_paths(root: str, layer: str) -> tuple[str, str]:
    return f"{root}/{layer}/parquet", f"{root}/{layer}/csv"


# ---------------------------------------------------------------- silver rules

def _regional_step(regional: DataFrame | None, regional_rows: int | None = None):
    """Add Avg_Rainfall and Rainfall_Deviation: from a precomputed per-region table when given."""
    def step(d: DataFrame) -> DataFrame:
        if regional is None:
            return features.with_group_deviation(d, "Rainfall_cm", ["Region"], "Rainfall_Deviation", "Avg_Rainfall")
        joined = features.attach_group_values(d, regional, ["Region"], regional_rows)
        return features.with_deviation(joined, "Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation")
    return step


def silver_steps(regional: DataFrame | None = None, regional_rows: int | None = None) -> list:
    """The silver feature steps, each guarded by the columns it needs."""
    return [
        (["Rainfall_mm"], lambda d: cleaning.convert_unit(d, "Rainfall_mm", "Rainfall_cm", 10.0)),
        (["Temperature_Celsius"], lambda d: columns.rename_columns(
            cleaning.round_columns(d, ["Temperature_Celsius"]), {"Temperature_Celsius": "Temperature_C"})),
        ([], lambda d: cleaning.flags_to_int(d, ["Fertilizer_Used", "Irrigation_Used"])),
        (["Rainfall_cm", "Region"], _regional_step(regional, regional_rows)),
        (["N", "P", "K"], lambda d: features.with_ratios(
            features.with_row_mean(d, ["N", "P", "K"], "Soil_Fertility_Index"), [("N", "P"), ("P", "K"), ("N", "K")])),
        (["Fertilizer_Used", "Irrigation_Used"], lambda d: features.with_flag_sum(
            d, ["Fertilizer_Used", "Irrigation_Used"], "Support_Level")),
        (["Weather_Condition"], lambda d: features.one_hot(d, "Weather_Condition", WEATHER_VOCABULARY, "Weather_")),
        (["Rainfall_Deviation", "Temperature_C", "Days_to_Harvest"], lambda d: features.with_stress_index(d)),
    ]


def to_silver(df: DataFrame, means: dict | None = None, measures: Sequence[str] = MEASURES,
              regional: DataFrame | None = None, regional_rows: int | None = None) -> DataFrame:
    """Clean a bronze table and add the engineered features.

    Imputation comes first (measures only, identifiers untouched), then, on the
    imputed values: rounded rainfall and its centimetres, rounded temperature
    renamed Temperature_C, integer flags, regional mean and deviation, the
    recomputed fertility index, nutrient ratios, support level, weather
    indicators and the climate stress index. A feature whose inputs are
    absent is skipped, and so is everything derived from it.

    ``means`` are precomputed fill values; ``regional`` a precomputed table of
    (Region, Avg_Rainfall) over the imputed values (see ``silver_statistics``).
    """
    present = [m for m in measures if m in df.columns]
    df = cleaning.impute_mean(df, present, means=means)
    return columns.derive_available(df, silver_steps(regional, regional_rows))


def to_gold(silver: DataFrame) -> DataFrame:
    """The curated projection: the gold columns silver has, in gold order."""
    return columns.select_available(silver, GOLD_COLUMNS)


def silver_statistics(df: DataFrame, measures: Sequence[str] = MEASURES, region: str = "Region",
                      rainfall: str = "Rainfall_mm") -> tuple[dict, dict, DataFrame | None, int]:
    """Everything silver needs from bronze, in one grouped pass by region.

    Per region: NULL counts of every column, sums and counts of every
    measure (integers summed as exact decimals), and the sum and count of the
    rounded rainfall in cm. The small per-region table is checkpointed to
    the shared checkpoint folder; from it come the whole-table NULL counts
    and fill means (one row to the driver) and the per-region mean rainfall
    of the imputed values:
    (sum of stored cm + NULL count * cm of the fill mean) / rows with rainfall.
    Returns (nulls, means, regional table or None when there is no region or
    rainfall column, number of regions).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [m for m in measures if m in df.columns]
    aggs = [F.count_if(F.col(c).isNull()).alias("nulls__" + c) for c in df.columns]
    for m in present:
        exact = isinstance(types[m], (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        value = F.col(m).cast("decimal(38,0)") if exact else F.col(m).cast("double")
        aggs += [F.sum(value).alias("sum__" + m), F.count(F.col(m)).alias("n__" + m)]
    with_regions = region in df.columns and rainfall in present
    if with_regions:
        cm = F.round(F.round(F.col(rainfall), 2) / F.lit(10.0), 2)
        aggs += [F.sum(cm).alias("__cm_sum")]
        stats = df.groupBy(region).agg(*aggs).checkpoint(eager=True)
    else:
        stats = df.agg(*aggs)
    total = stats.agg(F.count(F.lit(1)).alias("__groups"),
                      *[F.sum("nulls__" + c).alias("nulls__" + c) for c in df.columns],
                      *[F.sum("sum__" + m).alias("sum__" + m) for m in present],
                      *[F.sum("n__" + m).alias("n__" + m) for m in present]).first()
    nulls = {c: int(total["nulls__" + c] or 0) for c in df.columns}
    means = {}
    for m in present:
        n = total["n__" + m] or 0
        s = total["sum__" + m]
        if n == 0 or s is None:
            means[m] = None
        elif isinstance(s, decimal.Decimal):
            with decimal.localcontext(decimal.Context(prec=60)):
                means[m] = s / decimal.Decimal(n)
        else:
            means[m] = s / n
    if not with_regions:
        return nulls, means, None, 0
    m = means.get(rainfall)
    m = None if m is None else float(m)
    n_known = F.col("n__" + rainfall)
    n_missing = F.col("nulls__" + rainfall)
    if m is None:
        mean_cm = F.try_divide(F.col("__cm_sum"), n_known.cast("double"))
    else:
        fill_cm = F.round(F.round(F.lit(m), 2) / F.lit(10.0), 2)
        filled = F.when(n_missing > 0, n_missing.cast("double") * fill_cm).otherwise(F.lit(0.0))
        known_sum = F.when(n_known > 0, F.col("__cm_sum")).otherwise(F.lit(0.0))
        mean_cm = F.try_divide(known_sum + filled, (n_known + n_missing).cast("double"))
    regional = stats.select(region, F.round(mean_cm, 2).alias("Avg_Rainfall"))
    return nulls, means, regional, int(total["__groups"])


# ---------------------------------------------------------------- layer builds

def build_bronze(spark: SparkSession, lines: DataFrame, root: str, report: dict | None = None) -> DataFrame:
    """Landing lines -> typed bronze rows of accepted files, as Parquet plus a CSV copy.

    Files whose header lacks a required column are checked from the headers
    alone, named in ``<root>/bronze/rejected``, and contribute no rows. A
    rerun on the same lines replaces the layer with the same rows.
    """
    bronze_pq, bronze_csv = layer_paths(root, "bronze")
    rejected = landing.rejected_files(lines, REQUIRED_COLUMNS)
    storage.write_layer(rejected, f"{root}/bronze/rejected", files=1)
    rows = landing.parse_landing(lines, REQUIRED_COLUMNS, reject_missing=True)
    storage.write_layer(rows, bronze_pq)
    schema = rows.schema
    storage.export_csv_copy(spark, bronze_pq, bronze_csv, schema)
    _record(spark, report, "bronze", bronze_pq)
    return storage.read_layer(spark, bronze_pq, schema)


def _record(spark: SparkSession, report: dict | None, layer: str, parquet_path: str) -> None:
    """Keep a written layer's row count (from Parquet footers) in ``report``."""
    if report is not None:
        report[layer] = storage.parquet_rows(spark, parquet_path)


def build_bronze_from_csv(spark: SparkSession, source: str, root: str, schema: T.StructType | None = None,
                          **options) -> DataFrame:
    """A header CSV file (or folder) -> bronze Parquet plus a CSV copy.

    Types are inferred unless ``schema`` is given; then the header must have
    its names in its order. Names are checked before anything is written; a
    missing path raises ``FileNotFoundError``. The rows are first written
    to the shared work folder, so a load that fails on the way, such as on one file of
    a folder, leaves the old layer as it was.
    """
    if schema is not None and (header := storage.csv_header(spark, source, **options)) != schema.names:
        raise ValueError(f"the header of {source} is {header}, not {schema.names}")
    raw = storage.read_csv(spark, source, schema, **options)
    columns.require_columns(raw, REQUIRED_COLUMNS)
    bronze_pq, bronze_csv = layer_paths(root, "bronze")
    staged = new_work_dir(spark, "bronze-load")
    storage.write_layer(raw, staged)
    storage.write_layer(storage.read_layer(spark, staged, raw.schema), bronze_pq)
    storage.export_csv_copy(spark, bronze_pq, bronze_csv, raw.schema)
    return storage.read_layer(spark, bronze_pq, raw.schema)


def run_pipeline(spark: SparkSession, source: str, root: str, schema: T.StructType | None = None,
                 **options) -> DataFrame:
    """CSV file -> bronze -> silver -> gold under ``root``, in one session; returns gold."""
    bronze = build_bronze_from_csv(spark, source, root, schema, **options)
    silver = build_silver(spark, bronze, root)
    return build_gold(spark, silver, root)


def build_silver(spark: SparkSession, bronze: DataFrame, root: str, report: dict | None = None) -> DataFrame:
    """Bronze -> silver, partitioned by Crop then Region, plus a CSV copy.

    One grouped pass over bronze gives the NULL profile (kept in
    ``<root>/silver/profile``), every fill mean and the regional mean
    rainfall of the imputed values; the write pass then scans bronze once,
    joins the small regional table (broadcast when small), rebalances by the
    partition columns and writes. The layer is read back with its known
    schema.
    """
    columns.require_columns(bronze, PARTITION_COLUMNS)
    nulls, means, regional, regions = silver_statistics(bronze)
    silver = to_silver(bronze, means, regional=regional, regional_rows=regions)
    known = partitioned_schema(silver.schema)
    silver_pq, silver_csv = layer_paths(root, "silver")
    storage.write_layer(silver, silver_pq, partition_by=PARTITION_COLUMNS)
    profile = spark.createDataFrame([(c, int(nulls[c]), None if means.get(c) is None else float(means[c]))
                                     for c in bronze.columns],
                                    "column_name string, null_count bigint, fill_mean double")
    storage.write_layer(profile, f"{root}/silver/profile", files=1)
    storage.export_csv_copy(spark, silver_pq, silver_csv, known)
    _record(spark, report, "silver", silver_pq)
    return storage.read_layer(spark, silver_pq, known)


def build_gold(spark: SparkSession, silver: DataFrame, root: str, files: int | None = None,
               report: dict | None = None) -> DataFrame:
    """Silver -> gold projection as Parquet plus a CSV copy; nothing is recomputed."""
    gold = to_gold(silver)
    gold_pq, gold_csv = layer_paths(root, "gold")
    storage.write_layer(gold, gold_pq, files=files)
    storage.export_csv_copy(spark, gold_pq, gold_csv, gold.schema, files=files)
    _record(spark, report, "gold", gold_pq)
    return storage.read_layer(spark, gold_pq, gold.schema)


# ---------------------------------------------------------------- chart feeds

def insight_feeds(gold: DataFrame, rain_width: float = 5.0, stress_width: float = 1.0,
                  yield_width: float = 1.0) -> DataFrame:
    """The three chart feeds of gold in one scan and one aggregation.

    Each gold row emits up to three (chart, x_bin, y_bin, y) entries: its
    support level, its rainfall-deviation bin and its climate-stress bin.
    Entries with a NULL, NaN or infinite member are dropped; one grouped
    aggregate then counts and averages every bin of every chart.
    """
    y = F.col(YIELD).cast("double")

    def binned(chart: str, x: str, width: float):
        valid = is_finite_double(x) & is_finite_double(YIELD)
        return F.struct(F.lit(chart).alias("chart"),
                        F.floor(F.col(x).cast("double") / F.lit(float(width))).cast("bigint").alias("x_bin"),
                        F.floor(y / F.lit(float(yield_width))).cast("bigint").alias("y_bin"),
                        y.alias("y"), valid.alias("valid"))

    support = F.struct(F.lit("yield_by_support").alias("chart"),
                       F.col("Support_Level").cast("bigint").alias("x_bin"),
                       F.lit(None).cast("bigint").alias("y_bin"), y.alias("y"),
                       (F.col("Support_Level").isNotNull() & F.col(YIELD).isNotNull()).alias("valid"))
    entries = [support]
    if "Rainfall_Deviation" in gold.columns:
        entries.append(binned("yield_vs_rainfall", "Rainfall_Deviation", rain_width))
    if "Climate_Stress_Index" in gold.columns:
        entries.append(binned("yield_vs_climate_stress", "Climate_Stress_Index", stress_width))
    exploded = gold.select(F.inline(F.array(*entries))).where(F.col("valid"))
    return exploded.groupBy("chart", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_y"))


# ---------------------------------------------------------------- full refresh

def _layer_done(spark: SparkSession, run_dir: str, layer: str) -> bool:
    return storage.path_exists(spark, f"{run_dir}/{layer}/_DONE")


def _mark_done(spark: SparkSession, run_dir: str, layer: str, rows: int) -> None:
    storage.create_text_file(spark, f"{run_dir}/{layer}/_DONE", json.dumps({"rows": rows}))


def _run_ids(spark: SparkSession, folder: str) -> list[str]:
    return storage.list_files(spark, folder)


def medallion_refresh(spark: SparkSession, lines: DataFrame, root: str) -> tuple[DataFrame, dict]:
    """Landing lines -> bronze -> silver -> gold, restartable after a stop.

    Each run writes its three layers under ``<root>/runs/<run id>``; run ids
    sort by start time. Markers are only ever created, never rewritten: a
    run is announced by ``<root>/_started/<run id>``, a layer counts as
    finished once ``<layer>/_DONE`` exists (written after its Parquet and
    CSV, with the row count from the Parquet footers), and the run is published by ``<root>/_published/<run id>`` after
    gold. A restart resumes the latest started, unpublished run and redoes
    only the layers without a marker. The run's first marker holds the version of
    its input: if the landing files have changed since, a new run starts instead. Readers take the latest published run
    (``current_layer``), so they always see three layers of one run, never a
    mix. Returns the gold rows and the row counts per layer, which must be
    equal.
    """
    published = set(_run_ids(spark, f"{root}/_published"))
    version = storage.input_version(lines)
    pending = [r for r in _run_ids(spark, f"{root}/_started")
               if r not in published and storage.read_text_file(spark, f"{root}/_started/{r}") == version]
    if pending:
        run_id = pending[-1]
    else:
        run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        storage.create_text_file(spark, f"{root}/_started/{run_id}", version)
    run_dir = f"{root}/runs/{run_id}"

    report: dict = {}
    if not _layer_done(spark, run_dir, "bronze"):
        build_bronze(spark, lines, run_dir, report)
        _mark_done(spark, run_dir, "bronze", report["bronze"])
    bronze = storage.read_layer(spark, layer_paths(run_dir, "bronze")[0])

    silver_known = partitioned_schema(to_silver(bronze, {m: 0.0 for m in MEASURES}).schema)
    if not _layer_done(spark, run_dir, "silver"):
        build_silver(spark, bronze, run_dir, report)
        _mark_done(spark, run_dir, "silver", report["silver"])
    silver = storage.read_layer(spark, layer_paths(run_dir, "silver")[0], silver_known)

    if not _layer_done(spark, run_dir, "gold"):
        build_gold(spark, silver, run_dir, report=report)
        _mark_done(spark, run_dir, "gold", report["gold"])
    gold = storage.read_layer(spark, layer_paths(run_dir, "gold")[0])

    counts = {layer: json.loads(storage.read_text_file(spark, f"{run_dir}/{layer}/_DONE"))["rows"]
              for layer in ("bronze", "silver", "gold")}
    if len(set(counts.values())) != 1:
        raise RuntimeError(f"layer row counts differ: {counts}")
    storage.create_text_file(spark, f"{root}/_published/{run_id}")
    return gold, counts


def published_run(spark: SparkSession, root: str) -> str | None:
    """The latest published run id under ``root``, if any."""
    runs = _run_ids(spark, f"{root}/_published")
    return runs[-1] if runs else None


def current_layer(spark: SparkSession, root: str, layer: str, schema: T.StructType | None = None) -> DataFrame:
    """The published version of a layer written by ``medallion_refresh``."""
    run_id = published_run(spark, root)
    if not run_id:
        raise FileNotFoundError(f"no published run under {root}")
    return storage.read_layer(spark, layer_paths(f"{root}/runs/{run_id}", layer)[0], schema)


# ---------------------------------------------------------------- partial rewrites

def rewrite_partitions(df: DataFrame, path: str, key: str, value: str,
                       partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Replace only the folder of ``key = value`` with that value's distinct rows.

    ``key`` is the first partition column. Its folder is replaced whole, so no older folder stays inside it;
    every other value's files stay as they are.
    """
    if partition_by[0] != key:
        raise ValueError(f"{path} is not partitioned by {key} first")
    names = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    replacement = df.where(F.col(key) == F.lit(value)).distinct().drop(key)
    storage.write_layer(replacement, f"{path}/{names.getPartitionPathString(key, value)}", partition_by=partition_by[1:])
