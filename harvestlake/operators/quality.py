"""Data-quality tracking: daily load quality and rainfall outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.numeric import utc_date
from harvestlake.operators.features import attach_group_values


def load_quality_daily(df: DataFrame, vocabulary: Sequence[str], arrival: str = "loaded_at",
                       rainfall_max: float = 10000.0) -> DataFrame:
    """One row per UTC landing date: volume, files and counts of missing or unexpected values.

    ``n_files`` is an exact distinct count per day; Spark plans it as a second
    aggregation level on (day, file), so it stays distributed.
    """
    weather = F.col("Weather_Condition")
    rain = F.col("Rainfall_mm")
    region = F.col("Region")
    return (df.groupBy(utc_date(arrival).alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_if(F.col("Yield_tons_per_hectare").isNull()).alias("n_null_yield"),
        F.count_if(region.isNull() | (region == "")).alias("n_null_region"),
        F.count_if(weather.isNotNull() & ~weather.isin(list(vocabulary))).alias("n_bad_weather"),
        F.count_if(F.isnan(rain) | (rain < 0) | (rain > rainfall_max)).alias("n_bad_rainfall"),
    ))


def group_outliers(df: DataFrame, value: str, by: Sequence[str], threshold: float = 3.0,
                   keep: Sequence[str] = ("obs_id", "loaded_at")) -> DataFrame:
    """Rows more than ``threshold`` population standard deviations from their group mean.

    Only rows with a value that is neither NULL nor NaN take part. Group
    statistics come from a partial/final aggregate and are joined back
    null-safely (NULL is a group); a group with stddev 0 flags nothing.
    """
    v = F.col(value)
    usable = df.where(v.isNotNull() & ~F.isnan(v))
    stats = usable.groupBy(*by).agg(F.avg(v).alias("__mean"), F.stddev_pop(v).alias("__sd"))
    joined = attach_group_values(usable, stats, by)
    z = (v - F.col("__mean")) / F.col("__sd")
    return (joined.where((F.col("__sd") > 0) & (F.abs(v - F.col("__mean")) > F.lit(threshold) * F.col("__sd")))
            .select(*keep, *by, value, z.alias("z")))
