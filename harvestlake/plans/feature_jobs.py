"""Row-level cleaning and feature jobs over the observations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators import cleaning, columns, features
from harvestlake.plans import sqltext as _q
from harvestlake.plans.layers import to_silver
from harvestlake.plans.tables import observations
from harvestlake.schema import GOLD_COLUMNS, MEASURES, REQUIRED_COLUMNS, WEATHER_VOCABULARY


LABELS = ["Region", "Soil_Type", "Crop", "Weather_Condition"]


def mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill each measure's NULLs with its whole-table mean in the column's own type."""
    return cleaning.impute_mean(observations(spark, root), MEASURES)


def label_standardise(spark: SparkSession, root: str) -> DataFrame:
    """Replace each region, soil, crop and weather label by the most usual spelling of its variants."""
    return cleaning.standardise_labels(observations(spark, root), LABELS)


def round_measures(spark: SparkSession, root: str) -> DataFrame:
    """Round rainfall and temperature to two decimals in place."""
    return cleaning.round_columns(observations(spark, root), ["Rainfall_mm", "Temperature_Celsius"])


def unit_convert(spark: SparkSession, root: str) -> DataFrame:
    """Round rainfall in mm and add it in cm from the rounded value."""
    return cleaning.convert_unit(observations(spark, root), "Rainfall_mm", "Rainfall_cm", 10.0)


def flags_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Fertilizer and irrigation flags as 0, 1 or NULL."""
    return cleaning.flags_to_int(observations(spark, root), ["Fertilizer_Used", "Irrigation_Used"])


def soil_fertility_index(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the fertility index as r2((N + P + K) / 3) without overflow."""
    return features.with_row_mean(observations(spark, root), ["N", "P", "K"], "Soil_Fertility_Index")


def nutrient_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Add N_to_P, P_to_K and N_to_K, NULL on a zero divisor."""
    return features.with_ratios(observations(spark, root), [("N", "P"), ("P", "K"), ("N", "K")])


def support_level(spark: SparkSession, root: str) -> DataFrame:
    """Add Support_Level, the number of support measures a field received."""
    return features.with_flag_sum(observations(spark, root), ["Fertilizer_Used", "Irrigation_Used"])


def weather_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Add 0/1 indicators of exactly Sunny, Rainy and Cloudy weather."""
    return features.one_hot(observations(spark, root), "Weather_Condition", WEATHER_VOCABULARY, "Weather_")


def regional_rainfall(obs: DataFrame) -> DataFrame:
    """Rainfall_cm, the rounded regional mean Avg_Rainfall and the signed deviation, on stored values."""
    df = obs.select("obs_id", "loaded_at", "Region", "Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest",
                    "Yield_tons_per_hectare")
    df = cleaning.convert_unit(df, "Rainfall_mm", "Rainfall_cm", 10.0)
    return features.with_group_deviation(df, "Rainfall_cm", ["Region"], "Rainfall_Deviation", "Avg_Rainfall")


def climate_stress(obs: DataFrame) -> DataFrame:
    """Regional deviation, rounded temperature and the climate stress index, without imputation."""
    df = regional_rainfall(obs).withColumn("Temperature_C", F.round("Temperature_Celsius", 2))
    return features.with_stress_index(df)


def regional_mean_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Each row's regional mean rainfall in cm (NULL Region is one group)."""
    return regional_rainfall(observations(spark, root)).select(
        "obs_id", "loaded_at", "Region", "Rainfall_cm", "Avg_Rainfall")


def rainfall_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Each row's signed rainfall deviation from its region's rounded mean."""
    return regional_rainfall(observations(spark, root)).select(
        "obs_id", "loaded_at", "Region", "Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation")


def climate_stress_index(spark: SparkSession, root: str) -> DataFrame:
    """Regional rainfall deviation times temperature per day to harvest, rounded."""
    return climate_stress(observations(spark, root)).select(
        "obs_id", "loaded_at", "Region", "Rainfall_Deviation", "Temperature_C", "Days_to_Harvest",
        "Climate_Stress_Index")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Temperature_Celsius renamed Temperature_C in place."""
    return columns.rename_columns(observations(spark, root), {"Temperature_Celsius": "Temperature_C"})


def optional_features(spark: SparkSession, root: str) -> DataFrame:
    """Silver rules on observations without rainfall: rainfall features are skipped in cascade."""
    return to_silver(observations(spark, root).drop("Rainfall_mm"))


def curated_projection(spark: SparkSession, root: str) -> DataFrame:
    """The gold column list's columns present in the observations, in list order."""
    return columns.select_available(observations(spark, root), GOLD_COLUMNS)


def select_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of the observations, in table order."""
    return columns.select_numeric(observations(spark, root))


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """The observations unchanged once N, P, K and Soil_Fertility_Index are known to exist."""
    return columns.require_columns(observations(spark, root), REQUIRED_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MEAN_IMPUTE_SQL = "SELECT " + _q.observation_select(
    {c: _q.impute_expr(c, integer) for c, integer in _q.MEASURE_IS_INTEGER.items()}) + " FROM field_observations"

ROUND_MEASURES_SQL = "SELECT " + _q.observation_select(
    {"Rainfall_mm": _q.r2("Rainfall_mm"), "Temperature_Celsius": _q.r2("Temperature_Celsius")}) + \
    " FROM field_observations"

UNIT_CONVERT_SQL = "SELECT " + _q.observation_select({"Rainfall_mm": _q.r2("Rainfall_mm")}) + \
    f", {_q.r2(_q.r2('Rainfall_mm') + ' / 10')} AS Rainfall_cm FROM field_observations"

FLAGS_TO_INT_SQL = "SELECT " + _q.observation_select(
    {"Fertilizer_Used": "CAST(Fertilizer_Used AS INTEGER)", "Irrigation_Used": "CAST(Irrigation_Used AS INTEGER)"}) + \
    " FROM field_observations"

SOIL_FERTILITY_INDEX_SQL = "SELECT " + _q.observation_select(
    {"Soil_Fertility_Index": _q.r2("CAST(CAST(N AS BIGINT) + P + K AS DOUBLE) / 3")}) + " FROM field_observations"

NUTRIENT_RATIOS_SQL = "SELECT " + _q.observation_select() + \
    f", {_q.r2(_q.ratio('N', 'P'))} AS N_to_P, {_q.r2(_q.ratio('P', 'K'))} AS P_to_K, " \
    f"{_q.r2(_q.ratio('N', 'K'))} AS N_to_K FROM field_observations"

SUPPORT_LEVEL_SQL = "SELECT " + _q.observation_select() + \
    ", CAST(Fertilizer_Used AS INTEGER) + CAST(Irrigation_Used AS INTEGER) AS Support_Level FROM field_observations"

WEATHER_ONE_HOT_SQL = "SELECT " + _q.observation_select() + \
    ", CASE WHEN Weather_Condition = 'Sunny' THEN 1 ELSE 0 END AS Weather_Sunny" \
    ", CASE WHEN Weather_Condition = 'Rainy' THEN 1 ELSE 0 END AS Weather_Rainy" \
    ", CASE WHEN Weather_Condition = 'Cloudy' THEN 1 ELSE 0 END AS Weather_Cloudy FROM field_observations"

REGIONAL_MEAN_RAINFALL_SQL = \
    f"SELECT obs_id, loaded_at, Region, Rainfall_cm, Avg_Rainfall FROM {_q.REGIONAL_RAINFALL_SQL}"

RAINFALL_DEVIATION_SQL = \
    f"SELECT obs_id, loaded_at, Region, Rainfall_cm, Avg_Rainfall, Rainfall_Deviation FROM {_q.REGIONAL_RAINFALL_SQL}"

CLIMATE_STRESS_INDEX_SQL = (
    "SELECT obs_id, loaded_at, Region, Rainfall_Deviation, Temperature_C, Days_to_Harvest, Climate_Stress_Index "
    f"FROM {_q.CLIMATE_STRESS_SQL}")

RENAME_COLUMNS_SQL = "SELECT " + _q.observation_select(rename={"Temperature_Celsius": "Temperature_C"}) + \
    " FROM field_observations"

CURATED_PROJECTION_SQL = \
    "SELECT Region, Crop, Soil_Type, Days_to_Harvest, Yield_tons_per_hectare, Soil_Fertility_Index FROM field_observations"

SELECT_NUMERIC_SQL = ("SELECT obs_id, field_id, Rainfall_mm, Temperature_Celsius, Days_to_Harvest, N, P, K, "
                      "Soil_Fertility_Index, Yield_tons_per_hectare FROM field_observations")

REQUIRE_COLUMNS_SQL = "SELECT * FROM field_observations"

OPTIONAL_FEATURES_SQL = _q.silver_sql(with_rainfall=False)


def _usual_label(column: str) -> str:
    return (f"(SELECT arg_min(label, (-n, label)) FROM (SELECT trim({column}, ' ') AS label, count(*) AS n FROM field_observations "
            f"GROUP BY 1) WHERE lower(label) = lower(trim(o.{column}, ' ')) AND label <> '') AS {column}")


LABEL_STANDARDISE_SQL = f"SELECT * REPLACE ({', '.join(map(_usual_label, LABELS))}) FROM field_observations o"
