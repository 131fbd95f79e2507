"""Yield insights: grouped summaries, chart feeds, correlations and field analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.functions.numeric import finite, utc_year
from harvestlake.operators import features, fields, insights, neighbours, versions
from harvestlake.plans import sqltext as _q
from harvestlake.plans.feature_jobs import climate_stress, regional_rainfall
from harvestlake.plans.tables import field_registry, observations
from harvestlake.schema import CORRELATED_FEATURES, WEATHER_VOCABULARY, YIELD


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_versions(observations(spark, root))


def _with_support(df: DataFrame) -> DataFrame:
    return features.with_flag_sum(df, ["Fertilizer_Used", "Irrigation_Used"], "Support_Level")


def yearly_crop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year and crop, on latest versions: count, mean yield and mean rainfall."""
    return _latest(spark, root).groupBy(utc_year("recorded_at").alias("year"), "Crop").agg(
        F.count(F.lit(1)).alias("n"), F.avg(YIELD).alias("mean_yield"), F.avg("Rainfall_mm").alias("mean_rainfall_mm"))


def field_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each field's yearly mean yield and its change from the previous observed year."""
    return fields.field_yearly_trend(_latest(spark, root))


def top_fields_by_yield(spark: SparkSession, root: str) -> DataFrame:
    """The five best-yielding fields (at least three observations) per region."""
    return fields.top_fields(_latest(spark, root), "Region", k=5, min_rows=3)


def field_production(spark: SparkSession, root: str) -> DataFrame:
    """Harvested tonnes per registry region and year."""
    return fields.field_production(_latest(spark, root), field_registry(spark, root))


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows whose field is NULL or unknown to the registry."""
    return fields.orphan_observations(observations(spark, root), field_registry(spark, root))


def field_registry_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Fields whose observations disagree with the registry on region or soil."""
    return fields.registry_mismatch(_latest(spark, root), field_registry(spark, root))


def yield_by_support(spark: SparkSession, root: str) -> DataFrame:
    """Mean yield per support level, on stored values."""
    df = _with_support(observations(spark, root))
    return insights.mean_by(df, "Support_Level", YIELD)


def yield_vs_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Density grid of yield against regional rainfall deviation (widths 5 cm and 1 t/ha)."""
    return insights.binned_relation(regional_rainfall(observations(spark, root)), "Rainfall_Deviation", YIELD, 5.0, 1.0)


def yield_vs_climate_stress(spark: SparkSession, root: str) -> DataFrame:
    """Density grid of yield against the climate stress index (widths 1 and 1)."""
    return insights.binned_relation(climate_stress(observations(spark, root)), "Climate_Stress_Index", YIELD, 1.0, 1.0)


def crop_support_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per crop and support level and their share of the crop."""
    return insights.distribution(_with_support(observations(spark, root)), "Crop", "Support_Level")


def stress_yield_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of climate stress and yield over complete pairs."""
    return insights.correlation(climate_stress(observations(spark, root)), "Climate_Stress_Index", YIELD)


def yield_by_crop_region(spark: SparkSession, root: str) -> DataFrame:
    """Yield count, mean, range and spread for every crop and region."""
    return insights.summary_by(observations(spark, root), ["Crop", "Region"], YIELD)


def yield_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Yield totals per crop and region, per crop and overall, in one result."""
    return insights.rollup_levels(observations(spark, root), ["Crop", "Region"], YIELD)


def support_pivot_by_crop(spark: SparkSession, root: str) -> DataFrame:
    """One row per crop with the mean yield at support levels 0, 1 and 2."""
    return insights.pivot_means(_with_support(observations(spark, root)), "Crop", "Support_Level", YIELD,
                                [0, 1, 2], "yield_s")


def support_uplift_by_crop(spark: SparkSession, root: str) -> DataFrame:
    """Per crop, mean yield with both supports minus mean yield with neither."""
    return insights.uplift(_with_support(observations(spark, root)), "Crop", "Support_Level", YIELD, 0, 2)


def yield_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Mean yield per raw weather label, flagging labels outside the vocabulary."""
    return insights.mean_by_label(observations(spark, root), "Weather_Condition", YIELD, WEATHER_VOCABULARY)


def yield_quantiles_by_crop(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th yield percentiles per crop."""
    return insights.approx_quantiles(observations(spark, root), "Crop", YIELD, [0.1, 0.5, 0.9],
                                     ["p10", "p50", "p90"])


def distinct_fields_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate of distinct fields per region."""
    return insights.approx_distinct_by(observations(spark, root), "Region", "field_id", rsd=0.01)


def stratified_sample_by_crop(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible ten-percent Bernoulli sample, the same rate within every crop.

    A row is drawn by a hash of its place in its file, so the sample does not depend on how files are split into tasks.
    """
    rows = observations(spark, root)
    draw = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(20240601))
    return rows.where(F.pmod(draw, F.lit(1000)) < 100)


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each measured input with yield."""
    return insights.feature_correlations(observations(spark, root), CORRELATED_FEATURES, YIELD)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SUPPORT_SQL = "CAST(Fertilizer_Used AS INTEGER) + CAST(Irrigation_Used AS INTEGER)"
WITH_SUPPORT_SQL = f"(SELECT *, {SUPPORT_SQL} AS Support_Level FROM field_observations)"

YEARLY_CROP_SUMMARY_SQL = f"""
SELECT CAST(year({_q.utc('recorded_at')}) AS INTEGER) AS year, Crop, count(*) AS n,
       avg(Yield_tons_per_hectare) AS mean_yield, avg(Rainfall_mm) AS mean_rainfall_mm
FROM {_q.LATEST_OBSERVATIONS_SQL} GROUP BY 1, 2
"""

FIELD_YEARLY_TREND_SQL = f"""
SELECT field_id, year, n, mean_yield,
       lag(year) OVER w AS prev_year, lag(mean_yield) OVER w AS prev_mean_yield,
       mean_yield - lag(mean_yield) OVER w AS change
FROM (SELECT field_id, CAST(year({_q.utc('recorded_at')}) AS INTEGER) AS year, count(*) AS n,
             avg(Yield_tons_per_hectare) AS mean_yield
      FROM {_q.LATEST_OBSERVATIONS_SQL}
      WHERE field_id IS NOT NULL AND recorded_at IS NOT NULL AND Yield_tons_per_hectare IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY field_id ORDER BY year)
"""

TOP_FIELDS_BY_YIELD_SQL = f"""
SELECT Region, rank, field_id, n, mean_yield FROM (
  SELECT Region, field_id, n, mean_yield,
         CAST(row_number() OVER (PARTITION BY Region ORDER BY mean_yield DESC, field_id) AS INTEGER) AS rank
  FROM (SELECT Region, field_id, count(*) AS n, avg(Yield_tons_per_hectare) AS mean_yield
        FROM {_q.LATEST_OBSERVATIONS_SQL}
        WHERE Region IS NOT NULL AND field_id IS NOT NULL AND Yield_tons_per_hectare IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) >= 3))
WHERE rank <= 5
"""

FIELD_PRODUCTION_SQL = f"""
SELECT f.region, CAST(year({_q.utc('o.recorded_at')}) AS INTEGER) AS year, count(*) AS n_obs,
       count(o.Yield_tons_per_hectare * f.area_ha) AS n_measured,
       sum(o.Yield_tons_per_hectare * f.area_ha) AS total_tonnes, count(DISTINCT o.field_id) AS n_fields
FROM {_q.LATEST_OBSERVATIONS_SQL} o JOIN fields f ON o.field_id = f.field_id
GROUP BY 1, 2
"""

ORPHAN_OBSERVATIONS_SQL = """
SELECT obs_id, loaded_at, field_id, CASE WHEN field_id IS NULL THEN 'null_field' ELSE 'unknown_field' END AS reason
FROM field_observations o
WHERE field_id IS NULL OR NOT EXISTS (SELECT 1 FROM fields f WHERE f.field_id = o.field_id)
"""

FIELD_REGISTRY_MISMATCH_SQL = f"""
WITH j AS (
  SELECT o.field_id,
         nullif(lower(trim(o.Region, ' ')), '') AS orr, nullif(lower(trim(f.region, ' ')), '') AS fr,
         nullif(lower(trim(o.Soil_Type, ' ')), '') AS os, nullif(lower(trim(f.soil_type, ' ')), '') AS fs
  FROM {_q.LATEST_OBSERVATIONS_SQL} o JOIN fields f ON o.field_id = f.field_id)
SELECT field_id, count(*) AS n_obs,
       count(*) FILTER (WHERE orr <> fr) AS n_region_diff, count(*) FILTER (WHERE os <> fs) AS n_soil_diff
FROM j GROUP BY field_id HAVING count(*) FILTER (WHERE orr <> fr) > 0 OR count(*) FILTER (WHERE os <> fs) > 0
"""

YIELD_BY_SUPPORT_SQL = f"""
SELECT Support_Level, count(*) AS n, avg(Yield_tons_per_hectare) AS mean_yield FROM {WITH_SUPPORT_SQL}
WHERE Support_Level IS NOT NULL AND Yield_tons_per_hectare IS NOT NULL GROUP BY 1
"""


def _binned_sql(source: str, x: str, width: float) -> str:
    return f"""
SELECT CAST(floor({x} / {width}) AS BIGINT) AS x_bin, CAST(floor(Yield_tons_per_hectare / 1.0) AS BIGINT) AS y_bin,
       count(*) AS n, avg(Yield_tons_per_hectare) AS mean_y
FROM {source} WHERE {_q.finite(x)} AND {_q.finite('Yield_tons_per_hectare')} GROUP BY 1, 2
"""


YIELD_VS_RAINFALL_SQL = _binned_sql(_q.REGIONAL_RAINFALL_SQL, "Rainfall_Deviation", 5.0)

YIELD_VS_CLIMATE_STRESS_SQL = _binned_sql(_q.CLIMATE_STRESS_SQL, "Climate_Stress_Index", 1.0)

CROP_SUPPORT_DISTRIBUTION_SQL = f"""
SELECT Crop, Support_Level, n, n / sum(n) OVER (PARTITION BY Crop) AS share
FROM (SELECT Crop, Support_Level, count(*) AS n FROM {WITH_SUPPORT_SQL} GROUP BY 1, 2)
"""

STRESS_YIELD_CORRELATION_SQL = f"""
SELECT count(*) AS n,
       covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS r
FROM (SELECT Climate_Stress_Index AS x, Yield_tons_per_hectare AS y FROM {_q.CLIMATE_STRESS_SQL})
WHERE {_q.finite('x')} AND {_q.finite('y')}
"""

YIELD_BY_CROP_REGION_SQL = """
SELECT Crop, Region, count(*) AS n, count(Yield_tons_per_hectare) AS n_yield, avg(Yield_tons_per_hectare) AS mean_yield,
       min(Yield_tons_per_hectare) AS min_yield, max(Yield_tons_per_hectare) AS max_yield,
       CASE WHEN count(Yield_tons_per_hectare) >= 2 THEN stddev_samp(Yield_tons_per_hectare) END AS stddev_yield
FROM field_observations GROUP BY 1, 2
"""

YIELD_ROLLUP_SQL = """
SELECT CAST(grouping(Crop) + grouping(Region) AS INTEGER) AS level, Crop, Region, count(*) AS n,
       avg(Yield_tons_per_hectare) AS mean_yield
FROM field_observations GROUP BY ROLLUP (Crop, Region)
"""

SUPPORT_PIVOT_BY_CROP_SQL = f"""
SELECT Crop,
       avg(Yield_tons_per_hectare) FILTER (WHERE Support_Level = 0) AS yield_s0,
       avg(Yield_tons_per_hectare) FILTER (WHERE Support_Level = 1) AS yield_s1,
       avg(Yield_tons_per_hectare) FILTER (WHERE Support_Level = 2) AS yield_s2
FROM {WITH_SUPPORT_SQL} GROUP BY Crop
"""

SUPPORT_UPLIFT_BY_CROP_SQL = f"""
SELECT Crop, n0, n2, mean0, mean2, mean2 - mean0 AS uplift FROM (
  SELECT Crop, count(*) FILTER (WHERE Support_Level = 0) AS n0, count(*) FILTER (WHERE Support_Level = 2) AS n2,
         avg(Yield_tons_per_hectare) FILTER (WHERE Support_Level = 0) AS mean0,
         avg(Yield_tons_per_hectare) FILTER (WHERE Support_Level = 2) AS mean2
  FROM {WITH_SUPPORT_SQL} WHERE Yield_tons_per_hectare IS NOT NULL GROUP BY Crop)
"""

YIELD_BY_WEATHER_SQL = """
SELECT Weather_Condition, count(*) AS n, avg(Yield_tons_per_hectare) AS mean_yield,
       coalesce(Weather_Condition IN ('Sunny', 'Rainy', 'Cloudy'), false) AS in_vocabulary
FROM field_observations GROUP BY 1
"""

EXACT_FIELDS_BY_REGION_SQL = """
SELECT Region, count(*) AS n_rows, count(DISTINCT field_id) AS n_fields FROM field_observations GROUP BY 1
"""

FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS r "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS x, Yield_tons_per_hectare AS y FROM field_observations) "
    f"WHERE {_q.finite('x')} AND {_q.finite('y')}"
    for c in CORRELATED_FEATURES
)


def field_rainfall_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per field and year: mean rainfall deviation from the region beside mean yield, on latest versions.

    Each observation's deviation is its rounded rainfall in cm minus its
    region's mean rounded rainfall in cm (unrounded mean over the latest
    versions, NULL region a group), so a field's yearly yield can be read
    against how wet or dry its seasons were relative to its region. Rows
    without a field or recording time are left out of the yearly figures.
    """
    latest = _latest(spark, root).select("field_id", "Region", "Rainfall_mm", YIELD, "recorded_at")
    with_cm = latest.withColumn("Rainfall_cm", F.round(F.round("Rainfall_mm", 2) / F.lit(10.0), 2))
    regional = with_cm.groupBy("Region").agg(F.avg("Rainfall_cm").alias("__region_cm"))
    joined = features.attach_group_values(with_cm, regional, ["Region"])
    kept = joined.where(F.col("field_id").isNotNull() & F.col("recorded_at").isNotNull())
    return kept.groupBy("field_id", utc_year("recorded_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("Rainfall_cm") - F.col("__region_cm")).alias("mean_rainfall_deviation"),
        F.avg(YIELD).alias("mean_yield"),
    )


FIELD_RAINFALL_TREND_SQL = f"""
WITH cm AS (SELECT *, {_q.r2(_q.r2('Rainfall_mm') + ' / 10')} AS Rainfall_cm FROM {_q.LATEST_OBSERVATIONS_SQL}),
     dev AS (SELECT *, Rainfall_cm - avg(Rainfall_cm) OVER (PARTITION BY Region) AS deviation FROM cm)
SELECT field_id, CAST(year({_q.utc('recorded_at')}) AS INTEGER) AS year, count(*) AS n,
       avg(deviation) AS mean_rainfall_deviation, avg(Yield_tons_per_hectare) AS mean_yield
FROM dev WHERE field_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY 1, 2
"""


def farm_season_report(spark: SparkSession, root: str) -> DataFrame:
    """Each farm's yields per year beside those of other farms with the same crop, region and year."""
    return fields.farm_seasons(_latest(spark, root), field_registry(spark, root))


FARM_SEASON_REPORT_SQL = f"""
WITH o AS (SELECT f.farm_code, f.region, year({_q.utc('recorded_at')}) AS year, nullif(lower(trim(Crop, ' ')), '') AS crop,
                  o.field_id, {YIELD} AS y, Fertilizer_Used AND Irrigation_Used AS "both",
                  Fertilizer_Used IS NOT NULL AND Irrigation_Used IS NOT NULL AS known
           FROM {_q.LATEST_OBSERVATIONS_SQL} o JOIN fields f ON o.field_id = f.field_id
           WHERE recorded_at IS NOT NULL AND isfinite({YIELD})),
     p AS (SELECT a.farm_code, a.region, a.year, a.crop, avg(b.y) AS peers
           FROM (SELECT DISTINCT farm_code, region, year, crop FROM o) a
           JOIN o b ON a.region = b.region AND a.year = b.year AND a.crop = b.crop AND a.farm_code <> b.farm_code GROUP BY ALL)
SELECT o.farm_code, o.year, count(DISTINCT field_id) AS n_fields, count(*) AS n_obs, avg(y) AS mean_yield,
       count(peers) AS n_compared, avg(y - peers) AS mean_gap, avg(CAST("both" AS INT)) FILTER (WHERE known) AS support_share
FROM o LEFT JOIN p ON o.farm_code = p.farm_code AND o.region = p.region AND o.year = p.year AND o.crop = p.crop
GROUP BY o.farm_code, o.year
"""


def field_neighbour_yield(spark: SparkSession, root: str) -> DataFrame:
    """Each field's mean yield beside that of its ten nearest measured fields."""
    yields = _latest(spark, root).groupBy("field_id").agg(F.avg(finite(YIELD)).alias("mean_yield")).where("mean_yield IS NOT NULL")
    places = field_registry(spark, root).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    measured = places.select("field_id", "latitude", "longitude").join(yields, "field_id")
    found = neighbours.nearest_neighbours(measured, "field_id", "mean_yield", 10)
    near = F.col("neighbours")
    total = F.aggregate(near, F.lit(0.0), lambda t, x: t + x["value"])
    return (found.withColumn("neighbour_yield", F.try_divide(total, F.size(near)))
            .select("field_id", "mean_yield", F.size(near).alias("n_neighbours"), F.try_element_at(near, F.lit(-1))["distance_km"].alias("radius_km"),
                    "neighbour_yield", (F.col("mean_yield") - F.col("neighbour_yield")).alias("gap")))


FIELD_NEIGHBOUR_YIELD_SQL = f"""
WITH m AS (SELECT f.field_id, radians(latitude) AS lat, radians(longitude) AS lon, avg({YIELD}) AS y
           FROM fields f JOIN {_q.LATEST_OBSERVATIONS_SQL} o ON f.field_id = o.field_id
           WHERE isfinite({YIELD}) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
     d AS (SELECT a.field_id, b.y, 12742 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
                  + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS km
           FROM m a JOIN m b ON a.field_id <> b.field_id
           QUALIFY row_number() OVER (PARTITION BY a.field_id ORDER BY km, b.field_id) <= 10)
SELECT m.field_id, any_value(m.y) AS mean_yield, count(d.y) AS n_neighbours, max(km) AS radius_km,
       avg(d.y) AS neighbour_yield, any_value(m.y) - avg(d.y) AS gap
FROM m LEFT JOIN d ON m.field_id = d.field_id GROUP BY m.field_id
"""
