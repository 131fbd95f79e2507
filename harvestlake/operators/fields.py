"""Per-field analyses and checks against the field registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.numeric import is_finite_double, utc_year
from harvestlake.operators.features import attach_group_values


def field_yearly_trend(obs: DataFrame, value: str = "Yield_tons_per_hectare") -> DataFrame:
    """Per (field_id, year): n, mean, the previous observed year's mean and the change.

    Rows are first reduced to one per (field, year) with a partial aggregate;
    only that small table is windowed by field, so a field holding a large
    share of the rows is never gathered in one task.
    """
    kept = obs.where(F.col("field_id").isNotNull() & F.col("recorded_at").isNotNull() & F.col(value).isNotNull())
    yearly = kept.groupBy("field_id", utc_year("recorded_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_yield"))
    w = Window.partitionBy("field_id").orderBy("year")
    return (yearly
            .withColumn("prev_year", F.lag("year").over(w))
            .withColumn("prev_mean_yield", F.lag("mean_yield").over(w))
            .withColumn("change", F.col("mean_yield") - F.col("prev_mean_yield")))


def top_fields(obs: DataFrame, group: str = "Region", k: int = 5, min_rows: int = 3,
               value: str = "Yield_tons_per_hectare") -> DataFrame:
    """The ``k`` best fields by mean value in each group, ties by field_id.

    Aggregated to one row per (group, field) first; the rank filter lets Spark
    keep only the top ``k`` per group in each task before the shuffle.
    """
    kept = obs.where(F.col(group).isNotNull() & F.col("field_id").isNotNull() & F.col(value).isNotNull())
    per_field = (kept.groupBy(group, "field_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_yield"))
                 .where(F.col("n") >= min_rows))
    w = Window.partitionBy(group).orderBy(F.col("mean_yield").desc(), F.col("field_id").asc())
    ranked = per_field.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int"), "field_id", "n", "mean_yield")


def field_production(obs: DataFrame, fields: DataFrame, value: str = "Yield_tons_per_hectare") -> DataFrame:
    """Harvested tonnes per registry region and year (yield times registered area).

    The registry side is projected to three columns; adaptive execution
    broadcasts it when small and otherwise sort-merge joins with skew splits.
    Aggregation after the join uses partial aggregates; ``n_fields`` is an
    exact distinct count, planned as a second aggregation level.
    """
    reg = fields.select(F.col("field_id").alias("__fid"), F.col("region"), F.col("area_ha"))
    joined = obs.select("field_id", "recorded_at", value).join(reg, F.col("field_id") == F.col("__fid"), "inner")
    tonnes = F.col(value) * F.col("area_ha")
    return joined.groupBy("region", utc_year("recorded_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(tonnes).alias("n_measured"),
        F.sum(tonnes).alias("total_tonnes"),
        F.count_distinct("field_id").alias("n_fields"),
    )


def orphan_observations(obs: DataFrame, fields: DataFrame) -> DataFrame:
    """Rows whose field_id is NULL ('null_field') or unknown to the registry ('unknown_field').

    NULL ids need no lookup; the rest go through a left anti join against
    the registry's key column only.
    """
    cols = ["obs_id", "loaded_at", "field_id"]
    null_ids = obs.where(F.col("field_id").isNull()).select(*cols, F.lit("null_field").alias("reason"))
    keys = fields.select(F.col("field_id").alias("__fid"))
    unknown = (obs.where(F.col("field_id").isNotNull()).select(*cols)
               .join(keys, F.col("field_id") == F.col("__fid"), "left_anti")
               .select(*cols, F.lit("unknown_field").alias("reason")))
    return null_ids.unionByName(unknown)


def registry_mismatch(obs: DataFrame, fields: DataFrame) -> DataFrame:
    """Fields whose observations disagree with the registry on region or soil.

    Labels are compared trimmed and case-insensitively; NULL or empty on
    either side is not a disagreement.
    """
    def norm(c):
        v = F.lower(F.trim(F.col(c)))
        return F.when(v != "", v)

    reg = fields.select(F.col("field_id").alias("__fid"), norm("region").alias("__reg_region"),
                        norm("soil_type").alias("__reg_soil"))
    joined = obs.select("field_id", norm("Region").alias("__obs_region"), norm("Soil_Type").alias("__obs_soil")) \
        .join(reg, F.col("field_id") == F.col("__fid"), "inner")
    region_diff = F.coalesce(F.col("__obs_region") != F.col("__reg_region"), F.lit(False))
    soil_diff = F.coalesce(F.col("__obs_soil") != F.col("__reg_soil"), F.lit(False))
    per_field = joined.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(region_diff).alias("n_region_diff"),
        F.count_if(soil_diff).alias("n_soil_diff"),
    )
    return per_field.where((F.col("n_region_diff") > 0) | (F.col("n_soil_diff") > 0))


def farm_seasons(obs: DataFrame, fields: DataFrame, value: str = "Yield_tons_per_hectare") -> DataFrame:
    """Per farm and year: how its yields compare with other farms' of the same crop, region and year.

    Observations are added up per field, year and crop before they meet the registry. The mean of a row's peers
    is what is left of its group's total without its own farm's, so neither rows nor farms are ever paired.
    Crops are compared trimmed and in lower case; a row without a crop or a registered region has no peers.
    """
    both = F.col("Fertilizer_Used") & F.col("Irrigation_Used")
    known = F.col("Fertilizer_Used").isNotNull() & F.col("Irrigation_Used").isNotNull()
    crop = F.lower(F.trim("Crop"))
    by_field = (obs.where(F.col("recorded_at").isNotNull() & is_finite_double(value))
                .groupBy("field_id", utc_year("recorded_at").alias("year"), F.when(crop != "", crop).alias("crop"))
                .agg(F.count("*").alias("n"), F.sum(value).alias("total"),
                     F.count_if(known).alias("n_known"), F.count_if(known & both).alias("n_both")))
    seasons = by_field.join(fields.select("field_id", "farm_code", "region"), "field_id")
    farms = seasons.groupBy("farm_code", "year", "region", "crop").agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "n_known", "n_both")))
    groups = (farms.where("region IS NOT NULL AND crop IS NOT NULL").groupBy("region", "year", "crop")
              .agg(F.sum("n").alias("n_group"), F.sum("total").alias("group_total")))
    farms = attach_group_values(farms, groups, ["region", "year", "crop"])
    n_peers = F.col("n_group") - F.col("n")
    gaps = F.when(n_peers > 0, F.col("total") - F.col("n") * (F.col("group_total") - F.col("total")) / n_peers)
    report = farms.groupBy("farm_code", "year").agg(
        F.sum("n").alias("n_obs"), F.sum("total").alias("total"), F.sum("n_known").alias("n_known"), F.sum("n_both").alias("n_both"),
        F.coalesce(F.sum(F.when(n_peers > 0, F.col("n"))), F.lit(0)).alias("n_compared"), F.sum(gaps).alias("gaps"))
    observed = seasons.groupBy("farm_code", "year").agg(F.count_distinct("field_id").alias("n_fields"))
    return report.join(observed, ["farm_code", "year"]).select(
        "farm_code", "year", "n_fields", "n_obs", (F.col("total") / F.col("n_obs")).alias("mean_yield"), "n_compared",
        (F.col("gaps") / F.col("n_compared")).alias("mean_gap"), F.try_divide("n_both", "n_known").alias("support_share"))
