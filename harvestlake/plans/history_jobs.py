"""Jobs over the course of time: revised figures, crop rotations, field histories and droughts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators import histories, versions, weather
from harvestlake.plans import sqltext as _q
from harvestlake.plans.tables import observations, weather_feed


def yield_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """How each year's mean yield per crop changed, month by month, as late and corrected records came in."""
    return histories.yield_revisions(observations(spark, root))


YIELD_REVISION_HISTORY_SQL = f"""
WITH m AS (SELECT unnest(generate_series(
               date_trunc('month', min({_q.utc('loaded_at')})) + INTERVAL 1 MONTH,
               date_trunc('month', max({_q.utc('loaded_at')})) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of FROM field_observations),
     k AS (SELECT as_of, recorded_at, Crop, Yield_tons_per_hectare AS y FROM m JOIN field_observations ON {_q.utc('loaded_at')} < as_of
           QUALIFY row_number() OVER (PARTITION BY as_of, obs_id ORDER BY loaded_at DESC) = 1),
     g AS (SELECT CAST(as_of AS DATE) AS as_of, CAST(year({_q.utc('recorded_at')}) AS INTEGER) AS year, Crop, count(*) AS n, avg(y) AS mean_yield
           FROM k WHERE recorded_at IS NOT NULL AND isfinite(y) GROUP BY ALL)
SELECT g.*, f.mean_yield AS final_mean_yield
FROM g LEFT JOIN g f ON f.as_of = (SELECT max(as_of) FROM m) AND f.year = g.year AND f.Crop IS NOT DISTINCT FROM g.Crop
"""


def crop_rotation_yield(spark: SparkSession, root: str) -> DataFrame:
    """Whether a crop yields more after another crop than after itself on the same field."""
    return histories.crop_rotations(versions.latest_versions(observations(spark, root)))


CROP_ROTATION_YIELD_SQL = f"""
WITH o AS (SELECT obs_id, field_id, recorded_at, lower(trim(Crop, ' ')) AS crop, Days_to_Harvest AS d, Yield_tons_per_hectare AS y
           FROM {_q.LATEST_OBSERVATIONS_SQL} WHERE field_id IS NOT NULL AND recorded_at IS NOT NULL AND trim(Crop, ' ') <> ''),
     p AS (SELECT a.obs_id, any_value(a.crop) AS crop, any_value(a.field_id) AS field_id, any_value(a.y) AS y,
                  arg_max(b.crop, (b.recorded_at, -b.obs_id)) AS previous_crop
           FROM o a LEFT JOIN o b ON a.field_id = b.field_id AND epoch_us(b.recorded_at) <= epoch_us(a.recorded_at) - a.d * 86400000000
           WHERE a.d >= 1 AND isfinite(a.y) GROUP BY a.obs_id)
SELECT crop, previous_crop, count(*) AS n, count(DISTINCT field_id) AS n_fields, avg(y) AS mean_yield FROM p GROUP BY ALL
"""


def field_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each observation with its field's other results exactly as known when it was recorded."""
    return histories.field_histories(observations(spark, root))


FIELD_HISTORY_FEATURES_SQL = f"""
WITH v AS (SELECT DISTINCT obs_id, field_id, Crop, Yield_tons_per_hectare AS y, loaded_at FROM field_observations),
     k AS (SELECT *, lead(loaded_at) OVER (PARTITION BY obs_id ORDER BY loaded_at) AS replaced_at FROM v),
     o AS (SELECT obs_id, field_id, recorded_at, Crop FROM {_q.LATEST_OBSERVATIONS_SQL}
           WHERE field_id IS NOT NULL AND recorded_at IS NOT NULL)
SELECT o.obs_id, o.field_id, o.recorded_at, o.Crop, count(y) AS prior_n, avg(y) AS prior_mean_yield,
       count(y) FILTER (WHERE k.Crop = o.Crop) AS prior_crop_n, avg(y) FILTER (WHERE k.Crop = o.Crop) AS prior_crop_mean_yield
FROM o LEFT JOIN k ON k.field_id = o.field_id AND k.obs_id <> o.obs_id AND isfinite(y)
                  AND loaded_at <= recorded_at AND coalesce(replaced_at > recorded_at, true)
GROUP BY ALL
"""


def dry_spell_yield(spark: SparkSession, root: str) -> DataFrame:
    """What drought costs: yield by the longest dry spell of the growing season, with and without irrigation."""
    return histories.dry_spells(versions.latest_versions(observations(spark, root)),
                                weather.first_arrivals(weather_feed(spark, root)))


DRY_SPELL_YIELD_SQL = f"""
WITH s AS (SELECT region, CAST({_q.utc('read_at')} AS DATE) AS day, station_code, sum(rainfall_mm) AS rain
           FROM {_q.FIRST_ARRIVALS_SQL} WHERE region IS NOT NULL AND isfinite(rainfall_mm) GROUP BY ALL),
     d AS (SELECT region, day, round(avg(rain), 6) < 1 AS dry FROM s GROUP BY ALL),
     b AS (SELECT region, min(day) AS first, max(day) AS last FROM d GROUP BY region),
     r AS (SELECT region, min(day) AS from_day, max(day) AS to_day
           FROM (SELECT region, day, day - CAST(row_number() OVER (PARTITION BY region ORDER BY day) AS INTEGER) AS run FROM d WHERE dry)
           GROUP BY region, run),
     o AS (SELECT obs_id, b.region, Crop, Irrigation_Used, Yield_tons_per_hectare AS y,
                  CAST({_q.utc('recorded_at')} AS DATE) AS to_day, to_day - (Days_to_Harvest - 1) AS from_day
           FROM {_q.LATEST_OBSERVATIONS_SQL} o JOIN b ON o.Region = b.region
           WHERE Irrigation_Used IS NOT NULL AND Days_to_Harvest >= 1 AND isfinite(Yield_tons_per_hectare)
             AND CAST({_q.utc('recorded_at')} AS DATE) <= last AND CAST({_q.utc('recorded_at')} AS DATE) - (Days_to_Harvest - 1) >= first),
     l AS (SELECT obs_id, any_value(Crop) AS Crop, any_value(Irrigation_Used) AS Irrigation_Used, any_value(y) AS y,
                  CAST(coalesce(max(least(o.to_day, r.to_day) - greatest(o.from_day, r.from_day) + 1), 0) AS INTEGER) AS dry_days
           FROM o LEFT JOIN r ON o.region = r.region AND r.from_day <= o.to_day AND r.to_day >= o.from_day GROUP BY obs_id)
SELECT Crop, Irrigation_Used, dry_days, count(*) AS n, avg(y) AS mean_yield FROM l GROUP BY ALL
"""
