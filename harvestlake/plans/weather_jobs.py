"""Batch jobs over the weather-station feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators import versions, weather
from harvestlake.plans import sqltext as _q
from harvestlake.plans.tables import observations, weather_feed


def weather_daily_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings, rain totals and temperature range per region."""
    return weather.daily_by_region(weather.first_arrivals(weather_feed(spark, root)))


def observation_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each observation with its region's latest reading in the 24 hours before it."""
    obs = versions.latest_versions(observations(spark, root)).select("obs_id", "recorded_at", "Region")
    readings = weather.first_arrivals(weather_feed(spark, root))
    return weather.asof_latest_reading(obs, readings, "Region", "recorded_at", 24)


def weather_station_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than three days without a reading from a station."""
    return weather.station_gaps(weather.first_arrivals(weather_feed(spark, root)), 72.0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

WEATHER_DAILY_REGION_SQL = f"""
SELECT region, CAST({_q.utc('read_at')} AS DATE) AS day, count(*) AS n, sum(rainfall_mm) AS total_rain_mm,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c, avg(temperature_c) AS mean_temp_c,
       count(*) FILTER (WHERE condition = 'Rainy') AS n_rainy
FROM {_q.FIRST_ARRIVALS_SQL} GROUP BY 1, 2
"""

OBSERVATION_WEATHER_ASOF_SQL = f"""
WITH o AS (SELECT obs_id, recorded_at, Region FROM {_q.LATEST_OBSERVATIONS_SQL}),
     r AS (SELECT reading_id, region, read_at, temperature_c, rainfall_mm FROM {_q.FIRST_ARRIVALS_SQL}),
     m AS (SELECT o.obs_id, r.reading_id, r.read_at, r.temperature_c, r.rainfall_mm
           FROM o JOIN r ON r.region = o.Region
            AND r.read_at <= o.recorded_at AND r.read_at >= o.recorded_at - INTERVAL 24 HOUR
           QUALIFY row_number() OVER (PARTITION BY o.obs_id ORDER BY r.read_at DESC, r.reading_id) = 1)
SELECT o.obs_id, o.recorded_at, o.Region, m.reading_id, m.read_at, m.temperature_c, m.rainfall_mm
FROM o LEFT JOIN m ON o.obs_id = m.obs_id
"""

WEATHER_STATION_GAPS_SQL = f"""
SELECT station_code, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM (SELECT station_code, lag(read_at) OVER (PARTITION BY station_code ORDER BY read_at) AS gap_start,
             read_at AS gap_end
      FROM (SELECT DISTINCT station_code, read_at FROM {_q.FIRST_ARRIVALS_SQL}))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 72 * 3600000000
"""


def observation_weather_week(spark: SparkSession, root: str) -> DataFrame:
    """Each observation with its region's reading count, rain total and mean temperature over the week before it."""
    obs = versions.latest_versions(observations(spark, root)).select("obs_id", "recorded_at", "Region")
    readings = weather.first_arrivals(weather_feed(spark, root))
    return weather.trailing_weather(obs, readings, 7).withColumnsRenamed(
        {"rain_mm": "rain_7d_mm", "mean_temp_c": "mean_temp_7d_c"})


OBSERVATION_WEATHER_WEEK_SQL = f"""
WITH o AS (SELECT obs_id, recorded_at, Region FROM {_q.LATEST_OBSERVATIONS_SQL}),
     r AS (SELECT region, read_at, rainfall_mm, temperature_c FROM {_q.FIRST_ARRIVALS_SQL})
SELECT o.obs_id, o.recorded_at, o.Region, count(r.read_at) AS n_readings, sum(r.rainfall_mm) AS rain_7d_mm,
       avg(r.temperature_c) AS mean_temp_7d_c
FROM o LEFT JOIN r ON r.region = o.Region
  AND r.read_at BETWEEN o.recorded_at - INTERVAL 168 HOUR AND o.recorded_at
GROUP BY o.obs_id, o.recorded_at, o.Region
"""


def weather_station_bias(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose thermometer reads steadily warmer or colder than the rest of their region."""
    return weather.station_bias(weather.first_arrivals(weather_feed(spark, root)))


WEATHER_STATION_BIAS_SQL = f"""
WITH d AS (SELECT station_code, region, CAST({_q.utc('read_at')} AS DATE) AS day, avg(temperature_c) AS m
           FROM {_q.FIRST_ARRIVALS_SQL} WHERE region IS NOT NULL AND isfinite(temperature_c) GROUP BY ALL),
     g AS (SELECT a.station_code, a.region, any_value(a.m) - avg(b.m) AS gap
           FROM d a LEFT JOIN d b ON a.region = b.region AND a.day = b.day AND a.station_code <> b.station_code
           GROUP BY a.station_code, a.region, a.day)
SELECT station_code, region, count(gap) AS n_days, avg(gap) AS bias_c, stddev_samp(gap) / sqrt(count(gap)) AS stderr_c
FROM g GROUP BY station_code, region
"""
