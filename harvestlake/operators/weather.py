"""Weather-station feed: first arrivals, daily figures, as-of matching and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.numeric import is_finite_double, utc_date
from harvestlake.operators.features import attach_group_values
from harvestlake.operators.timelines import DAY_MICROS, HOUR_MICROS, attach_latest, attach_totals



def first_arrivals(feed: DataFrame, key: str = "reading_id", arrival: str = "arrived_at") -> DataFrame:
    """Each reading once: its row with the earliest arrival (re-sends carry equal values).

    ``row_number() = 1`` lets Spark keep one row per key in each task before
    the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(arrival).asc())
    return feed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def daily_by_region(readings: DataFrame) -> DataFrame:
    """Per (region, UTC day of read_at): counts, rain total and temperature range."""
    t = F.col("temperature_c")
    return readings.groupBy("region", utc_date("read_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rainfall_mm").alias("total_rain_mm"),
        F.min(t).alias("min_temp_c"), F.max(t).alias("max_temp_c"), F.avg(t).alias("mean_temp_c"),
        F.count_if(F.col("condition") == "Rainy").alias("n_rainy"),
    )


def _epoch_bucket(ts: str, micros: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(micros)).cast("bigint")


def asof_latest_reading(obs: DataFrame, readings: DataFrame, obs_region: str = "Region",
                        obs_time: str = "recorded_at", lookback_hours: int = 24) -> DataFrame:
    """Attach to each observation the latest reading of its region within the lookback.

    The match has the greatest read_at with obs_time - lookback <= read_at <=
    obs_time, ties to the smallest reading_id. Every observation appears once;
    unmatched ones, and those without a region or time, get NULLs.
    """
    reading_cols = ["reading_id", "read_at", "temperature_c", "rainfall_mm"]
    entries = readings.where(F.col("region").isNotNull()).select(
        F.col("region").alias("__region"), F.unix_micros("read_at").alias("at"), F.col("reading_id").alias("id"),
        F.struct(*reading_cols).alias("entry"))
    keyed = obs.select("obs_id", obs_time, obs_region, F.col(obs_region).alias("__region"),
                       F.unix_micros(obs_time).alias("at"))
    matchable = F.col("__region").isNotNull() & F.col("at").isNotNull()
    matched = attach_latest(keyed.where(matchable), entries, ["__region"]).unionByName(
        keyed.where(~matchable), allowMissingColumns=True)
    in_range = F.col("at") - F.unix_micros("entry.read_at") <= lookback_hours * HOUR_MICROS
    return matched.select("obs_id", obs_time, obs_region,
                          *[F.when(in_range, F.col(f"entry.{c}")).alias(c) for c in reading_cols])


def station_gaps(readings: DataFrame, min_gap_hours: float = 72.0, bucket_days: int = 30) -> DataFrame:
    """Stretches of more than ``min_gap_hours`` between consecutive distinct readings of a station.

    Readings are split into fixed time buckets per station: gaps inside a
    bucket come from ``lag`` over that bucket only, and gaps that cross
    buckets come from each bucket's first reading and the previous non-empty
    bucket's last one, found on the small per-bucket summary. A station with
    a large share of the feed is thus spread over many tasks.
    """
    bucket_micros = bucket_days * DAY_MICROS
    times = (readings.select("station_code", "read_at").distinct()
             .withColumn("__b", _epoch_bucket("read_at", bucket_micros)))
    w_in = Window.partitionBy("station_code", "__b").orderBy("read_at")
    inside = (times.withColumn("gap_start", F.lag("read_at").over(w_in))
              .select("station_code", "gap_start", F.col("read_at").alias("gap_end")))
    bounds = times.groupBy("station_code", "__b").agg(F.min("read_at").alias("__first"), F.max("read_at").alias("__last"))
    w_b = Window.partitionBy("station_code").orderBy("__b")
    across = (bounds.withColumn("gap_start", F.lag("__last").over(w_b))
              .select("station_code", "gap_start", F.col("__first").alias("gap_end")))
    gaps = inside.unionByName(across).where(F.col("gap_start").isNotNull())
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")).cast("double") / F.lit(float(HOUR_MICROS))
    return (gaps.withColumn("gap_hours", hours)
            .where(F.col("gap_hours") > F.lit(float(min_gap_hours)))
            .select("station_code", "gap_start", "gap_end", "gap_hours"))


def trailing_weather(obs: DataFrame, readings: DataFrame, days: int = 7, obs_region: str = "Region",
                     obs_time: str = "recorded_at") -> DataFrame:
    """Per observation: its region's readings in the ``days`` days up to its time, summed.

    The range [t - days, t] (both ends inclusive) is split by UTC day D of t:
    the whole days D-days+1 .. D-1 come from a per-(region, day) total table
    (each observation joins at most days-1 of its rows); day D contributes the
    running total up to t, and day D-days the day's total minus the running
    total before t - days. Running totals come from one window partitioned by
    (region, day) in which each observation is a probe row, so readings and
    observations are never paired. Output: obs_id, the observation time and
    region, n_readings, rain_mm (sum of known rainfall, NULL if none) and
    mean_temp_c (mean of known temperatures, NULL if none); observations
    without a region or time get 0 and NULLs.
    """
    day_micros = DAY_MICROS
    span = days * day_micros
    # NaN readings are counted apart: subtracting a running total that holds one would leave NaN.
    parts = ["__n", "__rain", "__rain_n", "__rain_nan", "__temp", "__temp_n", "__temp_nan"]
    rd = readings.where(F.col("region").isNotNull()).select(
        F.col("region").alias("__region"), F.unix_micros("read_at").alias("at"),
        F.lit(1).cast("bigint").alias("__n"),
        F.coalesce(F.nanvl("rainfall_mm", F.lit(0.0)), F.lit(0.0)).alias("__rain"),
        F.col("rainfall_mm").isNotNull().cast("bigint").alias("__rain_n"),
        F.isnan("rainfall_mm").cast("bigint").alias("__rain_nan"),
        F.coalesce(F.nanvl("temperature_c", F.lit(0.0)), F.lit(0.0)).alias("__temp"),
        F.col("temperature_c").isNotNull().cast("bigint").alias("__temp_n"),
        F.isnan("temperature_c").cast("bigint").alias("__temp_nan"),
    ).withColumn("__day", F.floor(F.col("at") / F.lit(day_micros)).cast("bigint"))
    daily = rd.groupBy("__region", "__day").agg(*[F.sum(p).alias(p) for p in parts])

    keyed = obs.where(F.col(obs_region).isNotNull() & F.col(obs_time).isNotNull()).select(
        "obs_id", F.col(obs_region).alias("__region"), F.unix_micros(obs_time).alias("__t"))
    keyed = keyed.withColumn("__d", F.floor(F.col("__t") / F.lit(day_micros)).cast("bigint"))

    # Whole days strictly between the two ends.
    pieces = []
    if days > 1:
        offsets = F.transform(F.sequence(F.lit(1), F.lit(days - 1)), lambda k: F.col("__d") - k)
        whole = (keyed.select("obs_id", "__region", F.explode(offsets).alias("__day"))
                 .join(daily, ["__region", "__day"], "inner").select("obs_id", *parts))
        pieces.append(whole)

    # Running totals up to t, and up to just before t - span.
    end = keyed.select("obs_id", "__region", F.col("__d").alias("__day"), F.col("__t").alias("at"), F.lit(True).alias("is_end"))
    start = keyed.select("obs_id", "__region", (F.col("__d") - days).alias("__day"),
                         (F.col("__t") - span - 1).alias("at"), F.lit(False).alias("is_end"))
    running = attach_totals(end.unionByName(start), rd, ["__region", "__day"], parts)
    end_part = running.where("is_end").select("obs_id", *parts)
    start = running.where("NOT is_end")
    day_total = daily.select("__region", "__day", *[F.col(p).alias(p + "_day") for p in parts])
    start_part = (start.join(day_total, ["__region", "__day"], "left")
                  .select("obs_id", *[(F.coalesce(F.col(p + "_day"), F.lit(0)) - F.col(p)).alias(p) for p in parts]))
    pieces += [end_part, start_part]

    combined = pieces[0]
    for piece in pieces[1:]:
        combined = combined.unionByName(piece)
    totals = combined.groupBy("obs_id").agg(*[F.sum(p).alias(p) for p in parts])
    base = obs.select("obs_id", obs_time, obs_region)
    joined = base.join(totals, "obs_id", "left")
    total = lambda p: F.when(F.col(p + "_nan") > 0, F.lit(float("nan"))).otherwise(F.col(p))
    return joined.select(
        "obs_id", obs_time, obs_region,
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_readings"),
        F.when(F.col("__rain_n") > 0, total("__rain")).alias("rain_mm"),
        F.when(F.col("__temp_n") > 0, total("__temp") / F.col("__temp_n")).alias("mean_temp_c"),
    )


def station_bias(readings: DataFrame) -> DataFrame:
    """Per station and region: how much warmer the station reads than the region's others, over ``n_days`` days.

    A station's difference on a day is its mean temperature less the mean of the other stations' means, which is
    what is left of the region's total without its own; so each station counts once, however many readings it sends.
    ``stderr_c`` is the standard error of the mean difference ``bias_c``.
    """
    days = (readings.where(F.col("region").isNotNull() & is_finite_double("temperature_c"))
            .groupBy("station_code", "region", utc_date("read_at").alias("day")).agg(F.avg("temperature_c").alias("mean")))
    regions = days.groupBy("region", "day").agg(F.count("*").alias("stations"), F.sum("mean").alias("total"))
    others = F.when(F.col("stations") > 1, (F.col("total") - F.col("mean")) / (F.col("stations") - 1))
    differences = attach_group_values(days, regions, ["region", "day"]).withColumn("difference", F.col("mean") - others)
    spread = F.when(F.count("difference") > 1, F.stddev_samp("difference") / F.sqrt(F.count("difference")))
    return differences.groupBy("station_code", "region").agg(
        F.count("difference").alias("n_days"), F.avg("difference").alias("bias_c"), spread.alias("stderr_c"))
