"""Streaming jobs over the live weather-station feed, which is read in order of arrival.

Each reading counts once, as its earliest arrival. Hourly windows and rain events go to a log that is only ever
appended to: a result is written once, when no reading that is still to come can change it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestlake.functions.numeric import is_finite_double, utc_date
from harvestlake.operators.timelines import HOUR_MICROS
from harvestlake.operators.weather import first_arrivals
from harvestlake.sources.storage import list_folders
from harvestlake.streaming.sources import committed_batches, run_to_completion, write_batch

# Most batch keys broadcast to probe the seen history; larger batches are joined without a hint.
PROBE_MAX_KEYS = 2_000_000

# About so many readings are stored in one file.
FILE_READINGS = 1_000_000


@contextmanager
def new_readings(spark: SparkSession, batch: DataFrame, batch_id: int, seen: str,
                 columns: Sequence[str] = ("reading_id",)) -> Iterator[DataFrame]:
    """The batch's readings that no earlier batch has passed on, cached while the caller uses them.

    Their ``columns`` are added to ``seen``, which has a folder for each month of reading and is sorted by the UTC day
    of reading. A re-sent reading has the same day, so a batch lists only its own months and reads only the parts of
    files with its own days, however long the history. A batch that runs again ignores and replaces what it stored.
    """
    day = F.col("read_day")
    firsts = first_arrivals(batch).withColumn("read_day", utc_date("read_at")).persist()
    days = {r.read_day: r["count"] for r in firsts.groupBy(day).count().collect()}
    total, months = sum(days.values()), {f"month={d:%Y-%m}" for d in days}
    stored = [f"{seen}/{name}" for name in list_folders(spark, seen) if name in months]
    fresh = firsts
    if stored:
        keys = firsts.select("reading_id")
        earlier = (spark.read.schema("reading_id long, read_day date, batch_id long").option("basePath", seen)
                   .parquet(*stored).where((F.col("batch_id") < batch_id) & day.isin(*days)).select("reading_id"))
        already = earlier.join(F.broadcast(keys) if total <= PROBE_MAX_KEYS else keys, "reading_id", "left_semi")
        fresh = firsts.join(already, "reading_id", "left_anti").persist()
    files_a_month = 1 + total // (FILE_READINGS * max(len(months), 1))
    (fresh.select(*columns, day, F.date_format(day, "yyyy-MM").alias("month"), F.lit(batch_id).alias("batch_id"))
     .repartition("month", F.pmod(F.dayofmonth(day), F.lit(min(files_a_month, 31))),
                  F.pmod("reading_id", F.lit(1 + files_a_month // 31)))
     .sortWithinPartitions("month", "read_day")
     .write.partitionBy("month", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(seen))
    yield fresh.drop("read_day")
    fresh.unpersist()
    firsts.unpersist()


def dedup_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Pass each reading on once: its earliest-arriving copy. The table written is itself the record of those seen."""
    def process(batch: DataFrame, batch_id: int) -> None:
        with new_readings(spark, batch, batch_id, out, feed.columns):
            pass

    run_to_completion(feed.writeStream.foreachBatch(process), checkpoint)
    return committed_batches(spark, out, feed.schema).select(*feed.columns)


def _closing_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, schema: T.StructType,
                    merge: Callable[[DataFrame, DataFrame], DataFrame], until: Column, max_lag_hours: int) -> DataFrame:
    """Log results of on-time readings once they are final; return the log together with what is still open.

    A reading is on time if it arrives at most ``max_lag_hours`` after it was taken. ``merge(open, readings)`` gives
    the results after a batch from those open before it and the batch's new on-time readings. Readings taken at or
    after the time ``until`` no longer change a result. As the feed comes in order of arrival, a result is final once
    the latest arrival is ``max_lag_hours`` past that time.

    The open results and the latest arrival are stored with every batch, so a restart goes on from the last one.
    """
    lag = max_lag_hours * HOUR_MICROS

    def process(batch: DataFrame, batch_id: int) -> None:
        still_open, latest = spark.createDataFrame([], schema), None
        if batch_id > 0:
            still_open = spark.read.schema(schema).parquet(f"{out}/open/batch_id={batch_id - 1}")
            latest = spark.read.parquet(f"{out}/latest/batch_id={batch_id - 1}").first().latest
        with new_readings(spark, batch, batch_id, f"{out}/seen") as fresh:
            taken, arrived = F.unix_micros("read_at"), F.unix_micros("arrived_at")
            on_time = fresh.where(arrived - taken <= lag)
            if latest is not None:  # what an earlier batch has closed stays as it is, even if files come out of order
                on_time = on_time.where(taken + lag >= latest)
            latest = max((t for t in (latest, fresh.agg(F.max(arrived)).first()[0]) if t is not None), default=None)
            results = merge(still_open, on_time).persist()
            final = F.coalesce(F.unix_micros(until) + lag <= F.lit(latest).cast("long"), F.lit(False))
            write_batch(results.where(final), f"{out}/closed", batch_id)
            write_batch(results.where(~final), f"{out}/open", batch_id)
            write_batch(spark.createDataFrame([(latest,)], "latest long").coalesce(1), f"{out}/latest", batch_id)
            results.unpersist()

    run_to_completion(feed.writeStream.foreachBatch(process), checkpoint)
    closed = committed_batches(spark, f"{out}/closed", schema).drop("batch_id")
    batches = [int(name.removeprefix("batch_id=")) for name in list_folders(spark, f"{out}/latest")]
    if not batches:
        return closed
    return closed.unionByName(spark.read.schema(schema).parquet(f"{out}/open/batch_id={max(batches)}"))


HOURLY_SUMS = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("n", T.LongType()),
    T.StructField("rain_sum", T.DoubleType()), T.StructField("rain_n", T.LongType()),
    T.StructField("temp_sum", T.DoubleType()), T.StructField("temp_n", T.LongType()),
])


def hourly_windows_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str,
                          max_lag_hours: int = 2) -> DataFrame:
    """Hourly per-region aggregates of on-time readings, by event time.

    Closed windows are logged in ``<out>/closed``, those that on-time readings can still reach in ``<out>/open``.
    """
    def merge(still_open: DataFrame, readings: DataFrame) -> DataFrame:
        sums = readings.groupBy("region", F.window("read_at", "1 hour").alias("w")).agg(
            F.count("*").alias("n"), F.sum("rainfall_mm").alias("rain_sum"), F.count("rainfall_mm").alias("rain_n"),
            F.sum("temperature_c").alias("temp_sum"), F.count("temperature_c").alias("temp_n"))
        sums = sums.withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")}).drop("w")
        return still_open.unionByName(sums).groupBy("region", "window_start", "window_end").agg(
            *(F.sum(c).alias(c) for c in ("n", "rain_sum", "rain_n", "temp_sum", "temp_n")))

    windows = _closing_stream(spark, feed, out, checkpoint, HOURLY_SUMS, merge, F.col("window_end"), max_lag_hours)
    return windows.select("region", "window_start", "window_end", "n", F.col("rain_sum").alias("total_rain_mm"),
                          F.try_divide("temp_sum", "temp_n").alias("mean_temp_c"))


RAIN_EVENT = T.StructType([
    T.StructField("station_code", T.StringType()), T.StructField("event_start", T.TimestampType()),
    T.StructField("event_end", T.TimestampType()), T.StructField("n", T.LongType()),
    T.StructField("total_rain_mm", T.DoubleType()), T.StructField("max_rain_mm", T.DoubleType()),
])


def join_rain(pieces: DataFrame, by: Sequence[str], gap_hours: int) -> DataFrame:
    """Stretches of rain (columns of ``RAIN_EVENT``) joined where less than ``gap_hours`` of one group lie between them."""
    ordered = Window.partitionBy(*by).orderBy("event_start", "event_end")
    dry_since = F.max("event_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    dry = F.unix_micros("event_start") - F.unix_micros(dry_since)
    starts = F.when(dry < gap_hours * HOUR_MICROS, 0).otherwise(1)
    numbered = (pieces.withColumn("starts", starts)
                .withColumn("event", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy(*by, "event").agg(
        F.min("event_start").alias("event_start"), F.max("event_end").alias("event_end"), F.sum("n").alias("n"),
        F.sum("total_rain_mm").alias("total_rain_mm"), F.max("max_rain_mm").alias("max_rain_mm")).drop("event")


def rain_events_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, gap_hours: int = 6,
                       max_lag_hours: int = 2) -> DataFrame:
    """Rain events per station: on-time readings with rain, less than ``gap_hours`` after the one before.

    Readings are joined within each station's day first. That leaves a few pieces a day, so a station that sends a
    large part of the feed does not end up in one task. Ended events are logged in ``<out>/closed``.
    """
    def merge(still_open: DataFrame, readings: DataFrame) -> DataFrame:
        rain = F.col("rainfall_mm")
        wet = readings.where(is_finite_double(rain) & (rain > 0)).select(
            "station_code", utc_date("read_at").alias("day"), F.col("read_at").alias("event_start"),
            F.col("read_at").alias("event_end"), F.lit(1).cast("long").alias("n"), rain.alias("total_rain_mm"),
            rain.alias("max_rain_mm"))
        pieces = join_rain(wet, ["station_code", "day"], gap_hours).drop("day")
        return join_rain(still_open.unionByName(pieces), ["station_code"], gap_hours)

    until = F.col("event_end") + F.expr(f"INTERVAL {int(gap_hours)} HOURS")
    return _closing_stream(spark, feed, out, checkpoint, RAIN_EVENT, merge, until, max_lag_hours)
