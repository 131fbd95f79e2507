"""Range and as-of matching of observations to weather readings, at the boundaries."""

from __future__ import annotations

import datetime as dt
import math

from harvestlake.operators import weather


def ts(*args):
    """An explicit UTC instant, so the tests do not depend on the local zone's daylight saving."""
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_trailing_week_includes_both_ends(spark):
    t = ts(2024, 3, 10, 6, 30)
    week = dt.timedelta(days=7)
    us = dt.timedelta(microseconds=1)
    # Made-up readings around the edges of one observation's week.
    readings = spark.createDataFrame([
        (1, "A", t, 1.0, 10.0),                        # at the end: in
        (2, "A", t + us, 100.0, 99.0),                 # after the end: out
        (3, "A", t - week, 2.0, 20.0),                 # at the start: in
        (4, "A", t - week - us, 100.0, 99.0),          # before the start: out
        (5, "A", ts(2024, 3, 5, 0, 0), None, 30.0),    # a whole day in between, no rain value
        (6, "B", t, 100.0, 99.0),                      # another region: out
        (7, None, t, 100.0, 99.0),                     # no region: out
        (8, "A", ts(2024, 3, 10, 0, 0), 4.0, None),    # same day, earlier: in
    ], "reading_id long, region string, read_at timestamp, rainfall_mm double, temperature_c double")
    obs = spark.createDataFrame([(1, t, "A"), (2, t, None), (3, None, "A"), (4, ts(2020, 1, 1), "A")],
                                "obs_id long, recorded_at timestamp, Region string")
    got = {r.obs_id: r for r in weather.trailing_weather(obs, readings, 7).collect()}
    assert got[1].n_readings == 4 and got[1].rain_mm == 7.0 and got[1].mean_temp_c == 20.0
    for k in (2, 3, 4):
        assert got[k].n_readings == 0 and got[k].rain_mm is None and got[k].mean_temp_c is None


def test_trailing_week_ignores_nan_before_its_start(spark):
    t, week, hour = ts(2024, 3, 10, 6, 30), dt.timedelta(days=7), dt.timedelta(hours=1)
    nan = float("nan")
    readings = spark.createDataFrame([
        (1, "A", t - week - hour, nan, nan),   # same day as the week's start, but before it
        (2, "A", t - week + hour, 2.0, 20.0),
        (3, "B", t - week + hour, nan, 5.0),   # inside the week
        (4, "B", t, 1.0, 7.0),
    ], "reading_id long, region string, read_at timestamp, rainfall_mm double, temperature_c double")
    obs = spark.createDataFrame([(1, t, "A"), (2, t, "B")], "obs_id long, recorded_at timestamp, Region string")
    got = {r.obs_id: r for r in weather.trailing_weather(obs, readings, 7).collect()}
    assert (got[1].n_readings, got[1].rain_mm, got[1].mean_temp_c) == (1, 2.0, 20.0)
    assert got[2].n_readings == 2 and math.isnan(got[2].rain_mm) and got[2].mean_temp_c == 6.0


def test_asof_picks_latest_within_a_day_and_smallest_id_on_ties(spark):
    t = ts(2024, 3, 10, 1, 0)
    readings = spark.createDataFrame([
        (5, "A", ts(2024, 3, 9, 23, 0), 1.0, 1.0),     # previous day, latest before t
        (4, "A", ts(2024, 3, 9, 23, 0), 2.0, 2.0),     # same time, smaller id wins
        (6, "A", ts(2024, 3, 10, 1, 0, 0, 1), 9.0, 9.0),  # just after t
        (7, "A", ts(2024, 3, 8, 23, 0), 9.0, 9.0),     # older than 24 hours
    ], "reading_id long, region string, read_at timestamp, rainfall_mm double, temperature_c double")
    obs = spark.createDataFrame([(1, t, "A"), (2, ts(2024, 3, 11, 2, 0), "A"), (3, t, "B")],
                                "obs_id long, recorded_at timestamp, Region string")
    got = {r.obs_id: r.reading_id for r in weather.asof_latest_reading(obs, readings).collect()}
    assert got == {1: 4, 2: None, 3: None}
