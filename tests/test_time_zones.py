"""Calendar days, years and hour windows are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from harvestlake.plans import insight_jobs, profile_jobs, weather_jobs
from harvestlake.streaming import jobs as stream_jobs

from compare import assert_matches_sql, duck
from data_folders import scale_dir

CASES = [
    (profile_jobs.load_quality_daily, profile_jobs.LOAD_QUALITY_DAILY_SQL),
    (profile_jobs.late_arrivals, profile_jobs.LATE_ARRIVALS_SQL),
    (insight_jobs.yearly_crop_summary, insight_jobs.YEARLY_CROP_SUMMARY_SQL),
    (insight_jobs.field_yearly_trend, insight_jobs.FIELD_YEARLY_TREND_SQL),
    (insight_jobs.field_production, insight_jobs.FIELD_PRODUCTION_SQL),
    (weather_jobs.weather_daily_region, weather_jobs.WEATHER_DAILY_REGION_SQL),
    (weather_jobs.weather_station_gaps, weather_jobs.WEATHER_STATION_GAPS_SQL),
    (stream_jobs.weather_hourly_stream, stream_jobs.WEATHER_HOURLY_STREAM_SQL),
]


@pytest.fixture()
def far_from_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_utc_calendar_in_any_session_zone(far_from_utc, job, sql):
    folder = scale_dir("sf0.01")
    assert_matches_sql(job(far_from_utc, folder), duck(folder), sql, job.__name__)
