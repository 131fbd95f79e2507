"""Physical plans: built-in expressions only, pruned scans, no per-group windows on the raw rows."""

from __future__ import annotations

import pytest

from harvestlake.plans import feature_jobs, insight_jobs, layers, profile_jobs, weather_jobs
from harvestlake.plans.tables import observations

from data_folders import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


@pytest.mark.parametrize("job", [
    feature_jobs.climate_stress_index, feature_jobs.optional_features, profile_jobs.label_vocabulary,
    profile_jobs.feature_summary, insight_jobs.yield_vs_climate_stress, insight_jobs.field_yearly_trend,
    weather_jobs.observation_weather_asof, weather_jobs.weather_station_gaps,
], ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, folder, job):
    plan = plan_text(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_regional_mean_moves_no_rows_by_region(spark, folder):
    plan = plan_text(feature_jobs.rainfall_deviation(spark, folder))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_silver_plan_has_no_window_over_rows(spark, folder):
    plan = plan_text(layers.to_silver(observations(spark, folder), {}))
    assert "Window" not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_text(insight_jobs.yield_by_support(spark, folder))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "notes" not in schema and "Region" not in schema
    assert "Fertilizer_Used" in schema and "Yield_tons_per_hectare" in schema


def test_latest_version_limits_rows_before_the_shuffle(spark, folder):
    plan = profile_jobs.latest_observation_version(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_top_fields_rank_filter_is_pushed_before_shuffle(spark, folder):
    plan = plan_text(insight_jobs.top_fields_by_yield(spark, folder))
    assert "WindowGroupLimit" in plan
