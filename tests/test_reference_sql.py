"""Every job that has reference SQL returns the same rows as DuckDB running it.

A job module's constant ``NAME_SQL`` is the reference for its job ``name``.
"""

from __future__ import annotations

import os

import pytest

from harvestlake.plans import feature_jobs, history_jobs, insight_jobs, layer_jobs, profile_jobs, storage_jobs, weather_jobs
from harvestlake.streaming import jobs as stream_jobs

from compare import assert_matches_sql, duck
from data_folders import scale_dir

MODULES = [feature_jobs, profile_jobs, insight_jobs, history_jobs, weather_jobs, storage_jobs, layer_jobs, stream_jobs]


def reference_cases():
    cases = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    cases.append((job.__name__, job, getattr(module, attr)))
    return cases


CASES = reference_cases()
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    path = scale_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_reference_cases_found():
    assert len(CASES) >= 40


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    con = duck(folder)
    assert_matches_sql(job(spark, folder), con, sql, f"{name}@{folder}")
