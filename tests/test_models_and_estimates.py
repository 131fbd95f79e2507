"""Jobs without a single right answer: model accuracy, clusters, sketches and samples.

Each is checked against a brute-force computation in numpy on the same rows.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from harvestlake.plans import insight_jobs

from data_folders import scale_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = scale_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def obs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "field_observations.parquet"))


def kmeans_cost(points, k, rng, iters=100):
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(iters):
        labels = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        new = np.array([points[labels == i].mean(0) if (labels == i).any() else centres[i] for i in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return ((points - centres[labels]) ** 2).sum()


def test_quantiles_within_one_percent_rank_error(spark, folder, obs):
    got = {r.Crop: r for r in insight_jobs.yield_quantiles_by_crop(spark, folder).collect()}
    pdf = obs.select("Crop", "Yield_tons_per_hectare").toPandas()
    for crop, group in pdf.groupby("Crop", dropna=False):
        key = None if (isinstance(crop, float) and math.isnan(crop)) else crop
        values = np.sort(group.Yield_tons_per_hectare.dropna().to_numpy())
        values = values[~np.isnan(values)]
        row = got[key]
        assert row.n == len(values)
        for p, q in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert q in set(values)
            below = np.sum(values < q)
            at_most = np.sum(values <= q)
            assert below <= (p + 0.01) * len(values) and at_most >= (p - 0.01) * len(values)


def test_distinct_fields_within_five_percent(spark, folder, obs):
    exact = {r.Region: (r.n_rows, r.n_fields) for r in obs.groupBy("Region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("field_id").alias("n_fields")).collect()}
    got = insight_jobs.distinct_fields_by_region(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_fields = exact[r.Region]
        assert r.n_rows == n_rows
        assert abs(r.n_fields - n_fields) <= 0.05 * n_fields


def test_sample_rate_per_crop_and_rows_come_from_input(spark, folder, obs):
    sample = insight_jobs.stratified_sample_by_crop(spark, folder)
    again = insight_jobs.stratified_sample_by_crop(spark, folder)
    assert sample.exceptAll(again).count() == 0
    assert sample.exceptAll(obs).count() == 0
    totals = {r.Crop: r[1] for r in obs.groupBy("Crop").count().collect()}
    sampled = {r.Crop: r[1] for r in sample.groupBy("Crop").count().collect()}
    for crop, c in totals.items():
        s = sampled.get(crop, 0)
        assert abs(s - 0.1 * c) <= 3 * math.sqrt(0.09 * c) + 1
