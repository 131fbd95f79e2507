"""Properties of the cleaning and feature operators on generated rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from harvestlake.operators import cleaning, features
from harvestlake.plans.layers import to_silver

from fixtures import GOLDEN_SCHEMA

labels = st.sampled_from([None, "", "North", "north", " North", "Sunny", "Rainy", "Cloudy", "Foggy", "Côte"])
doubles = st.one_of(st.none(), st.floats(-1000, 100000, allow_nan=False), st.just(float("nan")))
ints = st.one_of(st.none(), st.integers(0, 200), st.just(2147483647))
flags = st.one_of(st.none(), st.booleans())

rows = st.lists(st.tuples(
    st.integers(1, 10**12), labels, labels, labels, doubles, doubles, flags, flags, labels,
    st.one_of(st.none(), st.integers(0, 200)), ints, ints, ints, doubles, doubles,
), min_size=1, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@SETTINGS
@given(rows)
def test_silver_keeps_rows_and_indicators_are_exclusive(spark, data):
    df = spark.createDataFrame(data, GOLDEN_SCHEMA)
    silver = to_silver(df).collect()
    assert len(silver) == len(data)
    for r in silver:
        assert r.Weather_Sunny + r.Weather_Rainy + r.Weather_Cloudy in (0, 1)
        assert r.Support_Level in (None, 0, 1, 2)


@SETTINGS
@given(rows)
def test_imputation_idempotent_and_keeps_types_and_values(spark, data):
    df = spark.createDataFrame(data, GOLDEN_SCHEMA)
    measures = ["Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest", "N", "P", "K", "Yield_tons_per_hectare"]
    once = cleaning.impute_mean(df, measures)
    assert once.dtypes == df.dtypes
    before = df.collect()
    after = once.collect()
    again = cleaning.impute_mean(once, measures).collect()
    for b, a, g in zip(before, after, again):
        for c in measures:
            if b[c] is not None:
                assert same(a[c], b[c])
            assert same(g[c], a[c])


@SETTINGS
@given(rows)
def test_group_mean_strategies_agree(spark, data):
    df = spark.createDataFrame(data, GOLDEN_SCHEMA).select("obs_id", "Region", "Rainfall_mm")
    agg = {(r.obs_id, r.Region, r.Rainfall_mm if r.Rainfall_mm == r.Rainfall_mm else "nan"): r.m
           for r in features.with_group_mean(df, "Rainfall_mm", ["Region"], "m").collect()}
    win = {(r.obs_id, r.Region, r.Rainfall_mm if r.Rainfall_mm == r.Rainfall_mm else "nan"): r.m
           for r in features.with_group_mean(df, "Rainfall_mm", ["Region"], "m", strategy="window").collect()}
    assert agg.keys() == win.keys()
    for k in agg:
        a, w = agg[k], win[k]
        assert (a is None) == (w is None)
        if a is not None:
            assert same(a, w) or abs(a - w) <= 0.011
