"""One test per cleaning and feature decision: rounding, typing, NULLs and guards."""

from __future__ import annotations

import decimal
import math
import os

import pytest
from pyspark.sql import types as T

from harvestlake.functions.numeric import r2
from harvestlake.operators import cleaning, columns, features, insights, profiling
from harvestlake.plans.layers import to_gold, to_silver
from harvestlake.sources import storage

from fixtures import GOLDEN_ROWS, GOLDEN_SCHEMA


def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA)


def test_missing_csv_path_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        storage.read_csv(spark, os.path.join(scratch, "absent.csv"))


def test_na_makes_column_text_unless_null_value_given(spark, scratch):
    path = os.path.join(scratch, "na.csv")
    with open(path, "w") as f:
        f.write("N,P,K,Soil_Fertility_Index,Yield_tons_per_hectare\n1,2,3,1.0,NA\n4,5,6,2.0,2.5\n")
    assert dict(storage.read_csv(spark, path).dtypes)["Yield_tons_per_hectare"] == "string"
    typed = storage.read_csv(spark, path, nullValue="NA")
    assert dict(typed.dtypes)["Yield_tons_per_hectare"] == "double"
    assert sorted(r[0] is None for r in typed.select("Yield_tons_per_hectare").collect()) == [False, True]


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "n int, P int, Soil_Fertility_Index double")
    with pytest.raises(ValueError) as err:
        columns.require_columns(df, ["N", "P", "K", "Soil_Fertility_Index"])
    assert "N" in str(err.value) and "K" in str(err.value)
    ok = spark.createDataFrame([(1, 2, 3, 4.0)], "N int, P int, K int, Soil_Fertility_Index double")
    assert columns.require_columns(ok, ["N", "P", "K", "Soil_Fertility_Index"]) is ok


def test_null_counts_zero_for_clean_column(spark):
    counts = profiling.null_counts(golden(spark)).first().asDict()
    assert counts["obs_id"] == 0
    assert counts["Rainfall_mm"] == 1 and counts["Region"] == 2


def test_integer_mean_truncates_but_double_text_keeps_fraction(spark):
    ints = spark.createDataFrame([(10,), (21,), (None,), (40,), (1,), (2,)], "N int")
    assert [r.N for r in cleaning.impute_mean(ints).collect()][2] == 14
    negative = spark.createDataFrame([(-1,), (-2,), (None,), (-4,)], "N int")
    assert [r.N for r in cleaning.impute_mean(negative).collect()][2] == -2
    doubles = spark.createDataFrame([(10.0,), (21.0,), (None,), (40.0,), (1.0,), (2.0,)], "N double")
    assert math.isclose([r.N for r in cleaning.impute_mean(doubles).collect()][2], 14.8)


def test_all_null_column_unchanged_and_decimal_filled(spark):
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("d", T.DecimalType(10, 2))])
    df = spark.createDataFrame([(None, decimal.Decimal("1.50")), (None, None), (None, decimal.Decimal("2.00"))], schema)
    out = cleaning.impute_mean(df)
    assert out.schema == df.schema
    rows = out.collect()
    assert all(r.a is None for r in rows)
    assert rows[1].d == decimal.Decimal("1.75")


def test_nan_mean_fills_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    got = [r.x for r in cleaning.impute_mean(df).collect()]
    assert got[0] == 1.0 and math.isnan(got[1]) and math.isnan(got[2])


def test_imputation_is_idempotent(spark):
    once = cleaning.impute_mean(golden(spark), ["Rainfall_mm", "N", "Days_to_Harvest"])
    twice = cleaning.impute_mean(once, ["Rainfall_mm", "N", "Days_to_Harvest"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_round_half_away_from_zero_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (-0.125,), (2.675,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got[:3] == [1.01, -0.13, 2.68]
    assert math.isnan(got[3]) and got[4] is None


def test_unit_conversion_rounds_twice(spark):
    df = spark.createDataFrame([(10.046,)], "Rainfall_mm double")
    row = cleaning.convert_unit(df, "Rainfall_mm", "Rainfall_cm").first()
    assert row.Rainfall_mm == 10.05 and row.Rainfall_cm == 1.01


def test_group_mean_keeps_null_group_and_strategies_agree(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 4.0), (None, 5.0), ("", 7.0), ("b", None)],
                               "Region string, v double")
    agg = features.with_group_mean(df, "v", ["Region"], "m").collect()
    win = features.with_group_mean(df, "v", ["Region"], "m", strategy="window").collect()
    assert sorted(agg, key=str) == sorted(win, key=str)
    by_region = {r.Region: r.m for r in agg}
    assert by_region[None] == 4.5 and by_region[""] == 7.0 and by_region["b"] is None
    assert len(agg) == 6


def test_flag_text_words_and_strict_mode(spark):
    df = spark.createDataFrame([("Yes",), ("N",), ("maybe",), (None,), (" t ",), ("0",)], "f string")
    assert [r.f for r in cleaning.flags_to_int(df, ["f"]).collect()] == [1, 0, None, None, 1, 0]
    with pytest.raises(Exception):
        cleaning.flags_to_int(df, ["f"], strict=True).collect()


def test_integer_flags_are_imputed_before_typing(spark):
    df = spark.createDataFrame([(1, 10.0), (0, 20.0), (None, 30.0)], "Fertilizer_Used int, Yield_tons_per_hectare double")
    out = to_silver(df, measures=["Fertilizer_Used"])
    assert [r.Fertilizer_Used for r in out.collect()] == [1, 0, 0]


def test_weather_indicators_never_null_and_exclusive(spark):
    out = features.one_hot(golden(spark), "Weather_Condition", ["Sunny", "Rainy", "Cloudy"], "Weather_")
    for r in out.collect():
        total = r.Weather_Sunny + r.Weather_Rainy + r.Weather_Cloudy
        assert total in (0, 1)
    sunny = {r.obs_id: r.Weather_Sunny for r in out.collect()}
    assert sunny[4] == 0 and sunny[5] == 0


def test_stress_index_zero_days(spark):
    df = spark.createDataFrame([(10.0, 2.0, 0), (10.0, 2.0, 4), (float("nan"), 1.0, 3)],
                               "Rainfall_Deviation double, Temperature_C double, Days_to_Harvest int")
    got = [r.Climate_Stress_Index for r in features.with_stress_index(df).collect()]
    assert got[0] is None and got[1] == 5.0 and math.isnan(got[2])
    with pytest.raises(Exception):
        features.with_stress_index(df, strict=True).collect()


def test_missing_rainfall_skips_dependent_features(spark):
    silver = to_silver(golden(spark).drop("Rainfall_mm"))
    for absent in ["Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation", "Climate_Stress_Index"]:
        assert absent not in silver.columns
    assert len(to_gold(silver).columns) == 14


def test_fertility_index_does_not_overflow(spark):
    big = 2147483647
    df = spark.createDataFrame([(big, big, big)], "N int, P int, K int")
    assert features.with_row_mean(df, ["N", "P", "K"], "Soil_Fertility_Index").first()[3] == 2147483647.0


def test_ratios_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(1, 0, 3), (None, 2, 4), (7, 3, 0)], "N int, P int, K int")
    rows = features.with_ratios(df, [("N", "P"), ("P", "K"), ("N", "K")]).collect()
    assert rows[0].N_to_P is None and rows[0].P_to_K == 0.0 and rows[0].N_to_K == 0.33
    assert rows[1].N_to_P is None and rows[2].N_to_K is None and rows[2].N_to_P == 2.33


def test_bins_floor_with_zero_edge(spark):
    df = spark.createDataFrame([(-0.01, 1.5), (0.0, 1.5), (4.99, 1.5), (5.0, 1.5), (float("nan"), 1.0),
                                (None, 1.0), (1.0, float("inf"))], "x double, y double")
    got = sorted((r.x_bin, r.n) for r in insights.binned_relation(df, "x", "y", 5.0, 1.0).collect())
    assert got == [(-1, 1), (0, 2), (1, 1)]


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "x double, y double")
    row = insights.correlation(df, "x", "y").first()
    assert row.n == 2 and row.r is None
    perfect = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    assert math.isclose(insights.correlation(perfect, "x", "y").first().r, 1.0)


def test_results_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(sorted(to_silver(golden(spark)).collect(), key=lambda r: r.obs_id))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r.asDict() for r in results[0]] == [r.asDict() for r in results[1]] or \
        str(results[0]) == str(results[1])


def test_silver_statistics_match_regional_means_of_imputed_values(spark):
    from harvestlake.plans import layers

    df = spark.createDataFrame([("a", 1.0, 1), ("a", None, None), (None, 3.0, 5), ("", None, 2)],
                               "Region string, Rainfall_mm double, N int")
    nulls, means, regional, regions = layers.silver_statistics(df)
    assert nulls == {"Region": 1, "Rainfall_mm": 2, "N": 1} and regions == 3
    assert means["Rainfall_mm"] == 2.0 and int(means["N"]) == 2
    got = {r.Region: r.Avg_Rainfall for r in regional.collect()}
    assert got == {"a": 0.15, None: 0.3, "": 0.2}
    fast = layers.to_silver(df, means, regional=regional, regional_rows=regions)
    plain = layers.to_silver(df)
    assert sorted(fast.collect(), key=str) == sorted(plain.collect(), key=str)


def test_silver_statistics_without_any_rainfall(spark):
    from harvestlake.plans import layers

    df = spark.createDataFrame([("a", None), ("b", None)], "Region string, Rainfall_mm double")
    nulls, means, regional, _ = layers.silver_statistics(df)
    assert means["Rainfall_mm"] is None
    assert all(r.Avg_Rainfall is None for r in regional.collect())


def test_merge_latest_inserts_replaces_and_is_idempotent(spark):
    from harvestlake.operators import versions

    current = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 10, "c")], "obs_id long, loaded_at long, v string")
    incoming = spark.createDataFrame([(2, 20, "b2"), (3, 5, "old"), (3, 10, "c"), (4, 1, "d"), (4, 1, "d")],
                                     "obs_id long, loaded_at long, v string")
    merged = versions.merge_latest(current, incoming)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, 10, "a"), (2, 20, "b2"), (3, 10, "c"), (4, 1, "d")]
    again = sorted(tuple(r) for r in versions.merge_latest(merged, incoming).collect())
    assert again == got
