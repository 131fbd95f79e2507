"""The six-row example through the silver rules, against hand-worked values."""

from __future__ import annotations

import math

import pytest

from harvestlake.operators import insights
from harvestlake.plans.layers import to_gold, to_silver

from fixtures import GOLDEN_ROWS, GOLDEN_SCHEMA, GOLDEN_SILVER, GOLDEN_YIELD_BY_SUPPORT


@pytest.fixture(scope="module")
def silver(spark):
    return to_silver(spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA)).orderBy("obs_id").collect()


@pytest.mark.parametrize("column", sorted(GOLDEN_SILVER))
def test_silver_column(silver, column):
    got = [r[column] for r in silver]
    want = GOLDEN_SILVER[column]
    for g, w in zip(got, want):
        if w is None:
            assert g is None, (column, got)
        else:
            assert g is not None and math.isclose(g, w, abs_tol=1e-12), (column, got, want)


def test_imputed_values_keep_types(silver):
    # Days 72 from 72.6 (truncated), N 14 from 14.8, P 9 from 9.2, yield 4.6.
    assert silver[3]["Days_to_Harvest"] == 72
    assert silver[2]["N"] == 14
    assert silver[5]["P"] == 9
    assert math.isclose(silver[3]["Yield_tons_per_hectare"], 4.6)
    assert isinstance(silver[3]["Days_to_Harvest"], int)


def test_silver_columns_in_order(spark):
    df = to_silver(spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA))
    assert df.columns[-11:] == ["Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation", "N_to_P", "P_to_K", "N_to_K",
                                "Support_Level", "Weather_Sunny", "Weather_Rainy", "Weather_Cloudy",
                                "Climate_Stress_Index"]
    assert "Temperature_C" in df.columns and "Temperature_Celsius" not in df.columns
    assert len(df.columns) == 26


def test_yield_by_support_on_silver(spark):
    silver = to_silver(spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA))
    got = sorted((r[0], r[1], round(r[2], 9)) for r in insights.mean_by(silver, "Support_Level",
                                                                          "Yield_tons_per_hectare").collect())
    assert got == GOLDEN_YIELD_BY_SUPPORT


def test_gold_projection(spark):
    gold = to_gold(to_silver(spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA)))
    assert gold.columns == ["Region", "Crop", "Soil_Type", "Days_to_Harvest", "Rainfall_cm", "Temperature_C",
                            "Yield_tons_per_hectare", "Rainfall_Deviation", "Soil_Fertility_Index", "N_to_P",
                            "P_to_K", "N_to_K", "Support_Level", "Weather_Sunny", "Weather_Rainy", "Weather_Cloudy",
                            "Climate_Stress_Index"]
    assert gold.count() == 6
