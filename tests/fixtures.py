"""Small hand-made inputs, with values worked out by hand from the silver rules."""

from __future__ import annotations

from pyspark.sql import types as T

GOLDEN_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()), T.StructField("Region", T.StringType()),
    T.StructField("Soil_Type", T.StringType()), T.StructField("Crop", T.StringType()),
    T.StructField("Rainfall_mm", T.DoubleType()), T.StructField("Temperature_Celsius", T.DoubleType()),
    T.StructField("Fertilizer_Used", T.BooleanType()), T.StructField("Irrigation_Used", T.BooleanType()),
    T.StructField("Weather_Condition", T.StringType()), T.StructField("Days_to_Harvest", T.IntegerType()),
    T.StructField("N", T.IntegerType()), T.StructField("P", T.IntegerType()), T.StructField("K", T.IntegerType()),
    T.StructField("Soil_Fertility_Index", T.DoubleType()), T.StructField("Yield_tons_per_hectare", T.DoubleType()),
])

# Six observations covering rounding ties, imputation, NULL regions, zero divisors and odd weather labels.
GOLDEN_ROWS = [
    (1, "North", "Clay", "Wheat", 10.046, 20.005, True, True, "Sunny", 100, 10, 20, 40, -1.0, 6.0),
    (2, "North", "Loam", "Rice", 590.1, 30.0, True, False, "Rainy", 120, 21, 0, 30, -1.0, 4.0),
    (3, "South", "Sandy", "Wheat", None, 25.0, False, False, "Cloudy", 80, None, 10, 0, -1.0, 2.0),
    (4, "South", "Silt", "Rice", 800.0, -5.0, False, True, "sunny", None, 40, 8, 64, -1.0, None),
    (5, None, "Clay", "Maize", 300.0, None, None, True, None, 0, 1, 8, 3, -1.0, 3.0),
    (6, None, "Loam", "Maize", 500.0, 10.0, True, True, "Foggy", 63, 2, None, 4, None, 8.0),
]

# Expected silver values per obs_id, worked by hand.
GOLDEN_SILVER = {
    "Rainfall_mm": [10.05, 590.1, 440.03, 800.0, 300.0, 500.0],
    "Rainfall_cm": [1.01, 59.01, 44.0, 80.0, 30.0, 50.0],
    "Temperature_C": [20.01, 30.0, 25.0, -5.0, 16.0, 10.0],
    "Avg_Rainfall": [30.01, 30.01, 62.0, 62.0, 40.0, 40.0],
    "Rainfall_Deviation": [-29.0, 29.0, -18.0, 18.0, -10.0, 10.0],
    "Soil_Fertility_Index": [23.33, 17.0, 8.0, 37.33, 4.0, 5.0],
    "N_to_P": [0.5, None, 1.4, 5.0, 0.13, 0.22],
    "P_to_K": [0.5, 0.0, None, 0.13, 2.67, 2.25],
    "N_to_K": [0.25, 0.7, None, 0.63, 0.33, 0.5],
    "Support_Level": [2, 1, 0, 1, None, 2],
    "Weather_Sunny": [1, 0, 0, 0, 0, 0],
    "Weather_Rainy": [0, 1, 0, 0, 0, 0],
    "Weather_Cloudy": [0, 0, 1, 0, 0, 0],
    "Climate_Stress_Index": [-5.8, 7.25, -5.63, -1.25, None, 1.59],
}

GOLDEN_YIELD_BY_SUPPORT = [(0, 1, 2.0), (1, 2, 4.3), (2, 2, 7.0)]
