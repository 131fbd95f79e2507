"""Column names, vocabularies and schemas of the crop observation tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen observation columns of a landing CSV file, in their expected order.
OBSERVATION_COLUMNS = [
    "Region", "Soil_Type", "Crop", "Rainfall_mm", "Temperature_Celsius",
    "Fertilizer_Used", "Irrigation_Used", "Weather_Condition", "Days_to_Harvest",
    "N", "P", "K", "Soil_Fertility_Index", "Yield_tons_per_hectare",
]

# Columns a load must carry; checked case-sensitively before anything is written.
REQUIRED_COLUMNS = ["N", "P", "K", "Soil_Fertility_Index"]

# Numeric measures that imputation fills; identifiers such as obs_id are never filled.
MEASURES = [
    "Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest", "N", "P", "K",
    "Soil_Fertility_Index", "Yield_tons_per_hectare",
]

# Measured inputs whose relation to yield is reported by the correlation job.
CORRELATED_FEATURES = [
    "Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest", "N", "P", "K",
    "Soil_Fertility_Index",
]

# Weather vocabulary: exact, case-sensitive labels that get an indicator column.
WEATHER_VOCABULARY = ["Sunny", "Rainy", "Cloudy"]

# Label columns whose raw values are profiled before cleaning rules are chosen.
LABEL_COLUMNS = ["Region", "Soil_Type", "Crop", "Weather_Condition"]

# The curated gold column list, in order.
GOLD_COLUMNS = [
    "Region", "Crop", "Soil_Type", "Days_to_Harvest",
    "Rainfall_cm", "Temperature_C", "Yield_tons_per_hectare",
    "Rainfall_Deviation", "Soil_Fertility_Index",
    "N_to_P", "P_to_K", "N_to_K",
    "Support_Level",
    "Weather_Sunny", "Weather_Rainy", "Weather_Cloudy",
    "Climate_Stress_Index",
]

# Silver is written in folders Crop=.../Region=...
PARTITION_COLUMNS = ["Crop", "Region"]

YIELD = "Yield_tons_per_hectare"

# Types of the landing CSV columns once parsed.
CSV_TYPES = {
    "obs_id": T.LongType(),
    "Region": T.StringType(),
    "Soil_Type": T.StringType(),
    "Crop": T.StringType(),
    "Rainfall_mm": T.DoubleType(),
    "Temperature_Celsius": T.DoubleType(),
    "Fertilizer_Used": T.BooleanType(),
    "Irrigation_Used": T.BooleanType(),
    "Weather_Condition": T.StringType(),
    "Days_to_Harvest": T.IntegerType(),
    "N": T.IntegerType(),
    "P": T.IntegerType(),
    "K": T.IntegerType(),
    "Soil_Fertility_Index": T.DoubleType(),
    "Yield_tons_per_hectare": T.DoubleType(),
    "Farm_Notes": T.StringType(),
}

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in CSV_TYPES.items()]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
)


def partitioned_schema(schema: T.StructType, keys=PARTITION_COLUMNS) -> T.StructType:
    """The schema a partitioned layer reads back with: partition columns moved last, as strings."""
    fields = [f for f in schema.fields if f.name not in keys]
    by_name = {f.name: f for f in schema.fields}
    for key in keys:
        dtype = by_name[key].dataType if key in by_name else T.StringType()
        fields.append(T.StructField(key, dtype, True))
    return T.StructType(fields)
