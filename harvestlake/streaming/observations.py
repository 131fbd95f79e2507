"""Streaming jobs over arriving observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestlake.functions import features as fx
from harvestlake.functions.numeric import r2
from harvestlake.schema import WEATHER_VOCABULARY
from harvestlake.streaming.sources import committed_batches, run_to_completion, write_batch


def row_features(df: DataFrame) -> DataFrame:
    """The silver features that need only the row itself (no imputation, no regional means)."""
    rain_mm = r2("Rainfall_mm")
    return df.select(
        "obs_id", "loaded_at",
        fx.unit_convert(rain_mm).alias("Rainfall_cm"),
        r2("Temperature_Celsius").alias("Temperature_C"),
        fx.flag_to_int("Fertilizer_Used").alias("Fertilizer_Used"),
        fx.flag_to_int("Irrigation_Used").alias("Irrigation_Used"),
        fx.row_mean(["N", "P", "K"]).alias("Soil_Fertility_Index"),
        fx.ratio("N", "P").alias("N_to_P"), fx.ratio("P", "K").alias("P_to_K"), fx.ratio("N", "K").alias("N_to_K"),
        fx.flag_sum("Fertilizer_Used", "Irrigation_Used").alias("Support_Level"),
        *[fx.indicator("Weather_Condition", v).alias(f"Weather_{v}") for v in WEATHER_VOCABULARY],
    )


def row_features_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append each micro-batch's row features to a Parquet table (exactly-once file sink)."""
    run_to_completion(row_features(stream).writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def regional_rainfall_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running per-region rainfall in cm: count, unrounded mean and rounded mean.

    The running (count, sum) state per region lives in the checkpointed state
    store, so a restart continues from the last committed batch. Each batch
    writes the complete, small per-region table under its batch id; the
    latest batch is the current answer.
    """
    cm = fx.unit_convert(r2("Rainfall_mm"))
    agg = (stream.select("Region", cm.alias("Rainfall_cm"))
           .groupBy("Region").agg(F.count("Rainfall_cm").alias("n"), F.avg("Rainfall_cm").alias("mean_rainfall_cm")))
    shaped = agg.select("Region", "n", "mean_rainfall_cm", r2("mean_rainfall_cm").alias("Avg_Rainfall"))
    schema = T.StructType([T.StructField("Region", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("mean_rainfall_cm", T.DoubleType()), T.StructField("Avg_Rainfall", T.DoubleType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_to_completion(shaped.writeStream.outputMode("complete").foreachBatch(process), checkpoint)
    snapshots = committed_batches(spark, out, schema)
    last = snapshots.agg(F.max("batch_id").alias("__last"))
    return snapshots.join(last, F.col("batch_id") == F.col("__last"), "left_semi").drop("batch_id")
