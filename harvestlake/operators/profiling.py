"""Table profiles computed as Spark aggregates: one pass, one small result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.columns import numeric_columns


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, n_rows, n_columns.

    The row count is a single aggregate; the column list comes from the schema
    and is attached as an inline array, so no per-column job runs.
    """
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(entries), "n_rows", F.lit(len(df.columns)).alias("n_columns")))


def null_count_exprs(df: DataFrame, prefix: str = "") -> list:
    return [F.count_if(F.col(c).isNull()).alias(prefix + c) for c in df.columns]


def null_counts(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column, named like it; 0 for a clean column.

    NaN, empty strings and sentinel numbers are values, not NULLs.
    """
    return df.agg(*null_count_exprs(df))


def column_means(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with the mean of each numeric column, NULLs ignored, as doubles.

    ``avg`` sums in double, so integer sentinels cannot overflow; one NaN makes
    the mean NaN; a column without a value gives NULL.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    return df.agg(*[F.avg(F.col(c)).cast("double").alias(c) for c in columns])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (a top-n sort, no full sort) when keys are given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def label_vocabulary(df: DataFrame, columns: Sequence[str], vocabulary: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Every distinct raw value of each label column with its row count.

    Values are kept exactly (case, spaces, empty string; NULL is a value).
    ``in_vocabulary`` is set for the columns named in ``vocabulary`` and NULL
    for the others. The columns are unpivoted into one (column_name, value)
    stream and counted in one aggregation, with map-side partial counts.
    """
    vocabulary = vocabulary or {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.value")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    flag = F.lit(None).cast("boolean")
    for name, values in vocabulary.items():
        flag = F.when(F.col("column_name") == name,
                      F.coalesce(F.col("value").isin(list(values)), F.lit(False))).otherwise(flag)
    return counted.withColumn("in_vocabulary", flag)


def feature_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per measure: n (non-NULL, non-NaN), n_nan, mean, sample stddev, min, max as doubles.

    All measures are aggregated in one pass, then unpivoted into one row each.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        value = F.when(~F.isnan(x), x)
        aggs += [
            F.count(value).alias(f"{c}__n"),
            F.count_if(F.isnan(x)).alias(f"{c}__nan"),
            F.avg(value).alias(f"{c}__mean"),
            F.stddev_samp(value).alias(f"{c}__sd"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__nan").alias("n_nan"),
                 F.col(f"{c}__mean").alias("mean"),
                 F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(F.inline(rows))
