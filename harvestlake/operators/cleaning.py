"""Cleaning: mean imputation, rounding, unit conversion and flag typing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestlake.functions.features import flag_to_int, unit_convert
from harvestlake.functions.numeric import r2
from harvestlake.operators.columns import numeric_columns
from harvestlake.operators.features import attach_group_values
from harvestlake.operators.profiling import column_means
from harvestlake.session import checkpoint_dir


def fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Whole-table means of ``columns`` from a single aggregate pass (one row to the driver)."""
    if not columns:
        return {}
    row = column_means(df, columns).first()
    return {c: row[c] for c in columns}


def apply_fill(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Fill each column's NULLs with its mean converted to the column's own type.

    Integer columns truncate toward zero (14.8 gives 14), decimals keep their
    type, a NaN mean fills NaN into a double column, and a column whose mean is
    None keeps its NULLs. Non-NULL values are never touched.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    updates = {}
    for c, m in means.items():
        if m is None or c not in types:
            continue
        dtype = types[c]
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            fill = F.lit(float(m)).cast(dtype)
        elif isinstance(dtype, T.DecimalType):
            fill = F.lit(str(m)).cast(dtype)
        elif math.isnan(float(m)) or math.isinf(float(m)):
            continue
        else:
            fill = F.lit(int(m)).cast(dtype)  # int() truncates toward zero, exactly for decimals
        updates[c] = F.coalesce(F.col(c), fill)
    return df.withColumns(updates) if updates else df


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None, exclude: Iterable[str] = (),
                means: Mapping[str, float | None] | None = None) -> DataFrame:
    """Fill NULLs in numeric columns with their whole-table means, keeping types.

    All means come from one aggregate, so the table is scanned once however
    many columns are filled; filling one column cannot change another's mean.
    Pass precomputed ``means`` to reuse a pass that already ran.
    """
    columns = list(columns) if columns is not None else numeric_columns(df, exclude)
    columns = [c for c in columns if c in df.columns and c not in set(exclude)]
    if means is None:
        means = fill_values(df, columns)
    return apply_fill(df, {c: means.get(c) for c in columns})


def round_columns(df: DataFrame, columns: Sequence[str], scale: int = 2) -> DataFrame:
    """Round the named columns in place, half away from zero on the decimal text."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: r2(c, scale) for c in present}) if present else df


def convert_unit(df: DataFrame, source: str, target: str, divisor: float = 10.0, round_source: bool = True) -> DataFrame:
    """Round ``source`` in place, then add ``target`` = r2(rounded source / divisor)."""
    if round_source:
        df = round_columns(df, [source])
    return df.withColumn(target, unit_convert(source, divisor))


def flags_to_int(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Turn flag columns into 0, 1 or NULL in place (see ``flag_to_int``)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: flag_to_int(c, strict) for c in present}) if present else df


def standardise_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each label in place by the spelling most rows have among those equal when trimmed and in lower case.

    Ties go to the spelling that comes first by code points; blank labels become NULL. All columns' spellings are
    counted in one pass and joined back as small tables.
    """
    trimmed = {c: F.when(F.trim(c) != "", F.trim(c)) for c in columns}
    labels = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), trimmed[c].alias("label")) for c in columns)))
    counts = df.select(labels.alias("found")).select("found.*").where("label IS NOT NULL").groupBy("column", "label").count()
    usual = F.min_by("label", F.struct((-F.col("count")).alias("fewest"), "label"))
    checkpoint_dir(df.sparkSession)  # names the shared folder if nobody has yet
    spellings = counts.groupBy("column", F.lower("label").alias("__variant")).agg(usual.alias("__usual")).checkpoint()
    n = spellings.count()
    order = df.columns
    for c in columns:
        table = spellings.where(F.col("column") == c).drop("column")
        df = attach_group_values(df.withColumn("__variant", F.lower(trimmed[c])), table, ["__variant"], n)
        df = df.withColumn(c, F.col("__usual")).drop("__variant", "__usual")
    return df.select(*order)
