"""Row-level feature expressions of the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestlake.functions.numeric import col, r2, safe_ratio


def flag_to_int(c, strict: bool = False) -> Column:
    """A support flag as 0, 1 or NULL.

    Booleans map directly. Text goes through Spark's boolean parsing
    (true/false, t/f, yes/no, y/n, 1/0, trimmed, any case) and numbers count as
    true when non-zero; anything else is NULL, or an error when ``strict``.
    """
    parsed = col(c).try_cast("boolean")
    if strict:
        parsed = F.when(col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a flag: "), col(c).cast("string")))
        )
    return parsed.cast("int")


def flag_sum(a, b) -> Column:
    """Support level: the sum of two 0/1 flags, NULL when either is NULL."""
    return col(a).cast("int") + col(b).cast("int")


def unit_convert(c, divisor: float = 10.0) -> Column:
    """r2(value / divisor); the value is expected already rounded."""
    return r2(col(c) / F.lit(float(divisor)))


def row_mean(columns) -> Column:
    """r2 of the mean of integer readings, summed as bigint so it cannot overflow."""
    total = None
    for c in columns:
        term = col(c).cast("bigint")
        total = term if total is None else total + term
    return r2(total.cast("double") / F.lit(float(len(columns))))


def ratio(a, b) -> Column:
    """r2(a / b) as doubles; NULL on a NULL operand or a zero divisor, never infinite."""
    return r2(safe_ratio(a, b))


def indicator(c, value: str) -> Column:
    """1 when the label equals ``value`` exactly, else 0; never NULL."""
    return col(c).eqNullSafe(F.lit(value)).cast("int")


def stress_index(deviation, temperature, days, strict: bool = False) -> Column:
    """r2((deviation * temperature) / days); NULL on zero days unless ``strict``."""
    product = col(deviation) * col(temperature)
    if strict:
        guarded = F.when(col(days) == 0, F.raise_error(F.lit("Days_to_Harvest is 0")))
        return r2(F.coalesce(guarded.cast("double"), product / col(days)))
    return r2(F.try_divide(product, col(days).cast("double")))
