"""Rounding, guarded division and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal text of a double.

    Spark's ``round`` rounds the decimal form of the double, so 1.005 gives
    1.01 and -0.125 gives -0.13; NULL and NaN pass through. ``bround`` and
    binary rounding would differ on such ties.
    """
    return F.round(col(c), scale)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as doubles; NULL on a NULL operand or a zero divisor.

    ``try_divide`` never raises, whatever the ANSI setting.
    """
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def is_finite_double(c) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite(c) -> Column:
    """The value as a double when finite, else NULL."""
    return F.when(is_finite_double(c), col(c).cast("double"))


def utc_wall_clock(ts) -> Column:
    """A timestamp's UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz"))


def utc_year(ts) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_date(ts) -> Column:
    return F.to_date(utc_wall_clock(ts))
