"""Column expressions shared by the operators; all are built-in Spark expressions."""

from harvestlake.functions.numeric import (
    finite, is_finite_double, r2, safe_ratio, utc_date, utc_wall_clock, utc_year,
)

__all__ = ["finite", "is_finite_double", "r2", "safe_ratio", "utc_date", "utc_wall_clock", "utc_year"]
