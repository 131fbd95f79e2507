"""Feature operators of the silver layer: group means, deviations and row features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions import features as fx
from harvestlake.functions.numeric import r2
from harvestlake.session import checkpoint_dir


def group_mean_table(df: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    """One row per group: the keys and r2(mean of ``value``), NULLs skipped, NaN propagating."""
    return df.groupBy(*by).agg(r2(F.avg(F.col(value))).alias(out))


# Largest per-group table broadcast on a measured row count; larger tables are
# sort-merge joined, with adaptive execution splitting skewed keys.
BROADCAST_MAX_GROUPS = 200_000


def attach_group_values(df: DataFrame, table: DataFrame, by: Sequence[str], table_rows: int | None = None) -> DataFrame:
    """Left-join a per-group table back onto the rows, matching NULL keys to the NULL group.

    The join is null-safe so rows with a NULL key keep their group. The table
    holds one row per group, so the join never multiplies rows. Unless its row
    count is given (``table_rows``, e.g. of a checkpointed table), the table is
    checkpointed and counted first. Up to ``BROADCAST_MAX_GROUPS`` rows it is
    broadcast, so the rows of ``df`` are not shuffled; a larger one is joined
    by sort-merge, where adaptive execution splits skewed keys.
    """
    if table_rows is None:
        checkpoint_dir(table.sparkSession)  # names the shared folder if nobody has yet
        table = table.checkpoint(eager=True)
        table_rows = table.count()
    if table_rows <= BROADCAST_MAX_GROUPS:
        table = F.broadcast(table)
    renamed = table.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(by)],
                           *[c for c in table.columns if c not in by])
    cond = None
    for i, k in enumerate(by):
        term = F.col(k).eqNullSafe(F.col(f"__key{i}"))
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__key{i}" for i in range(len(by))])


def with_group_mean(df: DataFrame, value: str, by: Sequence[str], out: str,
                    strategy: str = "aggregate") -> DataFrame:
    """Add ``out`` = r2(mean of ``value`` over the row's group).

    ``aggregate`` (default) computes the means with a partial/final hash
    aggregate and joins them back, so rows are never shuffled by a skewed key.
    ``window`` uses an unordered window; it sends each group to one task and is
    kept for comparison.
    """
    if strategy == "window":
        return df.withColumn(out, r2(F.avg(F.col(value)).over(Window.partitionBy(*[F.col(k) for k in by]))))
    if strategy != "aggregate":
        raise ValueError(f"unknown strategy {strategy!r}")
    return attach_group_values(df, group_mean_table(df, value, by, out), by)


def with_deviation(df: DataFrame, value: str, mean: str, out: str) -> DataFrame:
    """Add ``out`` = r2(value - mean), signed, against the rounded mean."""
    return df.withColumn(out, r2(F.col(value) - F.col(mean)))


def with_group_deviation(df: DataFrame, value: str, by: Sequence[str], out: str,
                         mean_out: str = "Avg_Rainfall", strategy: str = "aggregate") -> DataFrame:
    """Add the rounded group mean and the signed, rounded deviation from it."""
    return with_deviation(with_group_mean(df, value, by, mean_out, strategy), value, mean_out, out)


def with_row_mean(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Set ``out`` = r2(mean of the integer readings), summed as bigint (no overflow)."""
    return df.withColumn(out, fx.row_mean(columns))


def with_ratios(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``A_to_B`` = r2(A / B) per pair; NULL on NULL or zero divisor."""
    return df.withColumns({f"{a}_to_{b}": fx.ratio(a, b) for a, b in pairs})


def with_flag_sum(df: DataFrame, flags: Sequence[str], out: str = "Support_Level") -> DataFrame:
    """Add the sum of 0/1 flags (booleans count true as 1); NULL when any flag is NULL."""
    total = None
    for c in flags:
        term = F.col(c).cast("int")
        total = term if total is None else total + term
    return df.withColumn(out, total)


def one_hot(df: DataFrame, column: str, values: Sequence[str], prefix: str) -> DataFrame:
    """Add one 0/1 column per vocabulary value; exact match, never NULL."""
    return df.withColumns({f"{prefix}{v}": fx.indicator(column, v) for v in values})


def with_stress_index(df: DataFrame, deviation: str = "Rainfall_Deviation", temperature: str = "Temperature_C",
                      days: str = "Days_to_Harvest", out: str = "Climate_Stress_Index",
                      strict: bool = False) -> DataFrame:
    """Add r2((deviation * temperature) / days); NULL on zero days unless ``strict``."""
    return df.withColumn(out, fx.stress_index(deviation, temperature, days, strict))
