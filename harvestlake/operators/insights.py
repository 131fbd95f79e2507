"""Aggregates that summarise how yield varies with the features.

Every operator returns aggregates only: each is a grouped aggregation with
map-side partial aggregation, so a skewed key is combined before the shuffle
and no group's rows are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.functions.numeric import is_finite_double


def mean_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, n, mean_yield) over rows where both key and value are non-NULL."""
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_yield"))


def binned_relation(df: DataFrame, x: str, y: str, x_width: float = 5.0, y_width: float | None = 1.0) -> DataFrame:
    """A density grid: (x_bin, y_bin, n, mean_y) with bin = floor(v / width).

    Pairs with a NULL, NaN or infinite member are dropped, so the counts add up
    to the complete pairs. 0 is a bin edge and negative bins lie below it.
    ``y_width=None`` gives the response curve: one bin per x, y_bin NULL.
    """
    kept = df.where(is_finite_double(x) & is_finite_double(y))
    x_bin = F.floor(F.col(x).cast("double") / F.lit(float(x_width))).cast("bigint").alias("x_bin")
    if y_width is None:
        y_bin = F.lit(None).cast("bigint").alias("y_bin")
    else:
        y_bin = F.floor(F.col(y).cast("double") / F.lit(float(y_width))).cast("bigint").alias("y_bin")
    return (kept.groupBy(x_bin, y_bin)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("mean_y")))


def distribution(df: DataFrame, group: str, level: str) -> DataFrame:
    """(group, level, n, share): rows per pair and their share of the group's rows.

    NULL is a value of either column, so the shares of a group sum to 1. The
    per-group total is a window over the already aggregated pairs, which are
    few, so it adds no shuffle of the rows.
    """
    counts = df.groupBy(group, level).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("n") / total)


def pearson_columns(x, y) -> list:
    """Aggregates (n, r) of Pearson's r over pairs where both are finite.

    r = population covariance / (population stddev x * population stddev y),
    NULL when there are no pairs or either stddev is 0 (``try_divide``).
    """
    both = is_finite_double(x) & is_finite_double(y)
    xv = F.when(both, F.col(x).cast("double") if isinstance(x, str) else x.cast("double"))
    yv = F.when(both, F.col(y).cast("double") if isinstance(y, str) else y.cast("double"))
    denominator = F.stddev_pop(xv) * F.stddev_pop(yv)
    r = F.when(denominator != 0, F.try_divide(F.covar_pop(xv, yv), denominator))
    return [F.count(xv), r]


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row (n, r): Pearson's correlation over complete, finite pairs."""
    n, r = pearson_columns(x, y)
    return df.agg(n.alias("n"), r.alias("r"))


def feature_correlations(df: DataFrame, features: Sequence[str], y: str) -> DataFrame:
    """One row per feature (feature, n, r), all computed in a single aggregate pass."""
    aggs = []
    for f in features:
        n, r = pearson_columns(f, y)
        aggs += [n.alias(f"{f}__n"), r.alias(f"{f}__r")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"), F.col(f"{f}__r").alias("r"))
                     for f in features])
    return wide.select(F.inline(rows))


def summary_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n rows, n_yield non-NULL values, mean, min, max and sample stddev."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("n_yield"),
        F.avg(v).alias("mean_yield"),
        F.min(v).alias("min_yield"),
        F.max(v).alias("max_yield"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("stddev_yield"),
    )


def rollup_levels(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Counts and means at every prefix of ``keys`` in one aggregate (ROLLUP).

    ``level`` is the number of keys rolled up (0 = all keys, len(keys) = total),
    taken from ``grouping_id`` so subtotals are told apart from NULL groups.
    """
    agg = df.rollup(*keys).agg(F.grouping_id(*keys).alias("__gid"), F.count(F.lit(1)).alias("n"),
                               F.avg(value).alias("mean_yield"))
    level = F.lit(0)
    for i in range(len(keys)):
        level = level + F.when(F.col("__gid").bitwiseAND(1 << i) != 0, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), *keys, "n", "mean_yield")


def pivot_means(df: DataFrame, key: str, level: str, value: str, levels: Sequence[int], prefix: str) -> DataFrame:
    """One row per key with the mean value at each listed level side by side.

    Conditional aggregates rather than ``pivot`` keep it one pass with a fixed
    output schema; a key whose rows all have other levels still gets its row.
    """
    return df.groupBy(key).agg(*[
        F.avg(F.when(F.col(level) == lv, F.col(value))).alias(f"{prefix}{lv}") for lv in levels
    ])


def uplift(df: DataFrame, key: str, level: str, value: str, low: int = 0, high: int = 2) -> DataFrame:
    """Per key, over rows with a value: counts and means at two levels and their difference."""
    kept = df.where(F.col(value).isNotNull())
    at_low = F.col(level) == low
    at_high = F.col(level) == high
    out = kept.groupBy(key).agg(
        F.count_if(at_low).alias("n0"), F.count_if(at_high).alias("n2"),
        F.avg(F.when(at_low, F.col(value))).alias("mean0"),
        F.avg(F.when(at_high, F.col(value))).alias("mean2"),
    )
    return out.withColumn("uplift", F.col("mean2") - F.col("mean0"))


def mean_by_label(df: DataFrame, label: str, value: str, vocabulary: Sequence[str]) -> DataFrame:
    """Per raw label value (NULL a value): n, mean of non-NULL values, in_vocabulary flag."""
    out = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_yield"))
    return out.withColumn("in_vocabulary", F.coalesce(F.col(label).isin(list(vocabulary)), F.lit(False)))


def approx_quantiles(df: DataFrame, key: str, value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per key: exact count and approximate quantiles of values other than NULL and NaN.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, with rank error about 1/accuracy of n; returned values are
    members of the data. Keys without such a value get n = 0 and NULLs.
    """
    v = F.when(~F.isnan(value), F.col(value))
    q = F.percentile_approx(v, list(probabilities), accuracy)
    out = df.groupBy(key).agg(F.count(v).alias("n"), q.alias("__q"))
    return out.select(key, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Per key: exact row count and a HyperLogLog++ estimate of distinct non-NULL values."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.approx_count_distinct(value, rsd).alias("n_fields"))
