"""Least squares from sums that add up: any number of models from one pass over the rows.

Products of the variables are summed by group around fixed centres. Groups that
belong to one model are added, and each model's small system is solved where its
row lies. A model has one constant for each category, so only products within
categories count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.features import attach_group_values


def medians(rows: DataFrame, variables: Sequence[str]) -> list[float]:
    """Centres for ``product_sums``: typical values, which a few extreme ones don't move."""
    found = rows.agg(*(F.percentile_approx(v, 0.5, 1000) for v in variables)).first()
    return [float(x or 0) for x in found]


def product_sums(rows: DataFrame, by: Sequence[str], variables: Sequence[str], centres: Sequence[float]) -> DataFrame:
    """Per group: ``n_rows``, the ``sums`` of the variables and of their ``products``, all less the centres."""
    x = [F.col(v) - F.lit(c) for v, c in zip(variables, centres)]
    return rows.groupBy(*by).agg(F.count("*").alias("n_rows"), F.array(*map(F.sum, x)).alias("sums"),
                                 F.array(*(F.sum(a * b) for i, a in enumerate(x) for b in x[i:])).alias("products"))


def added(groups: DataFrame, by: Sequence[str], columns: dict[str, int]) -> DataFrame:
    """Array columns, of the given lengths, and ``n_rows`` added up by coarser groups."""
    return groups.groupBy(*by).agg(F.sum("n_rows").alias("n_rows"), *(
        F.array(*(F.sum(F.col(c)[i]) for i in range(size))).alias(c) for c, size in columns.items()))


def within(n_variables: int) -> Column:
    """The products of deviations from the group's own means; 0 where only rounding is left."""
    pairs = [(i, j) for i in range(n_variables) for j in range(i, n_variables)]
    entries = []
    for at, (i, j) in enumerate(pairs):
        raw = F.col("products")[at]
        rest = raw - F.col("sums")[i] * F.col("sums")[j] / F.col("n_rows")
        entries.append(F.when(rest > 1e-13 * raw, rest).otherwise(0.0) if i == j else rest)
    return F.array(*entries)


def solve(products: np.ndarray, only_unique: bool) -> list[float] | None:
    """Slopes of the last variable on the others; the shortest of many solutions, or None if ``only_unique``."""
    size = int((np.sqrt(8 * len(products) + 1) - 1) / 2)
    table = np.zeros((size, size))
    table[np.triu_indices(size)] = products
    table = np.triu(table) + np.triu(table, 1).T
    spread = np.sqrt(np.diag(table)[:-1])
    scale = np.where(spread > 0, spread, 1)
    system, wanted = table[:-1, :-1] / np.outer(scale, scale), table[:-1, -1] / scale
    slopes, _, rank, _ = np.linalg.lstsq(system, wanted, rcond=1e-12)
    return None if only_unique and rank < size - 1 else (slopes / scale).tolist()


def slopes(products: str, only_unique: bool = False) -> Column:
    """The slopes for a column of summed products within categories."""
    @F.pandas_udf("array<double>")
    def solved(systems: pd.Series) -> pd.Series:
        return systems.map(lambda s: solve(np.asarray(s, float), only_unique))

    return solved(products)


def fit(groups: DataFrame, model: str, category: str, variables: Sequence[str], centres: Sequence[float],
        only_unique: bool = False) -> DataFrame:
    """Per model and category: ``n_rows`` rows, ``mean`` of the last variable, ``slopes`` on the others and the ``constant``.

    ``groups`` are ``product_sums`` by ``model``, ``category`` and anything else. With ``only_unique``, slopes that the
    rows don't determine are NULL, and the constant too.
    """
    size = len(variables)
    pairs = size * (size + 1) // 2
    categories = added(groups, [model, category], {"sums": size, "products": pairs})
    categories = categories.select(model, category, "n_rows", "sums", within(size).alias("products"))
    systems = added(categories, [model], {"products": pairs})
    joined = attach_group_values(categories, systems.select(model, slopes("products", only_unique).alias("slopes")), [model])
    means = [F.col("sums")[i] / F.col("n_rows") + F.lit(c) for i, c in enumerate(centres)]
    constant = means[-1]
    for i, mean in enumerate(means[:-1]):
        constant = constant - F.col("slopes")[i] * mean
    return joined.select(model, category, "n_rows", means[-1].alias("mean"), "slopes", constant.alias("constant"))


def predicted(variables: Sequence[str]) -> Column:
    """The value that ``constant`` and ``slopes`` give for a row."""
    total = F.col("constant")
    for i, name in enumerate(variables):
        total = total + F.col("slopes")[i] * F.col(name)
    return total
