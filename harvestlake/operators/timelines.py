"""Matching moments with what came before them in the same group, without pairing rows.

Each group's time is cut into buckets of equal length. What earlier buckets leave behind is carried into each bucket
on a table with one row per bucket, so a group with a large share of all rows spreads over many tasks. That table
stays small if buckets are long enough to hold many rows of a usual group.

Both functions take two tables with the columns ``by``, where NULL equals NULL, and ``at`` in microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
YEAR_MICROS = 365 * DAY_MICROS


def _bucket(micros: int):
    return F.floor(F.col("at") / F.lit(micros)).cast("long")


def attach_latest(moments: DataFrame, entries: DataFrame, by: Sequence[str], micros: int = HOUR_MICROS) -> DataFrame:
    """Each moment with ``entry``, the group's latest at or before it (ties: smallest ``id``); NULL if there is none.

    ``entries`` has the further columns ``id`` and ``entry``.
    """
    found = F.struct("at", (-F.col("id")).alias("order"), "entry")
    entries = entries.select(*by, "at", _bucket(micros).alias("bucket"), found.alias("found"))
    moments = moments.withColumn("bucket", _bucket(micros))
    keys = [*by, "bucket"]
    buckets = (entries.groupBy(*keys).agg(F.max_by("found", F.struct("found.at", "found.order")).alias("found"))
               .unionByName(moments.select(*keys), allowMissingColumns=True)
               .groupBy(*keys).agg(F.first("found", ignorenulls=True).alias("found")))
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (buckets.withColumn("found", F.last("found", ignorenulls=True).over(earlier))
               .where("found IS NOT NULL").withColumn("at", F.col("found.at")))
    rows = (entries.unionByName(carried).withColumn("moment", F.lit(False))
            .unionByName(moments.withColumn("moment", F.lit(True)), allowMissingColumns=True))
    order = Window.partitionBy(*keys).orderBy("at", "moment", "found.order").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("entry", F.last("found", ignorenulls=True).over(order)["entry"]).where("moment")
            .drop("found", "bucket", "moment"))


def attach_totals(moments: DataFrame, changes: DataFrame, by: Sequence[str], values: Sequence[str],
                  micros: int = HOUR_MICROS) -> DataFrame:
    """Each moment with the sums of ``values`` over the group's changes at or before it; 0 if there are none."""
    zeros = {v: F.lit(0).cast(changes.schema[v].dataType) for v in values}
    rows = (changes.select(*by, "at", *values).withColumn("kind", F.lit(1))
            .unionByName(moments.withColumns(zeros).withColumn("kind", F.lit(2)), allowMissingColumns=True)
            .withColumn("bucket", _bucket(micros)))
    keys = [*by, "bucket"]
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values)).select(
        *keys, (F.col("bucket") * micros).alias("at"), F.lit(0).alias("kind"),
        *(F.coalesce(F.sum(v).over(earlier), zeros[v]).alias(v) for v in values))
    order = Window.partitionBy(*keys).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    sums = {v: F.sum(v).over(order) for v in values}
    return rows.unionByName(carried, allowMissingColumns=True).withColumns(sums).where("kind = 2").drop("kind", "bucket")
