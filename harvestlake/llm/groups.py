"""Connected groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.llm.tables import saved


def connected_groups(links: DataFrame) -> DataFrame:
    """For links between items ``a`` and ``b`` (longs): each item's smallest linked item, directly or not, as ``root``.

    Items that are a root themselves, or have no link, have no row. Every round ties each item's larger
    neighbours, then its smaller ones, to the smallest of them, which shrinks long chains as well as large
    groups within a few rounds. The smallest neighbour is found where an item's links are sorted together, without
    joins, and a round never has more links than the one before.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    before, neighbours = None, Window.partitionBy("a")
    while (now := state(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a")).withColumn("low", F.least("a", F.min("b").over(neighbours)))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = larger.withColumn("low", F.min("b").over(neighbours))
        stars = saved(tied.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
                      .distinct(), "links")
    return stars.select(F.col("a").alias("item"), F.col("b").alias("root"))


def state(links: DataFrame) -> tuple:
    """Two sets of links with equal state are the same."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
