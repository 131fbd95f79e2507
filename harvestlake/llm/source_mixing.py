"""Ordering documents so that every stretch holds the sources in their target proportions.

Each source is cut into blocks of equal size. By its target, a source would be
served continuously: with weight w, its j-th block (from 0) from time j / w to
(j + 1) / w, and sooner once other sources have run out and the rest share their
weight. A block is released at the whole number before its start and has to be
placed by the one after its end; the released block with the earliest deadline
goes next. At any time each source then has had its share of blocks to within
one block, however many blocks there are.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.llm.tables import row_key, saved

SLICE_ROWS = 5000  # rows of a source that are numbered together
ROUNDING = 1e-6  # times this close to a whole number are that number


def schedule(blocks: list[int], weights: list[float]) -> np.ndarray:
    """The slot of each block: of all blocks of the first source, then of the second, and so on.

    Sorting by deadline alone would not do: a large source would go first until the first deadline of the small ones.
    """
    sizes, weight = np.asarray(blocks, np.int64), np.asarray(weights, float)
    total = int(sizes.sum())
    source = np.repeat(np.arange(len(sizes)), sizes)
    turn = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Sources run out in order of size by weight; until then, time passes at the pace of the weights still served.
    order = np.argsort(sizes / weight, kind="stable")
    ends = np.concatenate([[0], (sizes / weight)[order]])
    times = np.concatenate([[0], np.cumsum(np.diff(ends) * np.cumsum(weight[order][::-1])[::-1])])
    release = np.floor(np.interp(turn / weight[source], ends, times) + ROUNDING)
    deadline = np.ceil(np.interp((turn + 1) / weight[source], ends, times) - ROUNDING)

    urgent = np.lexsort((source, -weight[source], deadline))
    rank = np.empty(total, np.int64)
    rank[urgent] = np.arange(total)
    waiting = np.argsort(release, kind="stable")
    released = np.searchsorted(release[waiting], np.arange(total), "right")
    waiting, ready, placed, start = rank[waiting], [], np.empty(total, np.int64), 0
    for now, stop in enumerate(released):
        for block in waiting[start:stop].tolist():
            heappush(ready, block)
        start = stop
        placed[now] = heappop(ready)
    slots = np.empty(total, np.int64)
    slots[urgent[placed]] = np.arange(total)
    return slots


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 100) -> DataFrame:
    """``docs`` in mixed order, with ``position`` (long), which gives that order.

    ``weights`` has the target weight of each source, over 0; sources that it lacks, and rows without one, are
    mixed as one more source whose weight is their share of all rows. Without ``weights``, every
    source weighs as the square root of its rows, so that large ones don't crowd out the others. Within a source the order is random but always the same. Every row is placed once.

    Blocks have ``block_rows`` rows; positions are unique and skip those that the last block of a source lacks.
    Needs ``doc_id``, ``text`` and ``source``; other columns are passed on, but a column ``position`` is replaced.
    Missing texts and ids are allowed and repeated rows stay repeated. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        named = sizes.where("source is not null").orderBy("source").collect()
        weights = {r["source"]: r["n"] ** 0.5 for r in named}
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be over 0")
    numbers = spark.createDataFrame([(s, i) for i, s in enumerate(weights)], "source string, number int")
    rest = len(weights)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "position")).alias("row"), "source", row_key().alias("key"))
    rows = (rows.join(F.broadcast(numbers), "source", "left").drop("source")
            .withColumn("number", F.coalesce("number", F.lit(rest))))

    # A source is cut into slices by its rows' keys, so that no task numbers all rows of a large one.
    counts = {r["number"]: r["n"] for r in sizes.join(F.broadcast(numbers), "source", "left")
              .groupBy(F.coalesce("number", F.lit(rest)).alias("number")).agg(F.sum("n").alias("n")).collect()}
    cuts = spark.createDataFrame([(i, ceil(n / SLICE_ROWS)) for i, n in counts.items()], "number int, slices long")
    rows = rows.join(F.broadcast(cuts), "number").withColumn("slice", F.floor(
        F.shiftrightunsigned("key.a", 33) * F.col("slices") / (1 << 31))).drop("slices")
    sliced = rows.groupBy("number", "slice").agg(F.count("*").alias("n")).orderBy("number", "slice").toArrow()
    number, n = sliced["number"].to_numpy(), sliced["n"].to_numpy()
    begin = np.cumsum(n) - n
    begin -= begin[np.searchsorted(number, number)]  # counted from the source's first row

    total = sum(counts.values())
    unnamed = counts.get(rest, 0) / max(total, 1)
    shares = [*(w / sum(weights.values()) * (1 - unnamed) for w in weights.values()), unnamed]
    blocks = [ceil(counts.get(i, 0) / block_rows) for i in range(rest + 1)]
    slots = schedule(blocks, [max(w, 1e-9) for w in shares])
    # Each slice gets the slots of its own blocks, the first and last of which it may share with its neighbours.
    offset = (np.cumsum(blocks) - blocks)[number]
    first, last = begin // block_rows, (begin + n - 1) // block_rows
    taken = last - first + 1
    listed = np.repeat(offset + first - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
    places = spark.createDataFrame(pa.table({
        "number": sliced["number"], "slice": sliced["slice"], "begin": begin,
        "slots": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(taken)]).astype(np.int32), slots[listed])}))

    inside = F.row_number().over(Window.partitionBy("number", "slice").orderBy("key"))
    rows = (rows.withColumn("inside", inside - 1).join(saved(places, "source-slices"), ["number", "slice"])
            .withColumn("ordinal", F.col("begin") + F.col("inside")))
    block = F.floor(F.col("ordinal") / block_rows) - F.floor(F.col("begin") / block_rows)
    position = F.get("slots", block.cast("int")) * block_rows + F.col("ordinal") % block_rows
    return rows.select("row.*", position.alias("position")).orderBy("position")
