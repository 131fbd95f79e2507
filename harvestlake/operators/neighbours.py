"""Nearest neighbours on a sphere, found in grid cells of growing size.

Locations are points on the unit sphere inside a cube that is halved again and
again, so neither the poles nor the 180th meridian need special care. Each
location starts with the smallest cell that holds a few locations and looks into
the cells around it. All locations within a cell's side are there; a location that
finds too few of them goes on with cells twice as large. Sparse locations thus meet
few others, and dense ones never look far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
SMALLEST_LEVEL = 22  # cells of about three metres
CELL = ["level", "cx", "cy", "cz"]
PLACE = ["latitude", "longitude"]


def cells_of(level: Column) -> list[Column]:
    """The cell of a location at ``level``: the cube from -1 to 1 is cut into 2^level parts along each axis."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor((x + 1) * F.pow(F.lit(2.0), level - 1)).cast("int").alias(name) for x, name in zip(axes, CELL[1:])]


def half_chord_squared() -> Column:
    """Of the straight line between the places of a query and a found location, from the haversine formula."""
    north, east = (F.radians(F.col(f"to_{c}") - F.col(c)) / 2 for c in PLACE)
    return (F.pow(F.sin(north), 2) + F.cos(F.radians("latitude")) * F.cos(F.radians("to_latitude")) * F.pow(F.sin(east), 2))


def first_levels(places: DataFrame) -> DataFrame:
    """Each place with the ``level`` of cells twice as large as the smallest that holds at least three places, or 0.

    Most places find ten others within the side of such a cell. Only cells with fewer places are looked at: their smallest and largest number name all of them.
    """
    number = F.xxhash64(*PLACE)
    cells = places.select(number.alias("number"), *PLACE, F.explode(F.sequence(F.lit(1), F.lit(SMALLEST_LEVEL))).alias("level"))
    sparse = (cells.select("number", "level", *cells_of(F.col("level"))).groupBy(*CELL)
              .agg(F.count("*").alias("n"), F.min("number").alias("low"), F.max("number").alias("high")).where("n < 3"))
    first = (sparse.select("level", F.explode(F.array("low", "high")).alias("number"))
             .groupBy("number").agg(F.greatest(F.min("level") - 2, F.lit(0)).alias("level")))
    return (places.select(*PLACE, number.alias("number")).join(first, "number", "left")
            .select(*PLACE, F.coalesce("level", F.lit(SMALLEST_LEVEL)).alias("level")))


def nearest_neighbours(points: DataFrame, key: str, value: str, most: int = 10) -> DataFrame:
    """``points`` with ``neighbours``: an array of the ``most`` other points nearest to each, nearest first.

    Each neighbour has ``distance_km`` (great-circle, on a sphere of the Earth's size), ``id`` (its ``key``) and
    ``value``. Ties go to the smaller key; distances that agree to a micrometre tie. ``points`` has a unique ``key``
    and finite ``latitude`` and ``longitude`` in degrees. The array is shorter if there are fewer points.

    Points at one place search once. Only the ``most`` + 1 smallest keys of a place can be anybody's neighbours, so
    however many points share it, no more of them are compared.
    """
    checkpoint_dir(points.sparkSession)
    rank = Window.partitionBy(*PLACE).orderBy(key)
    places = (points.select(*PLACE, key, value).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most + 1)
              .groupBy(*PLACE).agg(F.collect_list(F.struct(F.col(key).alias("id"), F.col(value).alias("value"))).alias("members"))
              .checkpoint(eager=True))
    waiting, found = first_levels(places).checkpoint(eager=True), None
    around = F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip(step, ("dx", "dy", "dz"))))
                       for step in ((x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1))))
    distance = F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt("half"), F.lit(1.0))), 9)
    while levels := [row.level for row in waiting.select("level").distinct().collect()]:
        homes = (places.select(*(F.col(c).alias(f"to_{c}") for c in PLACE), "members", *PLACE,
                               F.explode(F.array(*map(F.lit, levels))).alias("level"))
                 .select("to_latitude", "to_longitude", "members", "level", *cells_of(F.col("level"))))
        looked = (waiting.select(*PLACE, "level", *cells_of(F.col("level")), F.inline(around))
                  .select(*PLACE, "level", *((F.col(c) + F.col(d)).alias(c) for c, d in zip(CELL[1:], ("dx", "dy", "dz")))))
        best = Window.partitionBy(*PLACE, "level").orderBy("distance_km", "id")
        near = (looked.join(homes, CELL).select(*PLACE, "level", half_chord_squared().alias("half"), F.inline("members"))
                .select(*PLACE, "level", "half", distance.alias("distance_km"), "id", "value")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most + 1)
                .groupBy(*PLACE, "level").agg(F.count("*").alias("n"), F.max("half").alias("half"),
                                              F.sort_array(F.collect_list(F.struct("distance_km", "id", "value"))).alias("near")))
        # The side of a cell is 2 / 2^level. What lies just at its end is looked for again.
        complete = (F.col("level") == 0) | ((F.col("n") > most) & (F.col("half") < 0.999999 * F.pow(F.lit(4.0), -F.col("level"))))
        near = near.withColumn("complete", complete).checkpoint(eager=True)
        done = near.where("complete").select(*PLACE, "near")
        found = done if found is None else found.union(done)
        waiting = near.where("NOT complete").select(*PLACE, (F.col("level") - 1).alias("level"))
    if found is None:
        found = places.select(*PLACE, F.array().cast("array<struct<distance_km:double,id:bigint,value:double>>").alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col(key)), 1, most)
    return points.join(found, PLACE).withColumn("neighbours", others).drop("near")
