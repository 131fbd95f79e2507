"""Nearest neighbours against all pairs, on made-up places."""

import math
import random

import pytest

from harvestlake.operators.neighbours import nearest_neighbours


def great_circle(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 12742 * math.asin(min(1.0, math.sqrt(half)))


def around(pick, latitude, longitude, spread, n):
    return [(round(latitude + pick.uniform(-spread, spread), 5), round(longitude + pick.uniform(-spread, spread), 5)) for _ in range(n)]


def cases():
    pick = random.Random(7)
    anywhere = [(math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for _ in range(60)]
    poles = [(s * 90.0, pick.uniform(-180, 180)) for s in (1, -1) for _ in range(4)] + [(89.99, float(x)) for x in range(-180, 180, 40)]
    meridian = [(pick.uniform(-1, 1), s * (180 - pick.uniform(0, 0.5))) for s in (1, -1) for _ in range(15)] + [(0.0, 180.0), (0.0, -180.0)]
    town_and_lone_farms = around(pick, 10, 20, 0.01, 150) + around(pick, 10, 20, 8, 12)
    return {"anywhere": anywhere, "poles": poles, "meridian": meridian, "one place": [(5.0, 5.0)] * 40 + [(5.0, 5.1)] * 3,
            "town and lone farms": town_and_lone_farms, "grid with ties": [(float(x), float(y)) for x in range(-3, 4) for y in range(6)],
            "few": [(1.0, 1.0), (-60.0, 170.0)], "one": [(1.0, 1.0)], "none": []}


@pytest.mark.parametrize("name", cases())
def test_neighbours_are_the_nearest_of_all(spark, name):
    places = cases()[name]
    ids = random.Random(1).sample(range(1000), len(places))
    points = spark.createDataFrame([(i, *p, float(i)) for i, p in zip(ids, places)], "id long, latitude double, longitude double, v double")
    got = {r.id: [(n.id, n.value) for n in r.neighbours] for r in nearest_neighbours(points, "id", "v", 5).collect()}
    wanted = {}
    for i, here in zip(ids, places):
        near = sorted((round(great_circle(here, there), 9), j) for j, there in zip(ids, places) if j != i)[:5]
        wanted[i] = [(j, float(j)) for _, j in near]
    assert got == wanted
