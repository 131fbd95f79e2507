"""Yield models per year and per region, against fits of their own over the same rows; all values are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from harvestlake.operators import forecasts

SCHEMA = ("obs_id long, loaded_at timestamp, recorded_at timestamp, Region string, Crop string, Fertilizer_Used boolean, Irrigation_Used boolean, "
          "Rainfall_mm double, Temperature_Celsius double, Days_to_Harvest int, N int, P int, K int, Yield_tons_per_hectare double")
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def versions():
    """Observations of four years, some corrected or loaded much later, some twice, some with missing or extreme values."""
    pick, rows = random.Random(5), []
    for i in range(900):
        recorded = dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(hours=pick.randrange(4 * 8766))
        x = [pick.random() < 0.5, pick.random() < 0.5, pick.uniform(100, 900), pick.uniform(5, 35), pick.randrange(60, 150),
             pick.randrange(90), pick.randrange(90), pick.randrange(90)]
        if i % 150 == 0:
            x[5] = 2147483647
        crop = pick.choice(["Wheat", "Rice", "Maize"])
        y = 2 + x[0] + 0.5 * x[1] + x[2] / 300 + len(crop) + pick.gauss(0, 0.3)
        row = [i, recorded + dt.timedelta(days=pick.choice([1, 3, 300])), recorded, pick.choice(["North", "South", None]), crop, *x, y]
        if i % 40 == 0:
            row[pick.choice([4, 5, 7, 10, 13])] = None
        rows.append(tuple(row))
        if i % 7 == 0:
            rows.append(rows[-1])
        if i % 5 == 0:
            rows.append((i, row[1] + dt.timedelta(days=pick.choice([1, 200])), *row[2:13], None if i % 15 == 0 else y + 1))
    rows.append((5000, dt.datetime(2023, 1, 5, tzinfo=UTC), dt.datetime(2023, 1, 1, tzinfo=UTC), "Lone", "Oats", *rows[1][5:]))
    rows.append((5001, dt.datetime(2023, 1, 5, tzinfo=UTC), None, "Lone", "Oats", *rows[1][5:]))
    return rows


def usable(row):
    return row[4] is not None and all(x is not None and np.isfinite(x) for x in row[5:])


def newest(rows):
    return {r[0]: r for r in sorted(rows, key=lambda r: r[1])}.values()


def errors(train, test):
    """Of a least-squares fit with a constant per crop, or None if the rows don't determine it."""
    crops = sorted({r[4] for r in train})
    table = lambda rows: np.array([[*map(float, r[5:13]), *(r[4] == c for c in crops)] for r in rows])
    scale = np.abs(table(train)).max(0)
    scale[scale == 0] = 1
    found, _, rank, _ = np.linalg.lstsq(table(train) / scale, np.array([r[13] for r in train]), rcond=1e-13)
    return np.array([r[13] for r in test]) - table(test) / scale @ found if rank == len(found) else None


def rms(x):
    return float(np.sqrt(np.mean(np.square(x))))


def test_each_year_learns_only_from_what_was_known(spark, versions):
    got = {r.year: tuple(r)[1:] for r in forecasts.yearly_backtest(spark.createDataFrame(versions, SCHEMA)).collect()}
    wanted = {}
    for year in range(2020, 2025):
        begin = dt.datetime(year, 1, 1, tzinfo=UTC)
        train = [r for r in newest(r for r in versions if r[1] < begin) if r[2] and r[2] < begin and usable(r)]
        means = {c: np.mean([r[13] for r in train if r[4] == c]) for c in {r[4] for r in train}}
        test = [r for r in newest(versions) if r[2] and r[2].year == year and usable(r) and r[4] in means]
        if test:
            wanted[year] = (len(train), len(test), rms(errors(train, test)), rms([r[13] - means[r[4]] for r in test]))
    assert got.keys() == wanted.keys() == {2021, 2022, 2023}
    for year in wanted:
        assert got[year] == pytest.approx(wanted[year], rel=1e-6)
    assert forecasts.yearly_backtest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_models_by_region(spark, versions):
    rows = list(newest(versions))
    got = {r.Region: tuple(r)[1:] for r in forecasts.models_by_region(spark.createDataFrame(rows, SCHEMA)).collect()}
    rows = [r for r in rows if usable(r)]
    everywhere = [r for r in rows if r[0] % 5]
    assert got.keys() == {r[3] for r in rows}
    for region, found in got.items():
        train = [r for r in everywhere if r[3] == region]
        test = [r for r in rows if r[3] == region and r[0] % 5 == 0 and r[4] in {t[4] for t in train}]
        assert found[:2] == (len(train), len(test))
        if test and (own := errors(train, test)) is not None:
            yields = [r[13] for r in test]
            assert found[2:] == pytest.approx((rms(own), 1 - np.mean(own**2) / np.var(yields), rms(errors(everywhere, test))), rel=1e-6)
        else:
            assert found[2:4] == (None, None)
