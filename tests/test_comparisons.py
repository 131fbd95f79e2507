"""Farms beside other farms, and stations beside other stations, worked out by hand."""

import datetime as dt

import pytest

from harvestlake.operators.fields import farm_seasons
from harvestlake.operators.weather import station_bias


def test_farm_seasons(spark):
    day = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
    fields = spark.createDataFrame([(1, "A", "North"), (2, "A", "North"), (3, "B", "North"), (4, "C", None), (5, "D", "South")],
                                   "field_id long, farm_code string, region string")
    rows = [(1, "Wheat", 4.0, True, True), (2, " wheat", 6.0, True, False), (3, "WHEAT ", 8.0, None, True), (3, "Wheat", 2.0, False, False),
            (3, "  ", 9.0, None, None), (4, "Wheat", 1.0, True, True), (5, "Wheat", 3.0, True, True), (1, "Rice", 5.0, True, True),
            (None, "Wheat", 50.0, True, True), (99, "Wheat", 50.0, True, True), (1, "Wheat", float("nan"), True, True), (1, "Wheat", None, True, True)]
    obs = spark.createDataFrame([(*r, day) for r in rows] + [(1, "Wheat", 7.0, True, True, None)],
                                "field_id long, Crop string, Yield_tons_per_hectare double, Fertilizer_Used boolean, Irrigation_Used boolean, recorded_at timestamp")
    got = {r.farm_code: tuple(r)[1:] for r in farm_seasons(obs, fields).collect()}
    assert got == {
        # Farm B's wheat has a mean of 5, farm A's too; rice and the blank crop have no peers.
        "A": (2022, 2, 3, 5.0, 2, 0.0, pytest.approx(2 / 3)),
        "B": (2022, 1, 3, pytest.approx(19 / 3), 2, 0.0, 0.0),
        "C": (2022, 1, 1, 1.0, 0, None, 1.0),
        "D": (2022, 1, 1, 3.0, 0, None, 1.0)}


def test_station_bias_counts_each_station_once(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    rows = [("warm", "R", at(1, 0), 12.0), ("warm", "R", at(1, 9), 14.0), ("warm", "R", at(2, 0), 15.0), ("warm", "R", at(3, 0), 15.0),
            *[("busy", "R", at(1, h), 10.0) for h in range(20)], ("busy", "R", at(2, 0), 10.0), ("other", "R", at(1, 0), 11.0),
            ("lone", "S", at(1, 0), 40.0), ("other", None, at(2, 0), 99.0), ("other", "R", at(2, 0), float("nan")), ("other", "R", at(2, 1), None)]
    table = spark.createDataFrame(rows, "station_code string, region string, read_at timestamp, temperature_c double")
    got = {r.station_code: tuple(r)[1:] for r in station_bias(table).collect()}
    # Day 1: means 13, 10 and 11. Day 2: 15 and 10. On day 3 only one station reports.
    assert got == {"warm": ("R", 2, 3.75, pytest.approx(1.25)), "busy": ("R", 2, -3.5, pytest.approx(1.5)),
                   "other": ("R", 1, -0.5, None), "lone": ("S", 0, None, None)}
