"""Revisions, rotations, field histories, dry spells and label spellings on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from harvestlake.operators import cleaning, histories, timelines

OBSERVATIONS = ("obs_id long, field_id long, Crop string, Yield_tons_per_hectare double, recorded string, loaded string, "
                "Days_to_Harvest int, Region string, Irrigation_Used boolean")


def observations(spark, rows):
    rows = [(*row, *(10, "North", True)[len(row) - 6:]) for row in rows]
    return spark.createDataFrame(rows, OBSERVATIONS).selectExpr(
        "*", "timestamp(recorded || 'Z') recorded_at", "timestamp(loaded || 'Z') loaded_at").drop("recorded", "loaded")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revised_yields_move_and_disappear(spark):
    obs = observations(spark, [
        (1, 1, "Rice", 4.0, "2020-01-05 00:00:00", "2020-01-31 23:59:59"),
        (1, 1, "Rice", 6.0, "2020-01-05 00:00:00", "2020-04-01 00:00:00"),   # known from May on, not on 1 April
        (2, 1, "Rice", 2.0, "2020-01-05 00:00:00", "2020-02-10 00:00:00"),
        (2, 1, "Maize", 2.0, "2020-01-05 00:00:00", "2020-02-11 00:00:00"),  # corrected within the month
        (2, 1, "Maize", None, "2020-01-05 00:00:00", "2020-03-11 00:00:00"),
    ])
    day = lambda month: dt.date(2020, month, 1)
    assert rows(histories.yield_revisions(obs)) == rows(spark.createDataFrame(
        [(day(m), 2020, "Rice", 1, 4.0, 6.0) for m in (2, 3, 4)] + [(day(5), 2020, "Rice", 1, 6.0, 6.0),
        (day(3), 2020, "Maize", 1, 2.0, None)], "a date, b int, c string, d long, e double, f double"))


def test_previous_crop_is_the_last_recorded_before_sowing(spark):
    obs = observations(spark, [
        (1, 7, "Rice", None, "2020-01-01 00:00:00", "2020-02-01 00:00:00"),
        (2, 7, " Maize", 3.0, "2020-01-11 00:00:00", "2020-02-01 00:00:00"),   # sown when 1 was recorded
        (3, 7, "wheat", 3.0, "2020-01-11 00:00:00", "2020-02-01 00:00:00"),
        (4, 7, "Wheat", 5.0, "2020-03-01 00:00:00", "2020-04-01 00:00:00"),    # 2 and 3 tie: the smaller id counts
        (5, 8, "Wheat", 1.0, "2020-03-01 00:00:00", "2020-04-01 00:00:00"),
        (6, None, "Wheat", 1.0, "2020-03-01 00:00:00", "2020-04-01 00:00:00"), (7, 8, " ", 1.0, "2020-03-01 00:00:00", "2020-04-01 00:00:00"),
    ])
    assert rows(histories.crop_rotations(obs)) == [
        ("maize", "rice", 1, 1, 3.0), ("wheat", "maize", 1, 1, 5.0), ("wheat", "rice", 1, 1, 3.0), ("wheat", None, 1, 1, 1.0)]


def test_history_knows_nothing_of_the_future_or_itself(spark):
    past = [
        (1, 7, "Rice", 4.0, "2020-01-01 00:00:00", "2020-01-02 00:00:00"),
        (2, 7, "Maize", 2.0, "2020-01-01 00:00:00", "2020-01-03 00:00:00"),
        (3, 7, "Rice", 9.0, "2020-02-01 00:00:00", "2020-01-05 00:00:00"),   # loaded before it was recorded
        (3, 7, "Rice", 8.0, "2020-02-01 00:00:00", "2020-02-02 00:00:00"),
    ]
    later = [(1, 8, "Rice", 99.0, "2020-01-01 00:00:00", "2020-02-01 00:00:01"), (4, 7, "Rice", 99.0, "2020-01-01 00:00:00", "2020-03-01 00:00:00")]
    for more in ([], later):
        found = {r.obs_id: tuple(r)[4:] for r in histories.field_histories(observations(spark, past + more + past)).collect()}
        assert found[3] == (2, 3.0, 1, 4.0)
        assert found[2] == (0, None, 0, None)


def test_dry_spells_stop_at_rain_gaps_and_the_season(spark):
    # Dates 1 to 12 of May: no readings on the 5th, rain on the 9th.
    readings = spark.createDataFrame([("North", "A", f"2020-05-{d:02d} 12:00:00", 5.0 if d == 9 else 0.0) for d in range(1, 13) if d != 5],
                                     "region string, station_code string, t string, rainfall_mm double")
    readings = readings.selectExpr("*", "timestamp(t || 'Z') read_at")
    harvest = [(12, 10, 3), (12, 12, 4), (8, 4, 3), (9, 1, 0), (12, 13, None), (13, 2, None)]
    for last, days, want in harvest:
        obs = observations(spark, [(1, 1, "Rice", 4.0, f"2020-05-{last} 05:00:00".replace("-8 ", "-08 ").replace("-9 ", "-09 "),
                                    "2020-06-01 00:00:00", days, "North", False)])
        assert rows(histories.dry_spells(obs, readings)) == ([] if want is None else [("Rice", False, want, 1, 4.0)])


def test_usual_spelling_wins(spark):
    labels = [" wheat", "Wheat", "Wheat ", "WHEAT", "rice", "Rice", "", "  ", None, "Maïs", "Mais"]
    df = spark.createDataFrame([(i, label, "x") for i, label in enumerate(labels)], "id int, Crop string, Region string")
    once = cleaning.standardise_labels(df, ["Region", "Crop"])
    assert once.columns == df.columns
    want = ["Wheat"] * 4 + ["Rice"] * 2 + [None] * 3 + ["Maïs", "Mais"]
    assert [r.Crop for r in once.orderBy("id").collect()] == want
    assert rows(cleaning.standardise_labels(once, ["Region", "Crop"])) == rows(once)


@pytest.mark.parametrize("micros", [1, 7, 1000])
def test_timelines_do_not_depend_on_the_bucket(spark, micros):
    entries = spark.createDataFrame([("a", t, t % 5, t) for t in (3, 3, 9, 20, 21)] + [("b", 4, 2, 44), ("b", 4, 1, 41)],
                                    "g string, at long, id long, entry long")
    moments = spark.createDataFrame([(g, t) for g in "abc" for t in (2, 3, 8, 20, 90)], "g string, at long")
    latest = {tuple(r)[:2]: r.entry for r in timelines.attach_latest(moments, entries, ["g"], micros).collect()}
    totals = {tuple(r)[:2]: r.entry for r in timelines.attach_totals(moments, entries, ["g"], ["entry"], micros).collect()}
    assert latest == dict(zip([(g, t) for g in "abc" for t in (2, 3, 8, 20, 90)], [None, 3, 3, 20, 21, None, None, 41, 41, 41] + [None] * 5))
    assert totals == dict(zip([(g, t) for g in "abc" for t in (2, 3, 8, 20, 90)], [0, 6, 6, 35, 56, 0, 0, 85, 85, 85] + [0] * 5))


def test_field_histories_bring_versions_together_once(spark):
    obs = observations(spark, [(i, i % 3, "Rice", 2.0 + i, f"2020-01-1{i} 00:00:00", f"2020-0{month}-20 00:00:00")
                               for i in range(9) for month in (1, 2)])
    found = histories.field_histories(obs)
    assert len(found.collect()) == 9
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    moved = [line for line in plan if "Exchange hashpartitioning(obs_id" in line and "ReusedExchange" not in line]
    assert len(moved) == 1
