"""Streaming jobs: split the input into arrival-ordered files, stop, restart and replay.

The final tables must equal the reference SQL over the whole input, however
the input was split into micro-batches, after a restart and after a batch
is replayed.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from harvestlake.plans import layer_jobs
from harvestlake.streaming import jobs, landing, observations, weather
from harvestlake.streaming.sources import stream_files

from compare import assert_matches_sql, duck
from data_folders import scale_dir


def split_table(src: str, dest: str, order_by: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in ``order_by`` order, with increasing modification times."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
        paths.append(path)
    return paths


def split_landing(src: str, dest: str, parts: int) -> list[str]:
    """Write landing lines as ``parts`` files, each holding whole landing files."""
    table = pq.read_table(src)
    names = sorted(set(table.column("file_name").to_pylist()))
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        chosen = names[i::parts]
        mask = pc.is_in(table.column("file_name"), value_set=__import__("pyarrow").array(chosen))
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
        paths.append(path)
    return paths


def replay_last_batch(checkpoint: str) -> None:
    """Forget the last committed batch, as after a stop between the sink write and the commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_in_two_stops(spark, scratch, src_table, order_by, run, check, parts=4, landing_split=False):
    """Run on the first half of the files, restart on all, replay the last batch; check after each finish."""
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    paths = split_landing(src_table, staged, parts) if landing_split else split_table(src_table, staged, order_by, parts)
    schema = spark.read.parquet(src_table).schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def start():
        return run(spark, stream_files(spark, source, "*.parquet", schema), out, ckpt)

    for p in paths[: parts // 2]:
        shutil.copy2(p, source)
    start()
    for p in paths[parts // 2:]:
        shutil.copy2(p, source)
    check(start(), "after restart")
    replay_last_batch(ckpt)
    check(start(), "after replay")


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.01")


def checker(folder, sql, name):
    con = duck(folder)

    def check(df, when):
        assert_matches_sql(df, con, sql, f"{name} {when}")

    return check


def test_weather_dedup_survives_restart_and_replay(spark, scratch, folder):
    run_in_two_stops(spark, scratch, os.path.join(folder, "weather_feed.parquet"), "arrived_at",
                     weather.dedup_stream, checker(folder, jobs.WEATHER_STREAM_DEDUP_SQL, "dedup"))


def test_weather_hourly_survives_restart_and_replay(spark, scratch, folder):
    run_in_two_stops(spark, scratch, os.path.join(folder, "weather_feed.parquet"), "arrived_at",
                     weather.hourly_windows_stream, checker(folder, jobs.WEATHER_HOURLY_STREAM_SQL, "hourly"))


def test_row_features_survive_restart_and_replay(spark, scratch, folder):
    run_in_two_stops(spark, scratch, os.path.join(folder, "field_observations.parquet"), "loaded_at",
                     observations.row_features_stream,
                     checker(folder, jobs.STREAMING_ROW_FEATURES_SQL, "row features"))


def test_regional_rainfall_survives_restart_and_replay(spark, scratch, folder):
    run_in_two_stops(spark, scratch, os.path.join(folder, "field_observations.parquet"), "loaded_at",
                     observations.regional_rainfall_stream,
                     checker(folder, jobs.REGIONAL_RAINFALL_STREAM_SQL, "regional rainfall"))


def test_bronze_stream_survives_restart_and_replay(spark, scratch, folder):
    def run(spark, stream, out, ckpt):
        return landing.bronze_stream(spark, stream, out + "/bronze", out + "/rejected", ckpt)

    run_in_two_stops(spark, scratch, os.path.join(folder, "csv_drops.parquet"), None, run,
                     checker(folder, jobs.BRONZE_STREAM_INGEST_SQL, "bronze stream"), parts=4, landing_split=True)


def test_bronze_stream_names_rejected_files(spark, scratch, folder):
    src = os.path.join(folder, "csv_drops.parquet")
    source = os.path.join(scratch, "source")
    split_landing(src, source, 3)
    schema = spark.read.parquet(src).schema
    out = os.path.join(scratch, "out")
    landing.bronze_stream(spark, stream_files(spark, source, "*.parquet", schema), out + "/bronze",
                          out + "/rejected", os.path.join(scratch, "checkpoint"))
    got = sorted(r.file_name for r in landing.rejected_stream_files(spark, out + "/rejected").collect())
    want = sorted(r[0] for r in duck(folder).execute(
        "SELECT file_name FROM (" + layer_jobs.CSV_HEADER_DRIFT_SQL + ") WHERE rejected").fetchall())
    assert got == want and len(got) > 0


@pytest.mark.parametrize("parts", [False, True])
def test_replaced_files_start_afresh_and_added_ones_resume(spark, scratch, parts):
    def put(name, regions):
        rows = spark.createDataFrame([(r, 10.0) for r in regions], "Region string, Rainfall_mm double").toPandas()
        rows.to_parquet(os.path.join(table, name) if parts else table)

    def counts():
        return {r.Region: r.n for r in jobs.regional_rainfall_stream(spark, scratch).collect()}

    table = os.path.join(scratch, "field_observations.parquet")
    if parts:
        os.mkdir(table)
    put("a.parquet", ["North", "North"])
    assert counts() == counts() == {"North": 2}
    if parts:
        put("b.parquet", ["South"])
        assert counts() == {"North": 2, "South": 1}
    put("a.parquet", ["East", "East", "East"])
    assert counts() == {"East": 3} | ({"South": 1} if parts else {})


def test_rain_events_survive_restart_and_replay(spark, scratch, folder):
    run_in_two_stops(spark, scratch, os.path.join(folder, "weather_feed.parquet"), "arrived_at",
                     weather.rain_events_stream, checker(folder, jobs.RAIN_EVENT_STREAM_SQL, "rain events"))


@pytest.mark.parametrize("run", [weather.hourly_windows_stream, weather.rain_events_stream])
def test_closed_results_are_logged_once_and_stay(spark, scratch, folder, run):
    src = os.path.join(folder, "weather_feed.parquet")
    source = os.path.join(scratch, "source")
    split_table(src, source, "arrived_at", 5)
    feed = stream_files(spark, source, "*.parquet", spark.read.parquet(src).schema)
    out = os.path.join(scratch, "out")
    result = {tuple(r)[:3] for r in run(spark, feed, out, os.path.join(scratch, "checkpoint")).collect()}
    closed = spark.read.parquet(f"{out}/closed")
    rows = [tuple(r)[:3] for r in closed.drop("batch_id").collect()]
    assert closed.select("batch_id").distinct().count() == 5
    assert len(rows) == len(set(rows)) and 0 < len(result - set(rows)) < len(rows) / 10 and set(rows) <= result


def test_a_batch_leaves_other_months_unread(spark, scratch):
    # Made-up readings: the second batch holds a re-sent one, and none of April.
    batches = [[(1, "2024-04-30 01:00:00"), (2, "2024-05-04 01:00:00")], [(2, "2024-05-04 01:00:00"), (3, "2024-05-05 09:00:00")]]
    seen = os.path.join(scratch, "seen")
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, "reading_id long, t string").selectExpr(
            "reading_id", "timestamp(t || 'Z') read_at", f"timestamp('2024-05-1{number}') arrived_at")
        with weather.new_readings(spark, frame, number, seen) as fresh:
            assert {r.reading_id for r in fresh.collect()} == [{1, 2}, {3}][number]
        with open(os.path.join(seen, "month=2024-04", "batch_id=0", "part-x.parquet"), "w") as file:
            file.write("deliberately damaged for this test")
