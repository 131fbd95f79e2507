"""Layer sinks and scans: file counts, headers, overwrite, partition folders and pruning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from harvestlake.plans import layers
from harvestlake.schema import PARTITION_COLUMNS, partitioned_schema
from harvestlake.sources import storage

from data_folders import scale_dir


@pytest.fixture(scope="module")
def obs(spark):
    return spark.read.parquet(os.path.join(scale_dir("sf0.001"), "field_observations.parquet"))


def data_files(folder, suffix):
    return [f for f in os.listdir(folder) if f.endswith(suffix) and not f.startswith(("_", "."))]


def test_compact_parquet_is_one_file_and_overwrites(spark, obs, scratch):
    path = os.path.join(scratch, "layer")
    for _ in range(2):
        storage.write_layer(obs, path, files=1)
    assert len(data_files(path, ".parquet")) == 1
    assert storage.read_layer(spark, path).count() == obs.count()


def test_compact_csv_has_one_file_with_header(spark, obs, scratch):
    path = os.path.join(scratch, "csv")
    storage.write_layer(obs, path, "csv", files=1)
    storage.write_layer(obs, path, "csv", files=1)
    files = data_files(path, ".csv")
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.readline().rstrip("\n") == ",".join(obs.columns)
    assert storage.read_layer(spark, path, obs.schema, "csv").count() == obs.count()


def test_parallel_csv_files_each_have_header(spark, obs, scratch):
    path = os.path.join(scratch, "csv")
    storage.write_layer(obs.repartition(4), path, "csv")
    files = data_files(path, ".csv")
    assert len(files) >= 2
    for name in files:
        with open(os.path.join(path, name), encoding="utf-8") as f:
            assert f.readline().rstrip("\n") == ",".join(obs.columns)


def test_csv_round_trip_keeps_values(spark, obs, scratch):
    path = os.path.join(scratch, "csv")
    storage.write_layer(obs, path, "csv")
    back = storage.read_layer(spark, path, obs.schema, "csv")
    strings = [c for c, t in obs.dtypes if t == "string"]
    norm = obs.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings else F.col(c) for c in obs.columns])
    assert back.exceptAll(norm).count() == 0 and norm.exceptAll(back).count() == 0


def test_folder_without_csv_is_file_not_found(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    with open(os.path.join(scratch, "empty", "notes.txt"), "w") as f:
        f.write("not a csv\n")
    with pytest.raises(FileNotFoundError):
        storage.read_layer(spark, os.path.join(scratch, "empty"), fmt="csv")


def test_partitioned_layer_labels_and_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, "Wheat", "01"), (2, "Wheat", ""), (3, "Maize", None), (4, "", "North")],
                               "obs_id long, Crop string, Region string")
    path = os.path.join(scratch, "silver")
    storage.write_layer(df, path, partition_by=PARTITION_COLUMNS)
    assert sorted(d for d in os.listdir(path) if d.startswith("Crop=")) == [
        "Crop=Maize", "Crop=Wheat", "Crop=__HIVE_DEFAULT_PARTITION__"]
    back = storage.read_layer(spark, path, partitioned_schema(df.schema))
    assert back.columns == ["obs_id", "Crop", "Region"]
    assert sorted(back.collect(), key=lambda r: r.obs_id) == [
        (1, "Wheat", "01"), (2, "Wheat", None), (3, "Maize", None), (4, None, "North")]
    storage.write_layer(df.where("Crop <> 'Maize'"), path, partition_by=PARTITION_COLUMNS)
    assert "Crop=Maize" not in os.listdir(path)


def test_empty_input_writes_empty_layer_with_schema(spark, scratch):
    df = spark.createDataFrame([], "obs_id long, Crop string, Region string, v double")
    path = os.path.join(scratch, "empty")
    storage.write_layer(df, path, partition_by=PARTITION_COLUMNS)
    back = storage.read_layer(spark, path, partitioned_schema(df.schema))
    assert back.count() == 0 and back.columns == ["obs_id", "v", "Crop", "Region"]


def test_crop_filter_prunes_partitions(spark, obs, scratch):
    path = os.path.join(scratch, "silver")
    storage.write_layer(obs, path, partition_by=PARTITION_COLUMNS)
    back = storage.read_layer(spark, path, partitioned_schema(obs.schema)).where(F.col("Crop") == "Maize")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Maize" in plan
    assert back.count() == obs.where(F.col("Crop") == "Maize").count()


def test_rewrite_touches_only_one_crop(spark, obs, scratch):
    path = os.path.join(scratch, "silver")
    storage.write_layer(obs, path, partition_by=PARTITION_COLUMNS)
    before = {}
    for crop in os.listdir(path):
        if crop.startswith("Crop=") and crop != "Crop=Maize":
            for root, _, files in os.walk(os.path.join(path, crop)):
                for f in files:
                    p = os.path.join(root, f)
                    before[p] = os.stat(p).st_mtime_ns
    layers.rewrite_partitions(obs, path, "Crop", "Maize")
    after = {p: os.stat(p).st_mtime_ns for p in before if os.path.exists(p)}
    assert after == before
    back = storage.read_layer(spark, path, partitioned_schema(obs.schema))
    maize = obs.where(F.col("Crop") == "Maize")
    assert back.where(F.col("Crop") == "Maize").count() == maize.distinct().count()
    assert back.where(F.col("Crop") != "Maize").count() == obs.where(F.col("Crop") != "Maize").count()


def test_rewrite_leaves_no_older_folder_inside(spark, obs, scratch):
    path = os.path.join(scratch, "silver")
    storage.write_layer(obs, path, partition_by=PARTITION_COLUMNS)
    region = obs.where("Crop = 'Maize' AND Region IS NOT NULL").first().Region
    layers.rewrite_partitions(obs.where(F.col("Region") == region), path, "Crop", "Maize")
    back = storage.read_layer(spark, path, partitioned_schema(obs.schema)).where("Crop = 'Maize'")
    assert [r.Region for r in back.select("Region").distinct().collect()] == [region]


def test_changed_input_starts_a_new_run(spark, scratch):
    lines = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "csv_drops.parquet"))
    copied = os.path.join(scratch, "drops")
    lines.write.parquet(copied)
    old = storage.input_version(spark.read.parquet(copied))
    assert old == storage.input_version(spark.read.parquet(copied))
    root, stopped = os.path.join(scratch, "lake"), "0-stopped"
    storage.create_text_file(spark, os.path.join(root, "_started", stopped), old)
    bronze = layers.build_bronze(spark, lines, os.path.join(root, "runs", stopped)).count()
    storage.create_text_file(spark, os.path.join(root, "runs", stopped, "bronze", "_DONE"), '{"rows": %d}' % bronze)
    lines.unionAll(lines).write.mode("overwrite").parquet(copied)
    changed = spark.read.parquet(copied)
    assert storage.input_version(changed) != old
    gold, counts = layers.medallion_refresh(spark, changed, root)
    assert gold.count() == counts["bronze"] == 2 * bronze and layers.published_run(spark, root) != stopped


def test_version_of_rows_that_come_from_no_file(spark):
    table = lambda *rows: spark.createDataFrame([(r,) for r in rows], "line string")
    assert storage.input_version(table("a", "b")) == storage.input_version(table("b", "a"))
    assert len({storage.input_version(table(*rows)) for rows in (["a"], ["b"], ["a", "a"], [])}) == 4


def test_medallion_refresh_resumes_unfinished_layers(spark, scratch):
    lines = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "csv_drops.parquet"))
    root = os.path.join(scratch, "lake")
    gold, counts = layers.medallion_refresh(spark, lines, root)
    assert len(set(counts.values())) == 1 and gold.count() == counts["gold"]
    first_run = layers.published_run(spark, root)
    # A stop after bronze: a newer run was started and only its bronze finished.
    resumed = "99999999999999999999-resumed"
    storage.create_text_file(spark, os.path.join(root, "_started", resumed), storage.input_version(lines))
    run_dir = os.path.join(root, "runs", resumed)
    layers.build_bronze(spark, lines, run_dir)
    storage.create_text_file(spark, os.path.join(run_dir, "bronze", "_DONE"), '{"rows": %d}' % counts["bronze"])
    bronze_files = sorted(os.listdir(os.path.join(run_dir, "bronze", "parquet")))
    assert layers.published_run(spark, root) == first_run
    gold2, counts2 = layers.medallion_refresh(spark, lines, root)
    assert sorted(os.listdir(os.path.join(run_dir, "bronze", "parquet"))) == bronze_files
    assert layers.published_run(spark, root) == resumed
    assert counts2 == counts
    assert gold2.exceptAll(gold).count() == 0 and gold.exceptAll(gold2).count() == 0
    current = layers.current_layer(spark, root, "gold")
    assert current.count() == counts["gold"]
