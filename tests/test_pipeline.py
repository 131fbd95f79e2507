"""The layers built straight from a header CSV file."""

from __future__ import annotations

import math
import os

import pytest

from harvestlake.plans import layers
from harvestlake.sources import storage

from fixtures import GOLDEN_ROWS, GOLDEN_SCHEMA, GOLDEN_SILVER


def write_golden_csv(path: str) -> None:
    header = ",".join(f.name for f in GOLDEN_SCHEMA.fields)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for row in GOLDEN_ROWS:
            f.write(",".join("" if v is None else str(v).lower() if isinstance(v, bool) else str(v) for v in row) + "\n")


def test_run_pipeline_from_csv(spark, scratch):
    source = os.path.join(scratch, "raw.csv")
    write_golden_csv(source)
    root = os.path.join(scratch, "lake")
    gold = layers.run_pipeline(spark, source, root, GOLDEN_SCHEMA)
    rows = {r.Rainfall_cm: r for r in gold.collect()}
    assert len(rows) == 6
    assert sorted(rows) == sorted(GOLDEN_SILVER["Rainfall_cm"])
    by_cm = dict(zip(GOLDEN_SILVER["Rainfall_cm"], GOLDEN_SILVER["Climate_Stress_Index"]))
    for cm, r in rows.items():
        want = by_cm[cm]
        assert (r.Climate_Stress_Index is None) == (want is None)
        if want is not None:
            assert math.isclose(r.Climate_Stress_Index, want)
    for layer in ("bronze", "silver", "gold"):
        assert storage.read_layer(spark, os.path.join(root, layer, "csv"), fmt="csv").count() == 6
    assert any(d.startswith("Crop=") for d in os.listdir(os.path.join(root, "silver", "parquet")))


def test_inferred_types_and_missing_columns(spark, scratch):
    source = os.path.join(scratch, "raw.csv")
    write_golden_csv(source)
    bronze = layers.build_bronze_from_csv(spark, source, os.path.join(scratch, "lake"))
    types = dict(bronze.dtypes)
    assert types["N"] == "int" and types["Rainfall_mm"] == "double" and types["Fertilizer_Used"] == "boolean"
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("n,P,Soil_Fertility_Index\n1,2,3.0\n")
    with pytest.raises(ValueError):
        layers.build_bronze_from_csv(spark, bad, os.path.join(scratch, "other"))
    assert not os.path.exists(os.path.join(scratch, "other"))
    with pytest.raises(FileNotFoundError):
        layers.run_pipeline(spark, os.path.join(scratch, "absent.csv"), os.path.join(scratch, "x"))


def test_failed_load_leaves_the_old_layer(spark, scratch):
    source, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    os.mkdir(source)
    write_golden_csv(os.path.join(source, "a.csv"))
    old = layers.build_bronze_from_csv(spark, source, lake)
    schema, rows = old.schema, sorted(map(str, old.collect()))
    turned = os.path.join(scratch, "turned.csv")
    with open(os.path.join(source, "a.csv")) as f, open(turned, "w") as g:
        g.writelines(",".join(reversed(line.strip().split(","))) + "\n" for line in f)
    with pytest.raises(ValueError, match="header"):
        layers.build_bronze_from_csv(spark, turned, lake, schema)
    os.rename(turned, os.path.join(source, "b.csv"))  # now the first file is right and the second is not
    with pytest.raises(Exception):
        layers.build_bronze_from_csv(spark, source, lake, schema)
    assert sorted(map(str, storage.read_layer(spark, layers.layer_paths(lake, "bronze")[0], schema).collect())) == rows
