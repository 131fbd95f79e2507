"""Landing-file parsing against a brute-force parser built on Python's csv module."""

from __future__ import annotations

import csv
import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from harvestlake.plans import layer_jobs, storage_jobs
from harvestlake.sources import landing

from compare import assert_same_rows, spark_rows
from data_folders import scale_dir

TYPES = {
    "obs_id": "long", "Region": "str", "Soil_Type": "str", "Crop": "str", "Rainfall_mm": "double",
    "Temperature_Celsius": "double", "Fertilizer_Used": "flag", "Irrigation_Used": "flag",
    "Weather_Condition": "str", "Days_to_Harvest": "int", "N": "int", "P": "int", "K": "int",
    "Soil_Fertility_Index": "double", "Yield_tons_per_hectare": "double", "Farm_Notes": "str",
}
REQUIRED = ["N", "P", "K", "Soil_Fertility_Index"]


def parse_value(text, kind):
    if text is None or text in ("", "NA"):
        return None, False
    if kind == "str":
        return text, False
    if kind in ("int", "long"):
        if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text):
            v = int(text.split(".")[0])
            limit = 2**31 if kind == "int" else 2**63
            return (v, False) if -limit <= v < limit else (None, True)
        return None, True
    if kind == "double":
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
            return float(text), False
        return None, True
    word = text.strip(" ").lower()
    if word in ("true", "t", "yes", "y", "1"):
        return True, False
    if word in ("false", "f", "no", "n", "0"):
        return False, False
    return None, True


def split(line):
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def brute_force(folder):
    table = pq.read_table(os.path.join(folder, "csv_drops.parquet")).to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["file_name"]].append(r)
    rows, bad, drift = [], [], []
    expected = ["Region", "Soil_Type", "Crop", "Rainfall_mm", "Temperature_Celsius", "Fertilizer_Used",
                "Irrigation_Used", "Weather_Condition", "Days_to_Harvest", "N", "P", "K", "Soil_Fertility_Index",
                "Yield_tons_per_hectare"]
    for name, lines in files.items():
        head = [r for r in lines if r["line_no"] == 1][0]["line"]
        header = split(head.removesuffix("\r").removeprefix("﻿"))
        missing_req = [c for c in REQUIRED if c not in header]
        data = [r for r in lines if r["line_no"] > 1 and r["line"].removesuffix("\r").strip() != ""]
        present_header = [c for c in header if c in expected]
        present_expected = [c for c in expected if c in header]
        drift.append((name, len(header), len(data), tuple(c for c in expected if c not in header),
                      tuple(c for c in header if c not in expected + ["obs_id"]),
                      present_header != present_expected, bool(missing_req)))
        for r in data:
            fields = split(r["line"].removesuffix("\r"))
            values, failed = [], False
            for col, kind in TYPES.items():
                text = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                v, f = parse_value(text, kind)
                values.append(v)
                failed = failed or (f and col != "Farm_Notes")
            rows.append((tuple(values) + (name, r["line_no"]), bool(missing_req)))
            reason = ("missing_columns" if missing_req else "field_count" if len(fields) != len(header)
                      else "bad_value" if failed else None)
            if reason:
                bad.append((name, r["line_no"], r["line"], reason))
    return rows, bad, drift


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = scale_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    return folder, brute_force(folder)


def test_csv_ingest_matches_brute_force(spark, case):
    folder, (rows, _, _) = case
    got = spark_rows(storage_jobs.csv_ingest(spark, folder))
    assert_same_rows(got, [r for r, _ in rows], "csv_ingest")


def test_bronze_rejects_files_without_required_columns(spark, case):
    folder, (rows, _, _) = case
    got = spark_rows(layer_jobs.bronze_ingest(spark, folder))
    assert_same_rows(got, [r for r, rejected in rows if not rejected], "bronze_ingest")


def test_quarantine_matches_brute_force(spark, case):
    folder, (_, bad, _) = case
    assert_same_rows(spark_rows(layer_jobs.csv_quarantine(spark, folder)), bad, "csv_quarantine")


def test_bronze_and_quarantine_cover_every_data_line(spark, case):
    folder, (rows, bad, _) = case
    clean = len(rows) - len(bad)
    bronze = layer_jobs.bronze_ingest(spark, folder).count()
    quarantined_in_bronze = sum(1 for b in bad if b[3] != "missing_columns")
    assert bronze == clean + quarantined_in_bronze


def test_header_drift_matches_brute_force(spark, case):
    folder, (_, _, drift) = case
    assert_same_rows(spark_rows(layer_jobs.csv_header_drift(spark, folder)), drift, "csv_header_drift")


def test_fields_split_on_commas_outside_quotes(spark):
    # Made-up lines exercising quoting, empty fields and a carriage return.
    lines = spark.createDataFrame(
        [("f", 1, "a,b,c"), ("f", 2, ',x,'), ("f", 3, '"q,1",,"z""y"\r'), ("f", 4, "")],
        "file_name string, line_no int, line string")
    got = [r[0] for r in lines.orderBy("line_no").select(
        landing.cx.split_fields(landing.cx.strip_line_end("line"))).collect()]
    assert got == [["a", "b", "c"], ["", "x", ""], ["q,1", "", 'z"y'], [""]]


def by_character(line):
    fields, inside, at = [""], False, 0
    while at < len(line):
        if line[at] == '"' and inside and line[at + 1 : at + 2] == '"':
            fields[-1] += '"'
            at += 1
        elif line[at] == '"':
            inside = not inside
        elif line[at] == "," and not inside:
            fields.append("")
        else:
            fields[-1] += line[at]
        at += 1
    return fields


def test_quotes_count_anywhere_in_a_field(spark):
    pick = random.Random(3)
    lines = ['a"x,y"z', '"ab"cd', '"open, to the end', '5" pipe,6', "," * 5, '"' * 7, '"' + '""' * 50_000 + '",b', "x" * 100_000 + ",y"]
    lines += ["".join(pick.choice('ab,",""  é') for _ in range(pick.randrange(14))) for _ in range(2000)]
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.fields for r in table.select("line", landing.cx.split_fields("line").alias("fields")).collect()} == {
        x: by_character(x) for x in lines}


def test_headers_are_broadcast(spark):
    lines = spark.createDataFrame([("f", 1, "N,P,K,Soil_Fertility_Index"), ("f", 2, "1,2,3,4"), ("g", 2, "1,2,3,4")],
                                  "file_name string, line_no int, line string")
    rows = landing.parse_landing(lines)
    assert [r.N for r in rows.collect()] == [1]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_header_with_byte_order_mark_and_reordered_columns(spark):
    # A made-up landing file: BOM, reordered header, extra column, short and long rows, repeated line.
    rows = [
        ("a.csv", 1, "﻿K,obs_id,N,P,Soil_Fertility_Index,Region,Farm_Notes"),
        ("a.csv", 2, '5,14.0,7,8,6.5,"North, East",note'),
        ("a.csv", 2, '5,14.0,7,8,6.5,"North, East",note'),
        ("a.csv", 3, "1,2,ninety"),
        ("a.csv", 4, "   "),
        ("b.csv", 1, "n,P,K,Soil_Fertility_Index"),
        ("b.csv", 2, "1,2,3,4.0"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = landing.parse_landing(lines).orderBy("file_name", "line_no").collect()
    assert len(parsed) == 4
    first = parsed[0]
    assert (first.obs_id, first.K, first.N, first.P, first.Region, first.Farm_Notes) == (14, 5, 7, 8, "North, East", "note")
    assert parsed[2].N is None and parsed[2].P is None
    assert [r.file_name for r in landing.rejected_files(lines).collect()] == ["b.csv"]
    reasons = sorted((r.file_name, r.line_no, r.reason) for r in landing.quarantine(lines).collect())
    assert reasons == [("a.csv", 3, "field_count"), ("b.csv", 2, "missing_columns")]
