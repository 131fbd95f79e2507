"""The landing zone: CSV files delivered as rows of lines.

A landing table holds one row per physical line (file_name, line_no, line).
Each file is a header CSV; its header binds values by position to names, so
files may reorder, add or drop columns. Parsing is pure DataFrame work:
headers are attached to their data lines (the header table has one row per
file and is broadcast after a count, so lines aren't shuffled), and every field
is split and typed by built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.functions import csvtext as cx
from harvestlake.operators.features import attach_group_values
from harvestlake.schema import CSV_TYPES, OBSERVATION_COLUMNS, REQUIRED_COLUMNS

# Columns that can make a line bad: the identifier and the observation columns.
CHECKED_COLUMNS = ["obs_id"] + OBSERVATION_COLUMNS


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1, byte-order mark dropped)."""
    header_text = cx.strip_bom(cx.strip_line_end("line"))
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", cx.split_fields(header_text).alias("header"))
            .dropDuplicates(["file_name"]))


def header_positions(headers: DataFrame) -> DataFrame:
    """Adds, per file, the header position of every landing column (0 when absent).

    Name lookups run once per file rather than once per line.
    """
    return headers.select("*", *[cx.header_position("header", name).alias(f"__p_{name}") for name in CSV_TYPES])


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, each copy of a repeated line kept."""
    text = cx.strip_line_end("line")
    return (lines.where((F.col("line_no") > 1) & ~cx.is_blank(text))
            .select("file_name", "line_no", "line", cx.split_fields(text).alias("fields")))


def with_missing_required(headers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("header"), c))
    return headers.withColumn("missing_required", missing)


def _bound_lines(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Data lines joined to their file's header, with each named field's text.

    The field texts are projected once here, so the typing step that follows
    stays a small expression per column.
    """
    headers = header_positions(with_missing_required(file_headers(lines), required))
    bound = attach_group_values(data_lines(lines), headers, ["file_name"]).where(F.col("header").isNotNull())
    texts = [cx.null_text(cx.field_at("fields", f"__p_{name}")).alias(f"__t_{name}") for name in CSV_TYPES]
    return bound.select("file_name", "line_no", "line", "missing_required",
                        (F.size("fields") != F.size("header")).alias("__count_differs"), *texts)


def _typed_columns() -> list:
    return [cx.parse_as(F.col(f"__t_{name}"), dtype.simpleString()).cast(dtype).alias(name)
            for name, dtype in CSV_TYPES.items()]


def parse_landing(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS,
                  reject_missing: bool = False) -> DataFrame:
    """Typed rows of every non-blank data line, each file read by its own header.

    Values bind to header names by position; missing trailing fields and
    columns the header lacks are NULL; surplus fields and unknown names are
    ignored; text that does not parse is NULL; strings keep their text.
    With ``reject_missing``, files whose header lacks a required column
    contribute no rows.
    """
    bound = _bound_lines(lines, required)
    if reject_missing:
        bound = bound.where(F.size("missing_required") == 0)
    return bound.select(*_typed_columns(), "file_name", F.col("line_no").cast("int").alias("line_no"))


def rejected_files(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Files whose header lacks a required column, with the missing names."""
    headers = with_missing_required(file_headers(lines), required)
    return headers.where(F.size("missing_required") > 0).select("file_name", "missing_required")


def quarantine(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every data line that cannot load cleanly, with the first reason that applies.

    'missing_columns': the file's header lacks a required column;
    'field_count': the line's field count differs from the header's;
    'bad_value': a checked field is neither empty nor NA and does not parse.
    """
    bound = _bound_lines(lines, required)
    bad_value = None
    for name in CHECKED_COLUMNS:
        text = F.col(f"__t_{name}")
        failed = text.isNotNull() & cx.parse_as(text, CSV_TYPES[name].simpleString()).isNull()
        bad_value = failed if bad_value is None else bad_value | failed
    reason = (F.when(F.size("missing_required") > 0, F.lit("missing_columns"))
              .when(F.col("__count_differs"), F.lit("field_count"))
              .when(bad_value, F.lit("bad_value")))
    return (bound.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def header_drift(lines: DataFrame, expected: Sequence[str] = OBSERVATION_COLUMNS,
                 required: Sequence[str] = REQUIRED_COLUMNS, optional: Sequence[str] = ("obs_id",)) -> DataFrame:
    """Per file: header size, data lines, missing and extra names, reordering, rejection."""
    headers = file_headers(lines)
    counts = (lines.where((F.col("line_no") > 1) & ~cx.is_blank(cx.strip_line_end("line")))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines")))
    exp = F.array(*[F.lit(c) for c in expected])
    known = F.array(*[F.lit(c) for c in list(expected) + list(optional)])
    header = F.col("header")
    present_in_expected_order = F.filter(exp, lambda c: F.array_contains(header, c))
    present_in_header_order = F.array_distinct(F.filter(header, lambda c: F.array_contains(exp, c)))
    req = F.array(*[F.lit(c) for c in required])
    return (headers.join(counts, "file_name", "left").select(
        "file_name",
        F.size(header).cast("int").alias("n_columns"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.filter(exp, lambda c: ~F.array_contains(header, c)).alias("missing"),
        F.filter(header, lambda c: ~F.array_contains(known, c)).alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        F.exists(req, lambda c: ~F.array_contains(header, c)).alias("rejected"),
    ))
