"""Parsing CSV text held in a string column, with built-in expressions only.

Each landing file arrives as rows of lines, so the usual file reader cannot
bind each file to its own header. These expressions split a line into
fields and type each field, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestlake.functions.numeric import col

# One field per match, each preceded by a comma (the line gets one in front):
# stretches without quotes and commas, and quoted stretches, in which quotes are
# doubled. The last one may lack its end. Every match holds its comma, so empty
# fields are never skipped; possessive quantifiers keep long notes from backtracking.
QUOTED = r'"((?:[^"]++|"")*+)(?:"|\z)'
FIELD_PATTERN = rf',((?:[^",]++|{QUOTED})*+)'

# Whole numbers, optionally with a zero fraction (14 and 14.0).
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Decimal numbers (14, 14.5, .5, -3.25).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Flag words, compared trimmed and case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Field texts that mean "no value".
NULL_TEXTS = ["", "NA"]


def strip_line_end(line) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(col(line), "\r$", "")


def strip_bom(text) -> Column:
    """The text without a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(col(text), "^\\x{FEFF}", "")


def is_blank(text) -> Column:
    return col(text).rlike(r"^\s*$")


def unquote(field: Column) -> Column:
    """The text without the quotes around its quoted stretches, doubled quotes inside them made one."""
    plain = F.replace(F.regexp_replace(field, QUOTED, "$1"), F.lit('""'), F.lit('"'))
    return F.when(field.contains('"'), plain).otherwise(field)


def split_fields(text) -> Column:
    """Array of the line's fields: commas inside double quotes do not split, wherever in a field the quotes begin."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), col(text)), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, unquote)


def header_position(header, name: str) -> Column:
    """1-based position of ``name`` in the header (exact match), 0 when absent."""
    return F.array_position(col(header), F.lit(name)).cast("int")


def field_at(fields, position) -> Column:
    """The field at a 1-based position, NULL when the position is 0 or past the line's end."""
    return F.when(col(position) > 0, F.try_element_at(col(fields), col(position)))


def null_text(value: Column) -> Column:
    """NULL for empty text and NA, else the text unchanged."""
    return F.when(~value.isin(NULL_TEXTS), value)


def parse_integer(value: Column, dtype: str = "int") -> Column:
    """Whole number (a zero fraction allowed) into ``dtype``; NULL when it does not parse."""
    whole = F.regexp_replace(value, r"\.0*$", "")
    return F.when(value.rlike(INTEGER_PATTERN), whole.try_cast(dtype))


def parse_decimal(value: Column) -> Column:
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def parse_flag(value: Column) -> Column:
    word = F.lower(F.trim(value))
    return (F.when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False)))


def parse_as(value: Column, dtype: str) -> Column:
    """Typed value of a field text: NULL for NULL text or text that does not parse."""
    if dtype in ("int", "bigint"):
        return parse_integer(value, dtype)
    if dtype == "double":
        return parse_decimal(value)
    if dtype == "boolean":
        return parse_flag(value)
    return value
