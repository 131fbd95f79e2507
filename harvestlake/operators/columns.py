"""Column checks and projections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def missing_columns(columns: Iterable[str], required: Sequence[str]) -> list[str]:
    """Required names absent from ``columns``, compared case-sensitively, in required order."""
    present = set(columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Pass ``df`` on unchanged, or raise one ``ValueError`` naming every missing column.

    Names are compared exactly (``n`` does not satisfy ``N``), unlike Spark's
    case-insensitive resolver. The check reads only the schema, so it runs
    before any job and before anything is written.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric columns (integers, doubles, decimals) in table order."""
    return df.select(*numeric_columns(df, exclude))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist (exact names), in list order; drop the rest."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


# A feature step: the columns it needs and the transformation that adds it.
FeatureStep = tuple[Sequence[str], Callable[[DataFrame], DataFrame]]


def derive_available(df: DataFrame, steps: Sequence[FeatureStep]) -> DataFrame:
    """Apply each step only when its input columns exist at that point.

    Steps run in order, so a skipped step also skips every later step that
    needs its output: the skip cascades and the missing columns stay absent.
    """
    for needs, step in steps:
        if not missing_columns(df.columns, needs):
            df = step(df)
    return df
