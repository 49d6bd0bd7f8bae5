"""Renaming, selecting, reordering and cleaning columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from tallyboard.functions.dates import MONTH_FIRST, truncate_to_day, normalize_date
from tallyboard.functions.names import as_column, quoted
from tallyboard.functions.numbers import nan_as_null
from tallyboard.functions.text import NO_BREAK_SPACE, normalize_key, repair_text

FLOATING_TYPES = (DoubleType, FloatType)
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_distinct(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if there are duplicate column names."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"More than one column would be named {duplicates}")


def require_columns(
    df: DataFrame, columns: Sequence[str], table: str = "The table"
) -> None:
    """Raise ``MissingColumnsError`` if any column is missing, naming the table and all missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {missing}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Names not in ``df`` are ignored."""
    names = [mapping.get(name, name) for name in df.columns]
    require_distinct(names)
    return df.toDF(*names)


def clean_headers(df: DataFrame) -> DataFrame:
    """Replace no-break spaces in column names with regular spaces and strip surrounding whitespace."""
    return rename_columns(
        df, {name: name.replace(NO_BREAK_SPACE, " ").strip() for name in df.columns}
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns in order, raising if any is missing."""
    require_columns(df, columns)
    return df if list(columns) == df.columns else df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns, raising if any is missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the keys to the front and keep the other columns in order."""
    return select_columns(
        df, [*keys, *(name for name in df.columns if name not in keys)]
    )


def day_columns(df: DataFrame) -> list[str]:
    """Return the column names that are day numbers."""
    return [name for name in df.columns if name.isascii() and name.isdigit()]


def select_day_columns(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Select the identifier and day columns of a cross-tab, dropping others such as totals and notes."""
    return select_columns(df, [*id_columns, *day_columns(df)])


def normalize_all_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case the values of every column."""
    return df.select(*(normalize_key(name).alias(name) for name in df.columns))


def repair_encoding(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Repair UTF-8 that was decoded as Latin-1. With ``strict``, any other text fails the job."""
    return df.withColumns({name: repair_text(name, strict) for name in columns})


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column; Spark counts NaN and propagates it through sums."""
    float_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FLOATING_TYPES)
    ]
    return (
        df.withColumns({name: nan_as_null(name) for name in float_cols})
        if float_cols
        else df
    )


def cast_nullable_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to long; null, NaN and non-numeric values become null."""
    return df.withColumns({name: as_column(name).try_cast("long") for name in columns})


def parse_work_date(
    df: DataFrame, column: str, formats: Sequence[str] = MONTH_FIRST
) -> Column:
    """Return the date from a date, timestamp or string column of ``df``."""
    if isinstance(df.schema[column].dataType, TEMPORAL_TYPES):
        return truncate_to_day(column)
    return normalize_date(column, formats)
