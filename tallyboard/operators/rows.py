"""Row filters, null filling and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import all_of, any_nonzero, or_zero, row_total


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep exact, case-sensitive matches; null never matches."""
    return df.filter(as_column(column) == value)


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Keep rows where ``column`` starts with the literal ``prefix``."""
    return df.filter(as_column(column).startswith(prefix))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every listed column is non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(all_of(as_column(name).isNotNull() for name in columns))


def drop_inactive_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which every listed column is null or 0, such as a sheet's unused template rows."""
    return df.filter(any_nonzero(columns))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0."""
    return df.withColumns({name: or_zero(name) for name in columns})


def fill_zero_if_active(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 only in rows whose total over ``columns`` is above 0."""
    is_active = row_total(columns) > 0
    return df.withColumns(
        {
            name: when(is_active, or_zero(name)).otherwise(as_column(name))
            for name in columns
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
