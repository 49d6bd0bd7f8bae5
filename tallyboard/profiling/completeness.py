"""Profile table sizes, null values and duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import any_of, or_zero
from tallyboard.operators.columns import nans_as_nulls, select_columns
from tallyboard.operators.joins import join_null_safe
from tallyboard.operators.literals import literal_table
from tallyboard.operators.rows import fill_zero, union_by_name
from tallyboard.profiling.values import ColumnSet, as_stored, content
from tallyboard.sources.catalog import Tables


def _has_null(column_names: Sequence[str]) -> Column:
    return any_of(as_column(name).isNull() for name in column_names)


def _key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(as_column, keys)).agg(count("*").alias("key_rows"))


def _summarize_per_table(
    tables: Tables, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        summarize(df).select(lit(name).alias("source_table"), "*")
        for name, df in tables.items()
    )


def _include_empty_tables(tables: Tables, *count_dfs: DataFrame) -> DataFrame:
    """Join each table's ``column_count`` with the given counts, filling in 0 for empty tables."""
    column_counts = [(name, len(content(df).columns)) for name, df in tables.items()]
    summary = literal_table(
        count_dfs[0].sparkSession,
        column_counts,
        "source_table string, column_count int",
    )
    for count_df in count_dfs:
        summary = fill_zero(
            summary.join(count_df, "source_table", "left"),
            count_df.drop("source_table").columns,
        )
    return summary


def _row_counts(tables: Tables) -> DataFrame:
    def count_row_occurrences(df: DataFrame) -> DataFrame:
        data_df = nans_as_nulls(content(df))
        return _key_counts(data_df, data_df.columns).select(
            "key_rows", _has_null(data_df.columns).alias("incomplete")
        )

    occurrences = col("key_rows")
    return (
        _summarize_per_table(tables, count_row_occurrences)
        .groupBy("source_table")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(col("incomplete"), occurrences)).alias("incomplete_rows"),
            F.sum(occurrences - 1).alias("duplicate_rows"),
        )
    )


def profile_shape(tables: Tables) -> DataFrame:
    """Count the rows and content columns of each table."""
    return _summarize_per_table(
        tables,
        lambda df: df.agg(
            count("*").alias("row_count"),
            lit(len(content(df).columns)).alias("column_count"),
        ),
    )


def count_duplicate_rows(tables: Tables) -> DataFrame:
    """Count each table's total rows, rows with nulls, and duplicates (by null-safe equality of content columns)."""
    return _include_empty_tables(tables, _row_counts(tables)).drop("column_count")


def profile_sources(tables: Tables) -> DataFrame:
    """Count the source files, rows, columns, incomplete rows and duplicate rows of each table."""
    files = _summarize_per_table(tables, lambda df: df.select("src_file"))
    file_counts = files.groupBy("source_table").agg(
        count_distinct("src_file").alias("file_count")
    )
    return _include_empty_tables(tables, file_counts, _row_counts(tables)).select(
        "source_table",
        "file_count",
        "row_count",
        "column_count",
        "incomplete_rows",
        "duplicate_rows",
    )


def profile_null_counts(tables: Tables) -> DataFrame:
    """Count nulls per column in a single pass, without shuffling input rows."""
    columns = ColumnSet.of(tables)
    return columns.named(
        columns.aggregated(
            lambda column: {"null_count": count_if(isnull(as_stored(column)))}
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's position, type, and non-null, null and duplicate counts. Null counts as one value."""
    columns = ColumnSet.of(tables)
    counts = columns.over_value_counts(
        F.sum(when(col("value").isNotNull(), col("rows"))).alias("non_null"),
        F.sum(when(col("value").isNull(), col("rows"))).alias("null_count"),
        F.sum(col("rows") - 1).alias("repeated_values"),
    )
    return fill_zero(
        columns.for_every_column(counts), ["non_null", "null_count", "repeated_values"]
    )


def count_duplicate_values(tables: Tables) -> DataFrame:
    """Count duplicate values per column, excluding each value's first occurrence."""
    return profile_columns(tables).select(
        "source_table", "column_name", "repeated_values"
    )


def flag_incomplete_rows(df: DataFrame) -> DataFrame:
    """Add an ``incomplete`` flag and a comma-separated ``missing_columns`` list to each row."""
    column_names = content(df).columns
    missing_columns = concat_ws(
        ",", *(when(as_column(name).isNull(), name) for name in column_names)
    )
    return nans_as_nulls(df).withColumns(
        {"incomplete": _has_null(column_names), "missing_columns": missing_columns}
    )


def profile_null_patterns(tables: Tables) -> DataFrame:
    """Count rows and files per combination of null columns, to distinguish broken exports from sporadic nulls."""
    incomplete_rows = _summarize_per_table(
        tables,
        lambda df: flag_incomplete_rows(df)
        .filter("incomplete")
        .select("src_file", "missing_columns"),
    )
    return incomplete_rows.groupBy("source_table", "missing_columns").agg(
        count("*").alias("row_count"), count_distinct("src_file").alias("files")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count as ``key_rows``. Comparison is null-safe.

    Keys are counted and joined back, because a window count would send all rows of a hot key to one task.
    """
    duplicate_keys = _key_counts(df, keys).filter(col("key_rows") > 1)
    return select_columns(
        join_null_safe(df, duplicate_keys, keys), [*df.columns, "key_rows"]
    )


def count_duplicate_keys(
    df: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count total rows, duplicate keys, and rows beyond the first for each key, optionally grouped by ``per``."""
    return (
        _key_counts(df, [*per, *keys])
        .groupBy(*per)
        .agg(
            or_zero(F.sum("key_rows")).alias("row_count"),
            count_if(col("key_rows") > 1).alias("repeated_keys"),
            or_zero(F.sum(col("key_rows") - 1)).alias("extra_rows"),
        )
    )
