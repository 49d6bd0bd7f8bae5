"""Combined profiling report for a flat table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyboard.operators.rows import fill_zero
from tallyboard.profiling.completeness import count_duplicate_rows
from tallyboard.profiling.correlations import correlations
from tallyboard.profiling.distributions import describe_numbers, histograms, top_values
from tallyboard.profiling.values import (
    COLUMN_KEYS,
    NUMBERS,
    ColumnSet,
    SourceColumn,
    as_number,
)
from tallyboard.session import map_concurrently
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sources.catalog import Tables

_COUNT_STATS = ("null_count", "distinct_count", "top_count")
_NUMERIC_STATS = (
    "zero_count",
    "negative_count",
    "mean_value",
    "std_value",
    "min_value",
    "median_value",
    "max_value",
)
_TABLE_STATS = ("row_count", "incomplete_rows", "duplicate_rows")


def _sign_counts(column: SourceColumn) -> dict[str, Column]:
    value = as_number(column)
    return {"zero_count": count_if(value == 0), "negative_count": count_if(value < 0)}


def profile_report(tables: Tables) -> DataFrame:
    """Return each column's null count, cardinality and, if numeric, distribution, along with table-level statistics."""
    columns = ColumnSet.of(tables)
    numeric_columns = ColumnSet.of(tables, NUMBERS)
    counts_df = columns.over_value_counts(
        F.sum(when(col("value").isNull(), col("rows"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(col("value").isNotNull(), col("rows"))).alias("top_count"),
    )
    return (
        fill_zero(columns.for_every_column(counts_df), _COUNT_STATS)
        .join(
            numeric_columns.named(numeric_columns.aggregated(_sign_counts)),
            list(COLUMN_KEYS),
            "left",
        )
        .join(describe_numbers(tables), list(COLUMN_KEYS), "left")
        .join(count_duplicate_rows(tables), "source_table")
        .select(*COLUMN_KEYS, *_COUNT_STATS, *_NUMERIC_STATS, *_TABLE_STATS)
    )


def write_profile(df: DataFrame, name: str, output: RunOutput) -> DataFrame:
    """Write a table's report, top values, histograms and correlations, and return the report."""
    sections = {
        f"{name}_profile": profile_report,
        f"{name}_top_values": top_values,
        f"{name}_histograms": histograms,
        f"{name}_correlations": correlations,
    }
    map_concurrently(
        output.spark,
        lambda table: output.write(table, sections[table]({name: df})),
        sections,
    )
    return output.read(f"{name}_profile")
