"""Exact distribution statistics for numeric, temporal and string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyboard.functions.dates import from_epoch_seconds
from tallyboard.functions.numbers import or_zero
from tallyboard.operators.ordering import top_k_per_group
from tallyboard.operators.quantiles import exact_summary, exact_time_summary
from tallyboard.operators.rows import fill_zero, filter_not_null, union_by_name
from tallyboard.operators.skew import balanced_join
from tallyboard.profiling.values import (
    COLUMN_KEYS,
    NUMBERS,
    TEXT,
    TIMES,
    ColumnSet,
    as_number,
    as_seconds,
)
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import Tables

TOP_VALUES = 10
HISTOGRAM_BINS = 50

_QUANTILE_STATS = ("min", "q1", "median", "q3", "max")
NUMERIC_STATS = ("mean", "std", *_QUANTILE_STATS)


def describe_numbers(tables: Tables) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and interpolated quartiles per numeric column."""
    columns = ColumnSet.of(tables, NUMBERS)
    value_counts = filter_not_null(columns.value_counts(as_number), "value")
    return columns.for_every_column(exact_summary(value_counts, ["column_id"])).select(
        *COLUMN_KEYS,
        or_zero("n").alias("value_count"),
        *(col(name).alias(f"{name}_value") for name in NUMERIC_STATS),
    )


def describe_timestamps(tables: Tables) -> DataFrame:
    """Compute the count, mean, min, max and interpolated quartiles per temporal column, truncated to seconds."""
    columns = ColumnSet.of(tables, TIMES)
    epoch_seconds = filter_not_null(columns.values(as_seconds), "value")
    return columns.for_every_column(
        exact_time_summary(epoch_seconds, ["column_id"])
    ).select(
        *COLUMN_KEYS,
        or_zero("n").alias("value_count"),
        *(
            from_epoch_seconds(col(name)).alias(f"{name}_at")
            for name in ("mean", *_QUANTILE_STATS)
        ),
    )


def describe_text(tables: Tables) -> DataFrame:
    """Compute the count, distinct count, mode (smallest value on ties) and min/max length per string column."""
    columns = ColumnSet.of(tables, TEXT)
    mode = F.min(struct((-col("rows")).alias("negated_rows"), "value"))
    stats = (
        filter_not_null(columns.value_counts(), "value")
        .groupBy("column_id")
        .agg(
            F.sum("rows").alias("value_count"),
            count("*").alias("distinct_count"),
            mode["value"].alias("top_value"),
            F.max("rows").alias("top_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )
    summary = columns.for_every_column(stats).drop("column_position", "data_type")
    return fill_zero(summary, ["value_count", "distinct_count"])


def profile_describe(tables: Tables) -> DataFrame:
    """Summarize each table's numeric and temporal columns, or its string columns if it has neither."""
    text_only = {
        name: df
        for name, df in tables.items()
        if not ColumnSet.of({name: df}, NUMBERS + TIMES).columns
    }
    summaries = [describe_numbers(tables), describe_timestamps(tables)]
    return union_by_name(
        [*summaries, describe_text(text_only)] if text_only else summaries
    )


def top_values(tables: Tables, k: int = TOP_VALUES) -> DataFrame:
    """Return the ``k`` most frequent values of each string column, with their share of the table's rows."""
    columns = ColumnSet.of(tables, TEXT)
    value_counts = filter_not_null(columns.value_counts(), "value")
    top_k = top_k_per_group(
        value_counts, ["column_id"], [desc("rows"), asc("value")], k, "value_rank"
    )
    row_counts = columns.aggregated(lambda column: {"table_rows": count("*")})
    return columns.named(top_k.join(row_counts, "column_id")).select(
        *COLUMN_KEYS,
        "value_rank",
        col("value").alias("value_text"),
        col("rows").alias("value_count"),
        (col("rows") / col("table_rows")).alias("row_share"),
    )


def bin_counts(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute :func:`histograms` from precomputed ``rows`` counts per ``column_id`` and non-null ``value``."""
    ranges = materialize(
        counts.groupBy("column_id").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    span = col("high") - col("low")
    last_bin = when(span > 0, bins - 1).otherwise(0)
    bin_no = least(
        floor(try_divide((col("value") - col("low")) * bins, span)), last_bin
    )
    non_empty_bins = (
        balanced_join(counts, ranges, ["column_id"])
        .groupBy("column_id", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("rows").alias("rows"))
    )
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(0), last_bin)))
    return all_bins.join(non_empty_bins, ["column_id", "bin_no"], "left").select(
        "column_id",
        "bin_no",
        col("low").alias("min_value"),
        (span / bins).alias("bin_width"),
        or_zero("rows").alias("value_count"),
    )


def histograms(tables: Tables, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram per numeric column, including empty bins. A constant column has one bin."""
    columns = ColumnSet.of(tables, NUMBERS)
    return columns.named(
        bin_counts(filter_not_null(columns.value_counts(as_number), "value"), bins)
    )
