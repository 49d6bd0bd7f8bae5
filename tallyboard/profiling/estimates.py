"""Single-pass estimates from fixed-size sketches, for tables where exact profiling is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
)

from tallyboard.functions.sketches import (
    distinct_count_sketch,
    approx_percentiles,
    explode_percentiles,
)
from tallyboard.operators.rows import filter_not_null
from tallyboard.profiling.values import (
    COLUMN_KEYS,
    NUMBERS,
    TEXT,
    ColumnSet,
    SourceColumn,
    as_number,
    as_stored,
)
from tallyboard.sources.catalog import Tables

QUARTILE_PERCENTILES = (25, 50, 75)
MIN_FREQUENCY_RATIO = 0.003

# The count error is at most about 3.5 / MAX_TRACKED_ITEMS of the column's non-null count.
MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def approx_distinct(tables: Tables) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_aggs(column: SourceColumn) -> dict[str, Column]:
        value = as_stored(column)
        return {
            "non_null": count(value),
            "approx_distinct": hll_sketch_estimate(distinct_count_sketch(value)),
        }

    columns = ColumnSet.of(tables)
    return columns.named(columns.aggregated(build_aggs))


def approx_quantiles(
    tables: Tables, percentiles: Sequence[int] = QUARTILE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each numeric column with non-null values. Each estimate is an observed value."""

    def build_aggs(column: SourceColumn) -> dict[str, Column]:
        value = as_number(column)
        return {
            "value_count": count(value),
            "estimates": approx_percentiles(value, percentiles),
        }

    columns = ColumnSet.of(tables, NUMBERS)
    return (
        columns.named(columns.aggregated(build_aggs))
        .select("*", explode_percentiles(col("estimates"), percentiles))
        .select(*COLUMN_KEYS, "percent_point", "value_count", "estimate")
    )


def approx_frequent(
    tables: Tables, min_ratio: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Return the text values estimated to make up at least ``min_ratio`` of their column's non-null values.

    Each task keeps one frequent-items sketch per column. Sketches are merged in two stages, so that no single task
    receives all of them.
    """
    columns = ColumnSet.of(tables, TEXT)
    partial_df = (
        filter_not_null(columns.values(), "value")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_id", "merge_group")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("value"), lit(MAX_TRACKED_ITEMS)
            ).alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy("column_id").agg(
        F.sum("rows").alias("value_total"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_ITEMS)
        ).alias("sketch"),
    )
    # At most 1 / min_ratio values can reach the threshold; doubling that leaves room for overestimates.
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_ratio))
    )
    frequent_df = merged_df.select(
        "column_id",
        "value_total",
        inline(top_items).alias("value_text", "approx_count"),
    )
    return (
        columns.named(frequent_df)
        .filter(col("approx_count") >= min_ratio * col("value_total"))
        .select(*COLUMN_KEYS, "value_text", "value_total", "approx_count")
    )
