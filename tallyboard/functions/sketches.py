"""Bounded-memory approximate aggregates for statistics that are expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    transform,
    when,
    xxhash64,
)

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def distinct_count_sketch(column: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports few input types and would skip empty strings.
    """
    return hll_sketch_agg(
        when(column.isNotNull(), xxhash64(column)), HLL_LOG2_REGISTERS
    )


def approx_percentiles(column: Column, percentiles: Sequence[int]) -> Column:
    """Aggregate values into an array with one estimate per percentile (0-100), or null if there are no values."""
    return percentile_approx(
        column, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )


def explode_percentiles(estimates: Column, percentiles: Sequence[int]) -> Column:
    """Explode :func:`approx_percentiles` output into one ``percent_point``, ``estimate`` row per element."""
    percentile_array = lit(list(percentiles))
    return inline(
        transform(
            estimates,
            lambda x, i: struct(
                percentile_array[i].alias("percent_point"), x.alias("estimate")
            ),
        )
    )
