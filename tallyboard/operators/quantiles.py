"""Exact descriptive statistics without collecting a column's values on a single node.

Spark's ``percentile`` builds one in-memory map of all distinct values per group. Here values are counted
first, and a distributed cumulative count locates those at the quantile positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from tallyboard.functions.dates import SECONDS_PER_HOUR
from tallyboard.functions.numbers import any_of
from tallyboard.operators.running import accumulate

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}


def _quantile_position(share: Decimal) -> Column:
    """Return the zero-based fractional index of a quantile among the ``n`` sorted values."""
    return (col("n") - 1) * lit(share)


def _interpolate_quantile(
    share: Decimal, min_col: str = "value", max_col: str = "value"
) -> Column:
    """Return an aggregate that interpolates a quantile from sorted buckets and their cumulative counts (``up_to``)."""
    position = _quantile_position(share)
    lower = F.min(when(col("up_to") > floor(position), col(max_col)))
    upper = F.min(when(col("up_to") > ceil(position), col(min_col)))
    return lower + (upper - lower) * F.max((position % 1).cast("decimal(7,6)"))


def exact_summary(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Decimal] = QUARTILES
) -> DataFrame:
    """Compute ``n``, ``sum``, ``mean``, sample ``std``, ``min``, ``max`` and linearly interpolated quantiles per key.

    ``counts`` has one row per key and distinct non-null ``value``, with its frequency in ``rows``.
    """
    value, frequency = col("value"), col("rows")
    cumulative = accumulate(
        counts,
        keys,
        ["value"],
        sums={"up_to": frequency},
        totals={"n": frequency, "sum": value * frequency},
    )
    deviation = value.cast("double") - col("sum").cast("double") / col("n")
    return cumulative.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("sum").alias("sum"),
        (F.max("sum").cast("double") / F.max("n")).alias("mean"),
        sqrt(
            try_divide(F.sum(frequency * deviation * deviation), F.max("n") - 1)
        ).alias("std"),
        F.min(value).alias("min"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max(value).alias("max"),
    )


def _find_quantile_hours(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Decimal]
) -> DataFrame:
    """Return up to two hourly buckets per key and quantile, with the row count ``before`` each and per-key stats."""
    hour_buckets = df.groupBy(*keys, "hour").agg(
        count("*").alias("rows"),
        F.sum(col("value").cast("decimal(28,6)")).alias("sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    key_window = Window.partitionBy(*keys)
    cumulative = hour_buckets.withColumns(
        {
            "before": F.sum("rows").over(key_window.orderBy("hour")) - col("rows"),
            "n": F.sum("rows").over(key_window),
            "sum": F.sum("sum").over(key_window),
            "min": F.min("min").over(key_window),
            "max": F.max("max").over(key_window),
        }
    )
    start = col("before")
    stop = col("before") + col("rows")
    positions = map(_quantile_position, quantiles.values())
    return cumulative.filter(
        any_of((position > start - 1) & (position < stop) for position in positions)
    ).drop("rows")


def exact_time_summary(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Decimal] = QUARTILES
) -> DataFrame:
    """Compute ``n`` and the ``mean``, ``min``, quantiles and ``max`` of ``value`` per key, floored to whole seconds.

    ``value`` is a non-null decimal number of seconds. Nearly all values are distinct, so grouping by value would
    shuffle every row. Instead, one pass builds an hourly histogram and another builds a per-second histogram of
    only the hours containing a quantile. Both windows are bounded by the time range, and the broadcast by the
    number of distinct keys, which must be small.
    """
    second = floor("value").cast("long")
    bucketed = df.withColumn("second", second).withColumn(
        "hour", floor(col("second") / SECONDS_PER_HOUR)
    )
    quantile_hours = _find_quantile_hours(bucketed, keys, quantiles)
    hour_window = Window.partitionBy(*keys, "hour").orderBy("second")
    second_buckets = (
        bucketed.join(broadcast(quantile_hours), [*keys, "hour"])
        .groupBy(*quantile_hours.columns, "second")
        .agg(
            count("*").alias("rows"),
            F.min("value").alias("earliest"),
            F.max("value").alias("latest"),
        )
        .withColumn("up_to", col("before") + F.sum("rows").over(hour_window))
    )
    # Subtract the remainder first so that the division is exact for any row count.
    floored_sum = floor(F.max("sum"), 0)
    n = F.max("n")
    return second_buckets.groupBy(*keys).agg(
        n.alias("n"),
        ((floored_sum - pmod(floored_sum, n)) / n).alias("mean"),
        floor(F.min("min")).alias("min"),
        *(
            floor(_interpolate_quantile(quantile, "earliest", "latest")).alias(name)
            for name, quantile in quantiles.items()
        ),
        floor(F.max("max")).alias("max"),
    )
