"""Skew-resistant running sums and maxima that spread each key across tasks.

A window partitioned by key alone sorts all of that key's rows in one task. Here a key's rows are split into
ordered slices: each slice is scanned independently, and one summary row per slice carries over the aggregates of
the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tallyboard.functions.names import ColumnOrName
from tallyboard.functions.numbers import or_zero
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.scratch import materialize

SLICE = "_slice"
_GLOBAL_KEY = "_everything"

Measures = Mapping[str, Column]


def accumulate_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Measures | None = None,
    maxima: Measures | None = None,
    totals: Measures | None = None,
    peaks: Measures | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima``, plus each key's overall sums (``totals``) and maxima (``peaks``).

    Running aggregates include the current row. Within a key, ``SLICE`` must be non-decreasing when sorted by
    ``order_by``. Nothing is carried over between slices for a null key.
    """
    sums, maxima, totals, peaks = sums or {}, maxima or {}, totals or {}, peaks or {}
    sum_measures = {**sums, **totals}
    max_measures = {**maxima, **peaks}
    carry_cols = {name: f"_carry_{name}" for name in (*sum_measures, *max_measures)}

    summary_df = sliced_df.groupBy(*keys, SLICE).agg(
        *(F.sum(value).alias(carry_cols[name]) for name, value in sum_measures.items()),
        *(F.max(value).alias(carry_cols[name]) for name, value in max_measures.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE)

    def aggregate_over_slices(name: str) -> Column:
        agg_func = F.sum if name in sum_measures else F.max
        frame_end = -1 if name in sums or name in maxima else Window.unboundedFollowing
        return agg_func(carry_cols[name]).over(
            key_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    carry_df = summary_df.withColumns(
        {column: aggregate_over_slices(name) for name, column in carry_cols.items()}
    )

    slice_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_cols = {
        **{
            name: or_zero(carry_cols[name]) + or_zero(F.sum(value).over(slice_window))
            for name, value in sums.items()
        },
        **{
            name: greatest(carry_cols[name], F.max(value).over(slice_window))
            for name, value in maxima.items()
        },
        **{name: col(carry_cols[name]) for name in (*totals, *peaks)},
    }
    return (
        sliced_df.join(carry_df, [*keys, SLICE], "left")
        .withColumns(result_cols)
        .drop(SLICE, *carry_cols.values())
    )


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Measures | None = None,
    maxima: Measures | None = None,
    totals: Measures | None = None,
) -> DataFrame:
    """Apply :func:`accumulate_slices` to evenly sized slices, regardless of the key and sort value distribution.

    Slices come from range partitioning. The partitioned data is materialized once, because range boundaries
    may differ each time the shuffle is planned. With no keys, the whole DataFrame is treated as one group.
    """
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    if not keys:
        sliced_df = sliced_df.withColumn(_GLOBAL_KEY, lit(True))
        keys = [_GLOBAL_KEY]
    return accumulate_slices(
        materialize(sliced_df), keys, order_by, sums, maxima, totals
    ).drop(_GLOBAL_KEY)


def aggregate_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Measures | None = None,
    maxima: Measures | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add to each probe row the ``sums`` and ``maxima`` of events with the same key and an earlier ``time_col``.

    With ``inclusive``, events at the same time also count. Probes and events are unioned into one timeline per key
    to avoid joining each probe to every event. A probe with a null key or time matches no events.
    """
    sums, maxima = sums or {}, maxima or {}
    measures_df = filter_not_null(events_df, *keys, time_col).select(
        *keys,
        time_col,
        *(value.alias(f"_event_{name}") for name, value in {**sums, **maxima}.items()),
    )
    timeline_df = union_by_name(
        [
            probes_df.withColumn("_probe", lit(True)),
            measures_df.withColumn("_probe", lit(False)),
        ]
    )
    accumulated_df = accumulate(
        # Break ties by input partition ID so that many rows with the same timestamp can still be split into slices.
        timeline_df.withColumn("_origin", spark_partition_id()),
        keys,
        [
            asc_nulls_first(time_col),
            asc("_probe") if inclusive else desc("_probe"),
            "_origin",
        ],
        sums={name: col(f"_event_{name}") for name in sums},
        maxima={name: col(f"_event_{name}") for name in maxima},
    )
    return accumulated_df.filter("_probe").select(*probes_df.columns, *sums, *maxima)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_id: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` within each key, or null for the key's first row.

    ``slice_id`` must be non-decreasing when sorted by ``order_by``. Only the first and last row of each slice go
    through a per-key window; interior rows remain partitioned by slice.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    flagged_df = df.withColumn(SLICE, slice_id).withColumns(
        {
            name: lag(value).over(slice_window),
            "_opens": lag(SLICE).over(slice_window).isNull(),
            "_closes": lead(SLICE).over(slice_window).isNull(),
        }
    )
    interior_slice_id = when(~(col("_opens") | col("_closes")), col(SLICE))
    boundary_window = Window.partitionBy(*keys, interior_slice_id).orderBy(*order_by)
    previous_value = when(col("_opens"), lag(value).over(boundary_window)).otherwise(
        col(name)
    )
    return flagged_df.withColumn(name, previous_value).drop(SLICE, "_opens", "_closes")
