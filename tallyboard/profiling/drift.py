"""Month-over-month data drift metrics, used to detect unnoticed changes in a source export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, explode, expr, lit, when

from tallyboard.functions.dates import truncate_to_month
from tallyboard.functions.numbers import or_zero, safe_divide
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.running import accumulate
from tallyboard.operators.sizing import with_shuffle_partitions
from tallyboard.operators.skew import balanced_join
from tallyboard.profiling.values import (
    NUMBERS,
    TEXT,
    ColumnSet,
    ColumnExprBuilder,
    as_number,
    as_stored,
)
from tallyboard.scratch import materialize
from tallyboard.session import run_concurrently
from tallyboard.sources.catalog import Tables

_KEYS = ["column_id", "month_start"]
_MONTHS = ("now", "before")


def _paired_counts(columns: ColumnSet, expr_builder: ColumnExprBuilder) -> DataFrame:
    """Count rows per column, month and value for that month (``now``) and the previous one (``before``) in one pass."""
    unpivoted_df = columns.values(
        expr_builder, truncate_to_month("received_at").alias("month_start")
    )
    counts_df = (
        unpivoted_df.groupBy(*_KEYS, "value")
        .count()
        .withColumn("ahead", explode(lit([0, 1])))
    )
    sum_exprs = (
        expr(f"sum(if(ahead = {offset}, count, 0)) AS {name}")
        for offset, name in enumerate(_MONTHS)
    )
    shifted_month = add_months("month_start", "ahead").alias("month_start")
    paired_df = counts_df.groupBy("column_id", shifted_month, "value").agg(*sum_exprs)
    return materialize(with_shuffle_partitions(paired_df, columns.cell_count()))


def _compare_months(
    counts_df: DataFrame, non_null_df: DataFrame, distance: Column
) -> DataFrame:
    """Compare consecutive months. ``distance`` aggregates the ``gap`` in relative frequency over ``non_null_df``."""
    has_value = col("value").isNotNull()
    monthly_df = counts_df.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(f"rows_{name}") for name in _MONTHS),
        *(
            or_zero(F.sum(when(has_value, col(name)))).alias(f"values_{name}")
            for name in _MONTHS
        ),
        count_if(has_value & (col("before") == 0)).alias("new_values"),
    )
    monthly_df = materialize(monthly_df.filter("rows_now > 0 AND rows_before > 0"))
    frequency_diff = F.abs(
        safe_divide("now", "values_now") - safe_divide("before", "values_before")
    )
    diffs_df = balanced_join(non_null_df, monthly_df, _KEYS).withColumn(
        "gap", frequency_diff
    )
    distances_df = diffs_df.groupBy(*_KEYS).agg(distance.alias("distance"))
    return monthly_df.join(distances_df, _KEYS, "left").selectExpr(
        *_KEYS,
        "(rows_now - values_now) / rows_now AS null_share",
        "(rows_before - values_before) / rows_before AS previous_null_share",
        "new_values",
        "distance",
    )


def _text_drift(tables: Tables) -> DataFrame:
    counts_df = _paired_counts(ColumnSet.of(tables, TEXT), as_stored)
    return _compare_months(
        counts_df, filter_not_null(counts_df, "value"), F.sum("gap") / 2
    )


def _numeric_drift(tables: Tables) -> DataFrame:
    counts_df = _paired_counts(ColumnSet.of(tables, NUMBERS), as_number)
    sum_columns = {name: col(name) for name in _MONTHS}
    cumulative_df = accumulate(
        filter_not_null(counts_df, "value"), _KEYS, ["value"], sums=sum_columns
    )
    return _compare_months(counts_df, cumulative_df, F.max("gap"))


def profile_drift(tables: Tables) -> DataFrame:
    """Compute drift per text or numeric column and arrival month, where the previous month also has rows.

    Returns both months' null rates, the number of ``new_values``, and a ``distance`` from 0 to 1 between the
    distributions of non-null values: total variation for text, Kolmogorov-Smirnov for numbers. Both distances are
    exact, and null if either month has only nulls.
    """
    columns = ColumnSet.of(tables)
    return columns.named(
        union_by_name(
            run_concurrently(
                columns.spark,
                lambda: _text_drift(tables),
                lambda: _numeric_drift(tables),
            )
        )
    )
