"""Sorting, previews and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyboard.functions.names import as_column
from tallyboard.operators.columns import select_columns
from tallyboard.operators.joins import join_null_safe
from tallyboard.operators.running import accumulate

FILE_ORDER = ("src_file", "src_row")


def ascending(keys: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark's default puts them first."""
    return [as_column(key).asc_nulls_last() for key in keys]


def _descending(keys: Sequence[str]) -> list[Column]:
    return [as_column(key).desc_nulls_first() for key in keys]


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls last."""
    return df.orderBy(*ascending(keys))


def top_k(
    df: DataFrame, keys: Sequence[str], k: int, position: str | None = None
) -> DataFrame:
    """Return the first ``k`` rows by ``keys``, numbered from 1 in a leading ``position`` column if one is given."""
    top_rows = sort_rows(df, keys).limit(k)
    if position is None:
        return top_rows
    return top_rows.select(
        F.row_number().over(Window.orderBy(*ascending(keys))).alias(position), "*"
    )


def head_rows(
    df: DataFrame, order_by: Sequence[str] = FILE_ORDER, n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows, in file order by default."""
    return top_k(df, order_by, n)


def tail_rows(
    df: DataFrame, order_by: Sequence[str] = FILE_ORDER, n: int = 5
) -> DataFrame:
    """Return the last ``n`` rows sorted ascending, in file order by default."""
    return sort_rows(df.orderBy(*_descending(order_by)).limit(n), order_by)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    position: str,
) -> DataFrame:
    """Return each group's first ``k`` rows, numbered from 1.

    Spark applies the limit in every input partition before the shuffle, so this is efficient even for large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(col(position) <= k)


def rank_table(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """For each key and distinct ``order_by`` value, count the rows ``below`` it, ``tied`` and in total (``ranked``).

    Ties are aggregated before sorting, so even a heavily skewed value adds only one row to the sort.
    """
    tie_count = F.sum(weight_col) if weight_col else count("*")
    value_counts = df.groupBy(*keys, *order_by).agg(tie_count.alias("tied"))
    cumulative = accumulate(
        value_counts,
        keys,
        ascending(order_by),
        sums={"below": col("tied")},
        totals={"ranked": col("tied")},
    )
    return cumulative.withColumn("below", col("below") - col("tied"))


def with_sort_position(
    df: DataFrame, order_by: Sequence[str], output_col: str = "sort_position"
) -> DataFrame:
    """Add each row's 1-based rank in :func:`sort_rows` order; ties share a rank and leave gaps, as in SQL ``RANK``."""
    ranks = rank_table(df, [], order_by).select(
        *order_by, (col("below") + 1).alias(output_col)
    )
    return select_columns(
        join_null_safe(df, ranks, order_by), [*df.columns, output_col]
    )
