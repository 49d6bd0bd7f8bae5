"""Pairwise association strength between the numeric, temporal and string columns of a table.

Numeric and temporal columns are binned by decile. Every distinct string is a separate level, however rare, so
contingency tables can be as large as the input; they are only ever aggregated and joined.

The largest involve a table's lead column, the one with the highest cardinality. These are never materialized or
shuffled: rows are repartitioned once by the lead column, and each task cross-tabulates its levels against all
other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    nvl2,
    percentile_approx,
    posexplode,
    rint,
    sort_array,
    sqrt,
    xxhash64,
)

from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import safe_divide
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.sizing import with_shuffle_partitions, task_count_for_rows
from tallyboard.operators.skew import KEY, ROWS, balanced_join, find_hot_keys, pack_keys
from tallyboard.profiling.values import (
    NUMBERS,
    TEXT,
    TIMES,
    ColumnSet,
    ColumnExprBuilder,
    SourceColumn,
    as_number,
    as_seconds,
)
from tallyboard.scratch import materialize
from tallyboard.session import run_concurrently
from tallyboard.sources.catalog import Tables

_DECILES = [step / 10 for step in range(1, 10)]
_DECILE_ACCURACY = 1000

_LEAD_LEVEL = ["lead", "x"]


def _to_numeric(column: SourceColumn) -> Column:
    return (
        as_seconds(column).cast("double")
        if isinstance(column.data_type, TIMES)
        else as_number(column)
    )


def _compute_deciles(tables: Tables) -> dict[int, list[float]]:
    numeric_values = filter_not_null(
        ColumnSet.of(tables, NUMBERS + TIMES).values(_to_numeric), "value"
    )
    bounds = array_distinct(percentile_approx("value", _DECILES, _DECILE_ACCURACY))
    return dict(numeric_values.groupBy("column_id").agg(bounds).collect())


def _select_lead_columns(columns: ColumnSet) -> list[SourceColumn]:
    """Select each table's string column with the highest approximate cardinality.

    Falls back to the table's first column. The choice only affects performance.
    """
    text_cols = ColumnSet.of(columns.tables, TEXT)
    cardinality = dict(
        text_cols.aggregated(
            lambda c: {"levels": approx_count_distinct(as_column(c.name))}
        ).collect()
    )
    return [
        max(table_cols, key=lambda c: cardinality.get(c.column_id, 0))
        for _, table_cols in columns.by_table()
    ]


def _cells(
    columns: ColumnSet,
    to_level: ColumnExprBuilder,
    lead_cols: list[SourceColumn],
    size: int,
) -> DataFrame:
    """Return each pair's contingency table cells: the count ``rows``, level ``y`` and marginal total ``x_total``."""
    encoded = union_by_name(
        df.select(
            lit(lead_index).alias("lead"),
            to_level(lead).alias("x"),
            array(*(to_level(c) for c in table_cols if c != lead))
            .cast("array<bigint>")
            .alias("others"),
        )
        for lead_index, (lead, (df, table_cols)) in enumerate(
            zip(lead_cols, columns.by_table())
        )
    )
    pair_ids = lit(
        [
            [pair_id for pair_id, pair in enumerate(columns.pairs()) if lead in pair]
            for lead in lead_cols
        ]
    )
    pair_id = get(get(pair_ids.cast("array<array<int>>"), "lead"), "place").alias(
        "pair_id"
    )

    def cross_tabulate(df: DataFrame, x_col: str) -> DataFrame:
        exploded = df.select("*", posexplode("others").alias("place", "y")).drop(
            "others"
        )
        return (
            exploded.groupBy(exploded.columns)
            .agg(count("*").alias("rows"))
            .select(pair_id, x_col, "y", "rows")
        )

    counts = columns.pair_counts(to_level, without=lead_cols)
    level_counts = encoded.groupBy(*_LEAD_LEVEL).agg(array(count("*")).alias(ROWS))
    if (
        hot_keys := find_hot_keys(
            with_shuffle_partitions(pack_keys(level_counts, _LEAD_LEVEL), size)
        )
    ) is not None:
        # Hot keys have too many rows for one task, so aggregate them like the non-lead column pairs.
        hot_keys = hot_keys.select(f"{KEY}.*")
        counts = union_by_name(
            [
                counts,
                cross_tabulate(
                    balanced_join(encoded, hot_keys, _LEAD_LEVEL, "left_semi"), "x"
                ),
            ]
        )
        encoded = balanced_join(encoded, hot_keys, _LEAD_LEVEL, "left_anti")
    counts = materialize(with_shuffle_partitions(counts, size))
    x_totals = counts.groupBy("pair_id", "x").agg(F.sum("rows").alias("x_total"))
    partitioned = encoded.repartition(
        task_count_for_rows(columns.spark, size), *_LEAD_LEVEL
    ).withColumn("x_total", count("*").over(Window.partitionBy(*_LEAD_LEVEL)))
    return union_by_name(
        [
            balanced_join(counts, x_totals, ["pair_id", "x"]).drop("x"),
            cross_tabulate(partitioned, "x_total"),
        ]
    )


def _cramers_v(cells: DataFrame) -> DataFrame:
    """Compute Cramér's V for each column pair, with Bergsma's small-sample bias correction."""
    observed = col("rows").cast("double")
    y_marginals = cells.groupBy("pair_id", "y").agg(
        F.sum(observed).alias("y_total"),
        (F.sum(observed * observed / col("x_total")) / F.sum(observed)).alias("term"),
        F.sum(observed / col("x_total")).alias("x_shares"),
    )
    totals = y_marginals.groupBy("pair_id").agg(
        (F.sum("term") - 1).alias("phi_squared"),
        (F.sum("y_total") - 1).alias("spare_rows"),
        (count("*") - 1.0).alias("y_freedom"),
        # The shares of each x level sum to 1, so their total is the number of x levels.
        (rint(F.sum("x_shares")) - 1).alias("x_freedom"),
    )
    x_dof = col("x_freedom")
    y_dof = col("y_freedom")
    phi2 = greatest(
        col("phi_squared") - safe_divide(x_dof * y_dof, "spare_rows"), lit(0.0)
    )
    max_phi2 = least(
        *(dof - safe_divide(dof * dof, "spare_rows") for dof in (x_dof, y_dof))
    )
    return totals.filter(max_phi2 > 0).select(
        "pair_id", least(sqrt(phi2 / max_phi2), lit(1.0)).alias("strength")
    )


def compute_associations(tables: Tables) -> DataFrame:
    """Compute the association ``strength`` (0 to 1) for each pair of non-constant columns in a table.

    Null is treated as a separate level.
    """
    columns = ColumnSet.of(tables, TEXT + NUMBERS + TIMES)
    deciles, lead_cols, size = run_concurrently(
        columns.spark,
        lambda: _compute_deciles(tables),
        lambda: _select_lead_columns(columns),
        columns.cell_count,
    )

    def to_level(column: SourceColumn) -> Column:
        if isinstance(column.data_type, TEXT):
            return xxhash64(as_column(column.name))
        value = _to_numeric(column)
        bounds_with_value = array_append(
            lit(deciles.get(column.column_id, [0.0])), value
        )
        return nvl2(
            value, array_position(sort_array(bounds_with_value), value), lit(-1)
        )

    strengths = materialize(
        with_shuffle_partitions(
            _cramers_v(_cells(columns, to_level, lead_cols, size)), size
        )
    )
    return columns.pair_catalog().join(strengths, "pair_id").drop("pair_id")
