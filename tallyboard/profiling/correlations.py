"""Pearson and Spearman correlations between the numeric columns of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from tallyboard.functions.numbers import or_zero
from tallyboard.operators.rows import filter_equals, filter_not_null
from tallyboard.operators.running import accumulate
from tallyboard.operators.skew import balanced_join
from tallyboard.profiling.values import NUMBERS, ColumnSet, as_number
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import Tables

_SIDES = ("x", "y")


def _centred_marginals(joint_counts: DataFrame) -> DataFrame:
    """Compute the mean-centred value and mean-centred average rank for each pair, side and value."""
    freq = col("rows")
    marginals = (
        joint_counts.unpivot(["pair_id", "rows"], list(_SIDES), "side", "value")
        .groupBy("pair_id", "side", "value")
        .agg(F.sum(freq).alias("rows"))
    )
    cumulative = accumulate(
        marginals,
        ["pair_id", "side"],
        ["value"],
        sums={"up_to": freq},
        totals={"n": freq, "sum": freq * col("value")},
    )
    return cumulative.select(
        "pair_id",
        "side",
        "value",
        (col("value") - col("sum") / col("n")).alias("offset"),
        (col("up_to") - (freq + col("n")) / 2).alias("rank"),
    )


def _correlation(measure: str) -> Column:
    x = col(f"x_{measure}")
    y = col(f"y_{measure}")
    freq = col("rows")
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return when(
        has_variance,
        try_divide(
            F.sum(freq * x * y), sqrt(F.sum(freq * x * x)) * sqrt(F.sum(freq * y * y))
        ),
    )


def pair_correlations(pair_counts: DataFrame) -> DataFrame:
    """Compute :func:`correlations` from precomputed ``rows`` counts per ``pair_id``, ``x`` and ``y``."""
    joint_counts = materialize(filter_not_null(pair_counts, *_SIDES))
    marginals = _centred_marginals(joint_counts)
    for side in _SIDES:
        side_marginals = filter_equals(marginals, "side", side).drop("side")
        renamed = side_marginals.toDF("pair_id", side, f"{side}_offset", f"{side}_rank")
        joint_counts = balanced_join(joint_counts, renamed, ["pair_id", side])
    return joint_counts.groupBy("pair_id").agg(
        F.sum("rows").alias("pair_count"),
        _correlation("offset").alias("pearson"),
        _correlation("rank").alias("spearman"),
    )


def correlations(tables: Tables) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of numeric columns in each table.

    Only rows where both values are non-null are used and ranked. Ties get their average rank.
    The correlation is null if either column is constant.
    """
    columns = ColumnSet.of(tables, NUMBERS)
    results = columns.pair_catalog().join(
        pair_correlations(columns.pair_counts(as_number)), "pair_id", "left"
    )
    return results.drop("pair_id").withColumn("pair_count", or_zero("pair_count"))
