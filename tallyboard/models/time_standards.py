"""Estimate the handling time, in hours, per mail, call and tallied item."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tallyboard.analytics.agent_days import WORK_KINDS
from tallyboard.functions.numbers import or_zero, row_total
from tallyboard.scratch import materialize_with_metrics

# Terms are treated as linearly dependent when their normalized Gram matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-12


def _solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> list[float] | None:
    """Solve the normal equations, returning None if the solution is not unique."""
    norms = np.sqrt(np.diag(xtx))
    if not norms.all():
        return None
    normalized = xtx / np.outer(norms, norms)
    if np.linalg.eigvalsh(normalized)[0] < RANK_TOLERANCE:
        return None
    return (np.linalg.solve(normalized, xty / norms) / norms).tolist()


def fit_time_standards(
    agent_days: DataFrame, terms: Sequence[str] = WORK_KINDS
) -> DataFrame:
    """Fit hours per unit of each kind of work by least squares, without an intercept, on days with positive hours.

    The coefficients and RMSE are null when the terms are collinear. One pass sums the cross
    products and another the squared residuals.
    """
    worked_days = agent_days.filter(col("hours") > 0).select(
        *(col(name).cast("double") for name in (*terms, "hours"))
    )
    worked_days, sums = materialize_with_metrics(
        worked_days,
        **{
            f"{a}_{b}": or_zero(F.sum(col(a) * col(b)))
            for a in terms
            for b in (*terms, "hours")
        },
    )
    solution = _solve_normal_equations(
        np.array([[sums[f"{a}_{b}"] for b in terms] for a in terms]),
        np.array([sums[f"{a}_hours"] for a in terms]),
    )
    weights = {
        term: lit(value).cast("double")
        for term, value in zip(terms, solution or [None] * len(terms))
    }
    residual = col("hours") - row_total(
        col(term) * weight for term, weight in weights.items()
    )
    fit_stats = worked_days.agg(
        count("*").alias("rows_used"),
        when(lit(solution is not None), sqrt(avg(residual * residual))).alias("rmse"),
    )
    rows = (
        struct(lit(term).alias("term"), weight.alias("coefficient"))
        for term, weight in weights.items()
    )
    return fit_stats.select(inline(array(*rows)), "rows_used", "rmse")
