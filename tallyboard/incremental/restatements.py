"""Detect restatements of published metrics caused by late-arriving data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyboard.operators.aggregate import AGENT_DAY

_COMPARED_COLUMNS = ("total", "fermee")


def find_restated_closures(
    before_df: DataFrame, after_df: DataFrame, published_until: dt.date
) -> DataFrame:
    """Return the agent-days before ``published_until`` that are new in ``after_df`` or whose closed-case total changed."""

    def select_published_metrics(df: DataFrame, suffix: str) -> DataFrame:
        metric_columns = (
            col(name).alias(f"{name}_{suffix}") for name in _COMPARED_COLUMNS
        )
        return df.filter(col("work_date") < lit(published_until)).select(
            *AGENT_DAY, *metric_columns
        )

    return (
        select_published_metrics(after_df, "after")
        .join(select_published_metrics(before_df, "before"), list(AGENT_DAY), "left")
        .filter(~col("total_before").eqNullSafe(col("total_after")))
        .select(
            *AGENT_DAY,
            when(col("total_before").isNull(), "added")
            .otherwise("changed")
            .alias("change_kind"),
            *(
                f"{name}_{suffix}"
                for name in _COMPARED_COLUMNS
                for suffix in ("before", "after")
            ),
        )
    )
