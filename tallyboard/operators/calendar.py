"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, explode, lit, sequence

from tallyboard.operators.rows import fill_zero


def fill_calendar(
    df: DataFrame, keys: Sequence[str], date_col: str = "work_date"
) -> DataFrame:
    """Add the missing dates between each key's first and last date, filling nulls in the metric columns with 0."""
    date_ranges = df.groupBy(*keys).agg(
        F.min(date_col).alias("_first"),
        datediff(F.max(date_col), F.min(date_col)).alias("_span"),
    )
    date_spine = date_ranges.withColumn(
        "_offset", explode(sequence(lit(0), "_span"))
    ).select(*keys, date_add("_first", "_offset").alias(date_col))
    metric_cols = [name for name in df.columns if name not in (*keys, date_col)]
    return fill_zero(date_spine.join(df, [*keys, date_col], "left"), metric_cols)
