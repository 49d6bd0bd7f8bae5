"""Split source tables into batches by arrival time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyboard.functions.dates import timestamp_ntz_literal, truncate_to_month
from tallyboard.operators.rows import union_by_name
from tallyboard.sources.catalog import Tables

TimeBound = dt.date | str


def filter_received_between(
    df: DataFrame, start: TimeBound | None, end: TimeBound | None
) -> DataFrame:
    """Return rows received from ``start`` (inclusive) to ``end`` (exclusive). None means unbounded."""
    if start is not None:
        df = df.filter(col("received_at") >= timestamp_ntz_literal(start))
    return (
        df
        if end is None
        else df.filter(col("received_at") < timestamp_ntz_literal(end))
    )


def filter_received_before(tables: Tables, cutoff: TimeBound) -> Tables:
    """Filter each table to the rows received before ``cutoff``."""
    return {
        name: filter_received_between(df, None, cutoff) for name, df in tables.items()
    }


def iter_monthly_batches(
    tables: Tables, today: dt.date | None = None
) -> Iterator[tuple[dt.date, Tables]]:
    """Yield a ``(month, tables)`` batch for each calendar month in which rows arrived, in chronological order.

    Each month is merged only once, so months that are incomplete as of ``today`` are skipped. If ``today`` is
    None, all months are assumed to be complete.
    """
    months_df = union_by_name(
        df.select(truncate_to_month("received_at").alias("month"))
        for df in tables.values()
    ).distinct()
    for (month,) in sorted(months_df.collect()):
        next_month = (month + dt.timedelta(days=31)).replace(day=1)
        if today is None or next_month <= today:
            yield month, {
                name: filter_received_between(df, month, next_month)
                for name, df in tables.items()
            }
