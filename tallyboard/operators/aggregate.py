"""Per-agent, per-day aggregates. Rows with a null grouping key are excluded."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from tallyboard.functions.dates import MONTH_FIRST
from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import any_of, nan_as_null, or_zero
from tallyboard.functions.text import normalize_key
from tallyboard.operators.columns import select_columns, parse_work_date
from tallyboard.operators.rows import filter_not_null, union_by_name

AGENT_DAY = ("work_date", "login")


@dataclass(frozen=True)
class DailyCount:
    """Specification of a count metric per agent and day.

    ``counted`` is the column whose non-null values are counted; ``only`` is a (column, value) pair that filters
    the table to one feed.
    """

    metric: str
    table: str
    date: str
    agent: str
    counted: str
    only: tuple[str, str] | None = None

    def selector(self) -> Column:
        """Return a predicate matching the rows of this metric's feed."""
        return as_column(self.only[0]) == self.only[1] if self.only else lit(True)


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return filter_not_null(df, *keys).groupBy(*map(as_column, keys))


def _non_null_indicator(column: str) -> Column:
    return as_column(column).isNotNull().cast("long")


def with_agent_day(
    df: DataFrame, date_col: str, agent_col: str, formats: Sequence[str] = MONTH_FIRST
) -> DataFrame:
    """Add ``work_date`` and a normalized ``login``, so that variants of the same login group together."""
    return df.withColumns(
        {
            "work_date": parse_work_date(df, date_col, formats),
            "login": normalize_key(agent_col),
        }
    )


def count_by_keys(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Count a column's non-null values per key, including duplicates."""
    return _group_by_non_null_keys(df, keys).agg(
        count(as_column(column)).alias(output_col)
    )


def daily_metric(
    df: DataFrame,
    date_col: str,
    agent_col: str,
    count_col: str,
    metric: str,
    formats: Sequence[str] = MONTH_FIRST,
) -> DataFrame:
    """Count a column's non-null values per ``work_date`` and ``login``."""
    return count_by_keys(
        with_agent_day(df, date_col, agent_col, formats), AGENT_DAY, count_col, metric
    )


def daily_contributions(
    tables: Mapping[str, DataFrame],
    specs: Sequence[DailyCount],
    formats: Mapping[str, Sequence[str]] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's contribution to each metric: 1, 0 if its counted value is null, or null for another feed.

    Metrics with the same table, date and agent columns share one scan. Columns in ``keep`` are passed through.
    """
    specs_by_scan = defaultdict(list)
    for spec in specs:
        specs_by_scan[spec.table, spec.date, spec.agent].append(spec)

    def build_contributions(table: str, date_col: str, agent_col: str) -> DataFrame:
        scan_specs = specs_by_scan[table, date_col, agent_col]
        filtered = tables[table].filter(any_of(spec.selector() for spec in scan_specs))
        return with_agent_day(
            filtered, date_col, agent_col, (formats or {}).get(table, MONTH_FIRST)
        ).select(
            *AGENT_DAY,
            *keep,
            *(
                when(spec.selector(), _non_null_indicator(spec.counted)).alias(
                    spec.metric
                )
                for spec in scan_specs
            ),
        )

    return union_by_name(build_contributions(*scan) for scan in specs_by_scan)


def daily_metrics(
    tables: Mapping[str, DataFrame],
    specs: Sequence[DailyCount],
    formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compute one daily count column per metric in a single shuffle. A metric is null where its source has no row."""
    summed = sum_by_keys(daily_contributions(tables, specs, formats), AGENT_DAY)
    return select_columns(summed, [*AGENT_DAY, *(spec.metric for spec in specs)])


def _sum_per_channel(
    df: DataFrame,
    keys: Sequence[str],
    channel_col: str,
    terms: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    channels = sorted({channel for channel, _ in terms.values()})
    return _group_by_non_null_keys(
        df.filter(as_column(channel_col).isin(channels)), keys
    ).agg(
        *(
            F.sum(when(as_column(channel_col) == channel, term)).alias(name)
            for name, (channel, term) in terms.items()
        )
    )


def sum_by_channel(
    df: DataFrame,
    keys: Sequence[str],
    channel_col: str,
    spec: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Sum scores per channel; ``spec`` maps a channel to its {output: input column}.

    A channel with rows but no scores gives 0, and a channel without rows gives null.
    """
    terms = {
        name: (channel, or_zero(nan_as_null(column)))
        for channel, outputs in spec.items()
        for name, column in outputs.items()
    }
    return _sum_per_channel(df, keys, channel_col, terms)


def count_sum_by_channel(
    df: DataFrame,
    keys: Sequence[str],
    channel_col: str,
    count_col: str,
    sum_col: str,
    spec: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Count one column and sum another per channel; ``spec`` maps a channel to the two output names.

    Each aggregate ignores nulls independently. Both are null for a channel without rows.
    """
    terms = {}
    for channel, (count_name, sum_name) in spec.items():
        terms[count_name] = (channel, _non_null_indicator(count_col))
        terms[sum_name] = (channel, or_zero(nan_as_null(sum_col)))
    return _sum_per_channel(df, keys, channel_col, terms)


def pivot_status_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    statuses: Mapping[str, str],
    total_col: str = "total",
) -> DataFrame:
    """Count rows per status; ``statuses`` maps an output column to its status. The total includes unlisted statuses."""
    return _group_by_non_null_keys(df, keys).agg(
        *(
            count_if(as_column(column) == status).alias(name)
            for name, status in statuses.items()
        ),
        count("*").alias(total_col),
    )


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, for example to merge partial counts."""
    return _group_by_non_null_keys(df, keys).agg(
        *(F.sum(as_column(name)).alias(name) for name in df.columns if name not in keys)
    )
