"""Fact table with one row per login and day, whose metrics can be summed without the scorecard's row fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyboard.functions.numbers import parse_count, row_total
from tallyboard.operators.aggregate import AGENT_DAY, daily_contributions, sum_by_keys
from tallyboard.operators.rows import drop_inactive_rows, fill_zero, union_by_name
from tallyboard.plans import calls, facts
from tallyboard.plans.config import (
    DEFAULTS,
    SENT_MAIL_COUNTS,
    SENT_MAIL_METRICS,
    ScorecardConfig,
)
from tallyboard.sources import catalog
from tallyboard.sources.catalog import Tables

AGENT_DAY_SOURCES = (
    catalog.ROSTER,
    catalog.TALLY_BA,
    *catalog.MANUAL_SHEETS,
    catalog.MAIL_MESSAGES,
    catalog.CALL_REPORT_ROWS,
)
WORK_KINDS = ("mails", "calls", "tallies")


def agent_day_facts(sources: Tables, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Aggregate hours, work counts (mails, calls, tallies) and their total ``items`` per login and active day.

    Duplicate source rows are summed, but duplicate roster rows have no effect. Logins missing from the roster are
    kept with a null team. All sources are unioned into a single aggregation.
    """
    roster = facts.agent_roster(sources["roster"])
    hours = facts.production_hours(
        sources["attendance"], roster.select("agent", "login").distinct(), config
    )
    mails = daily_contributions(sources, SENT_MAIL_COUNTS)
    tallies = daily_contributions(sources, config.tally_counts, config.date_formats)
    handled_calls = calls.select_latest_block_cells(
        sources["call_report_rows"], [config.handled_title], config
    )
    contributions = union_by_name(
        [
            hours.select(*AGENT_DAY, row_total(catalog.HOUR_COLUMNS).alias("hours")),
            mails.select(*AGENT_DAY, row_total(SENT_MAIL_METRICS).alias("mails")),
            handled_calls.select(*AGENT_DAY, parse_count("cell_text").alias("calls")),
            tallies.select(
                *AGENT_DAY,
                row_total(spec.metric for spec in config.tally_counts).alias("tallies"),
            ),
            facts.manual_tallies(sources["tally_bo"], config).withColumnRenamed(
                "bat_bo", "tallies"
            ),
        ]
    )
    metric_cols = ["hours", *WORK_KINDS]
    daily_totals = drop_inactive_rows(
        fill_zero(sum_by_keys(contributions, AGENT_DAY), metric_cols), metric_cols
    )
    return daily_totals.join(facts.login_teams(roster), "login", "left").select(
        *AGENT_DAY, "equipe", *metric_cols, row_total(WORK_KINDS).alias("items")
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example duplicate if ``keys`` do not uniquely identify each row."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"The key {list(keys)} is not unique: {duplicate.asDict()}")
