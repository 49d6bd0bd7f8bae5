"""Reconciliation of the rows that the scorecard silently drops or duplicates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from tallyboard.functions.numbers import or_zero, row_total
from tallyboard.functions.text import normalize_key
from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.skew import balanced_join
from tallyboard.plans.config import (
    ARCHIVED_FEED,
    CLOSED_FEED,
    DEFAULTS,
    MARKETS,
    SENT_MAIL_METRICS,
    ScorecardConfig,
)
from tallyboard.plans.facts import evaluation_channel, survey_channel
from tallyboard.plans.scorecard import CALLS_TABLE, HOURS_TABLE
from tallyboard.sources.catalog import SOURCES, Tables

USED = "used"

_FANOUT_FACTS = {
    "hours_rows": HOURS_TABLE,
    "tally_rows": "backoffice_tallies",
    "call_rows": CALLS_TABLE,
}


def _in_scored_channel(source_name: str, config: ScorecardConfig) -> Column:
    return {
        "mail_messages": col("market").isin(*MARKETS),
        "case_closures": col("feed").isin(CLOSED_FEED, ARCHIVED_FEED),
        "csat_surveys": survey_channel(config).isNotNull(),
        "evaluations": evaluation_channel(config).isNotNull(),
    }.get(source_name, lit(True))


def classify_row_outcomes(
    tables: Tables, roster: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Assign each exported row an ``outcome``: used in the scorecard, or the first reason it was dropped."""

    def classify_source_rows(name: str, df: DataFrame) -> DataFrame:
        source = SOURCES[name]
        drop_reason = (
            when(col(source.agent).isNull(), "no_agent")
            .when(col(source.date).isNull(), "no_date")
            .when(~_in_scored_channel(name, config).eqNullSafe(True), "other_channel")
        )
        return df.select(
            lit(name).alias("source_table"),
            *FILE_ORDER,
            normalize_key(source.agent).alias("login"),
            drop_reason.alias("flaw"),
        )

    roster_logins = roster.select("login", lit(USED).alias("listed")).distinct()
    joined = balanced_join(
        union_by_name(classify_source_rows(name, df) for name, df in tables.items()),
        roster_logins,
        ["login"],
        "left",
    )
    return joined.select(
        "source_table",
        *FILE_ORDER,
        coalesce("flaw", "listed", lit("unlisted_login")).alias("outcome"),
    )


def count_outcomes(tables: Tables, dropped_rows: DataFrame) -> DataFrame:
    """Count rows per source and outcome. Used rows are computed as total minus dropped to avoid another roster join."""
    total_counts = union_by_name(
        df.agg(
            lit(name).alias("source_table"),
            lit(USED).alias("outcome"),
            count("*").alias("rows"),
        )
        for name, df in tables.items()
    )
    dropped_counts = dropped_rows.groupBy("source_table", "outcome").agg(
        count("*").alias("rows")
    )
    adjustments = dropped_counts.withColumns(
        {"outcome": lit(USED), "rows": -col("rows")}
    )
    counts = (
        union_by_name([total_counts, dropped_counts, adjustments])
        .groupBy("source_table", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.filter(col("row_count") > 0)


def compute_scorecard_fanout(facts: Tables, roster: DataFrame) -> DataFrame:
    """Return agent-days that fan out to multiple scorecard rows, with row counts per input and the mail overcount.

    Fan-out is computed by multiplying row counts, without materializing the joined rows.
    """

    def select_fanout_columns(name: str, fact: DataFrame) -> DataFrame:
        indicators = [
            lit(1).alias(count_column)
            for count_column, table in _FANOUT_FACTS.items()
            if table == name
        ]
        mail_columns = (
            [row_total(SENT_MAIL_METRICS).alias("mails")]
            if name == "mail_volume"
            else []
        )
        return filter_not_null(fact, "login").select(
            *AGENT_DAY, *indicators, *mail_columns
        )

    row_counts = (
        union_by_name(select_fanout_columns(name, fact) for name, fact in facts.items())
        .groupBy(*AGENT_DAY)
        .agg(
            *(
                count(count_column).alias(count_column)
                for count_column in _FANOUT_FACTS
            ),
            or_zero(F.sum("mails")).alias("mails"),
        )
        .join(roster.groupBy("login").agg(count("*").alias("roster_rows")), "login")
    )
    fanout = math.prod(
        (greatest(count_column, lit(1)) for count_column in _FANOUT_FACTS),
        start=col("roster_rows"),
    )
    return row_counts.filter(fanout > 1).select(
        *AGENT_DAY,
        *_FANOUT_FACTS,
        "roster_rows",
        fanout.alias("scorecard_rows"),
        ((fanout - 1) * col("mails")).alias("overstated_mails"),
    )
