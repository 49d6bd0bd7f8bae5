"""Case lifecycle reports: agent handoffs, time to close, backlog and duplicate chains."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

from tallyboard.analytics.mails import filter_case_mails
from tallyboard.functions.dates import (
    truncate_to_day,
    seconds_between,
    time_bucket,
    truncate_to_week,
)
from tallyboard.functions.numbers import nan_as_null
from tallyboard.functions.sketches import approx_percentiles, explode_percentiles
from tallyboard.functions.text import normalize_key, trim_label
from tallyboard.operators.calendar import fill_calendar
from tallyboard.operators.graphs import find_chain_roots, page_rank
from tallyboard.operators.rows import filter_equals, filter_not_null, union_by_name
from tallyboard.operators.running import accumulate, with_previous
from tallyboard.operators.skew import balanced_join
from tallyboard.plans.config import (
    AUTOMATIC_LOGIN,
    CASE_STATUSES,
    CLOSED_FEED,
    PLACEHOLDER_CASE,
)
from tallyboard.scratch import materialize, materialize_with_metrics

CASE_ID_COLUMN = "numero_requete"
AGED_AFTER_DAYS = 7
CLOSING_TIME_PERCENTILES = (50, 90, 99)


def filter_valid_closures(closures: DataFrame) -> DataFrame:
    """Keep closure events that have a case number and a timestamp, excluding archive events."""
    return filter_not_null(
        filter_equals(closures, "feed", CLOSED_FEED), CASE_ID_COLUMN, "date_fermeture"
    )


def build_case_lifetimes(mails: DataFrame, closures: DataFrame) -> DataFrame:
    """Summarize each mail case: mail and author counts, first mail time, and distinct closures at or after it."""
    opened_cases = materialize(
        filter_not_null(mails, CASE_ID_COLUMN, "date_message")
        .groupBy(CASE_ID_COLUMN)
        .agg(
            count("*").alias("mails"),
            count_distinct(normalize_key("cree_par")).alias("logins"),
            F.min("date_message").alias("opened_at"),
        )
    )
    matched_closures = balanced_join(
        filter_valid_closures(closures).select(CASE_ID_COLUMN, "date_fermeture"),
        opened_cases,
        [CASE_ID_COLUMN],
    )
    closure_time = when(
        col("date_fermeture") >= col("opened_at"), col("date_fermeture")
    )
    return (
        union_by_name([opened_cases, matched_closures])
        .groupBy(CASE_ID_COLUMN)
        .agg(
            *(F.max(name).alias(name) for name in ("mails", "logins", "opened_at")),
            count_distinct(closure_time).alias("closings"),
            F.min(closure_time).alias("closed_at"),
        )
        .withColumn(
            "seconds_to_close",
            floor(seconds_between("opened_at", "closed_at")).cast("long"),
        )
    )


def build_case_timeline(
    mails: DataFrame, closures: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Extend :func:`build_case_lifetimes` with each case's resolution rate from customer surveys."""
    resolution_rates = surveys.groupBy(CASE_ID_COLUMN).agg(
        avg(nan_as_null("q1_resolution")).alias("mean_resolution")
    )
    return build_case_lifetimes(mails, closures).join(
        resolution_rates, CASE_ID_COLUMN, "left"
    )


def compute_case_backlog(
    lifetimes: DataFrame, aged_after_days: int = AGED_AFTER_DAYS
) -> DataFrame:
    """Compute daily counts of opened and closed cases, the backlog and the aged backlog.

    Each case changes the counts on at most four days, so backlogs are computed as running totals of those deltas.
    This avoids exploding each case into one row per day it stays open.
    """
    opened_date = truncate_to_day("opened_at")
    closed_date = truncate_to_day("closed_at")
    aged_date = date_add(opened_date, aged_after_days)
    becomes_aged = closed_date.isNull() | (closed_date > aged_date)
    event_dates = {
        "cases_opened": opened_date,
        "cases_closed": closed_date,
        "aged": when(becomes_aged, aged_date),
        "aged_closed": when(becomes_aged, closed_date),
    }
    daily_counts = (
        lifetimes.select(
            posexplode(array(*event_dates.values())).alias("change", "work_date")
        )
        .filter(col("work_date").isNotNull())
        .groupBy("work_date")
        .agg(
            *(
                count_if(col("change") == index).alias(name)
                for index, name in enumerate(event_dates)
            )
        )
    )
    backlog_deltas = {
        "backlog": col("cases_opened") - col("cases_closed"),
        "aged_backlog": col("aged") - col("aged_closed"),
    }
    last_event = F.max(
        when(col("cases_opened") + col("cases_closed") > 0, col("work_date"))
    )
    daily_counts, metrics = materialize_with_metrics(
        daily_counts, last_event=last_event.cast("string")
    )
    calendar = fill_calendar(
        daily_counts.filter(
            col("work_date") <= truncate_to_day(lit(metrics["last_event"]))
        ),
        [],
    )
    return accumulate(calendar, [], ["work_date"], sums=backlog_deltas).drop(
        "aged", "aged_closed"
    )


def estimate_closing_time_percentiles(
    lifetimes: DataFrame, percentiles: Sequence[int] = CLOSING_TIME_PERCENTILES
) -> DataFrame:
    """Estimate time-to-close percentiles in seconds, grouped by the week each case was opened."""
    return (
        filter_not_null(lifetimes, "seconds_to_close")
        .groupBy(truncate_to_week("opened_at").alias("week_start"))
        .agg(
            count("*").alias("case_count"),
            approx_percentiles(col("seconds_to_close"), percentiles).alias("all"),
        )
        .select("*", explode_percentiles(col("all"), percentiles))
        .select(
            "week_start",
            "percent_point",
            "case_count",
            col("estimate").alias("estimate_seconds"),
        )
    )


def resolve_duplicate_case_roots(closures: DataFrame) -> DataFrame:
    """Resolve each case closed as a duplicate to the root of its parent chain, or null if the chain has a cycle."""
    parent_links = filter_not_null(
        filter_equals(closures, "feed", CLOSED_FEED), CASE_ID_COLUMN, "requete_parente"
    )
    parents = (
        parent_links.filter(trim_label("statut") == CASE_STATUSES["doublon"])
        .groupBy(col(CASE_ID_COLUMN).alias("node"))
        .agg(F.min("requete_parente").alias("parent"))
    )
    roots = find_chain_roots(materialize(parents)).select(
        "node", "parent", "root", col("hops").cast("int")
    )
    return roots.toDF(CASE_ID_COLUMN, "parent_case", "root_case", "hops")


def _with_previous_mail(mails: DataFrame) -> DataFrame:
    """Deduplicate mails and add a ``previous`` struct with the timestamp and login of the case's preceding mail.

    Mails are bucketed by hour so that a large case does not have to fit in a single task.
    """
    order_cols = ["date_message", "login"]
    hour_bucket = time_bucket("date_message", dt.timedelta(hours=1))
    return with_previous(
        mails.select(CASE_ID_COLUMN, *order_cols).distinct(),
        [CASE_ID_COLUMN],
        order_cols,
        hour_bucket,
        struct(*order_cols),
        "previous",
    )


def aggregate_agent_handoffs(mails: DataFrame) -> DataFrame:
    """Compute the handoff count and mean wait time for each pair of agents.

    A handoff occurs when a case's next mail comes from a different agent. Automatic acknowledgements and mails with
    a missing or placeholder case number are excluded.
    """
    agent_mails = filter_case_mails(
        mails.filter(col(CASE_ID_COLUMN) != PLACEHOLDER_CASE)
    ).filter(col("login") != AUTOMATIC_LOGIN)
    wait_seconds = seconds_between(col("previous.date_message"), "date_message").cast(
        "double"
    )
    return (
        _with_previous_mail(agent_mails)
        .filter(col("previous.login") != col("login"))
        .groupBy(
            col("previous.login").alias("from_login"), col("login").alias("to_login")
        )
        .agg(
            count("*").alias("handoffs"),
            count_distinct(CASE_ID_COLUMN).alias("case_count"),
            avg(wait_seconds).alias("mean_wait_seconds"),
        )
    )


def compute_handoff_pagerank(handoffs: DataFrame) -> DataFrame:
    """Compute PageRank on the handoff graph. Agents that cases tend to end up with score highest."""
    edges = handoffs.select("from_login", "to_login", "handoffs").toDF(
        "source", "target", "weight"
    )
    return page_rank(edges).toDF("login", "score", "handoffs_in", "handoffs_out")
