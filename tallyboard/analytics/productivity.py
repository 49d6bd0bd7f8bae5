"""Agent and team productivity reports, comparing work completed with hours worked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    grouping,
    lag,
    row_number,
    unix_date,
    when,
)

from tallyboard.functions.dates import MONTH_FIRST, truncate_to_month, normalize_date
from tallyboard.functions.numbers import or_zero, safe_divide, row_total
from tallyboard.functions.text import normalize_key
from tallyboard.operators.aggregate import AGENT_DAY, sum_by_keys
from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.ordering import rank_table
from tallyboard.operators.rows import filter_not_null
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize
from tallyboard.session import map_concurrently
from tallyboard.sources.catalog import HOUR_COLUMNS

ROLLING_WINDOW_DAYS = (7, 28)


def grouping_level_name() -> Column:
    """Return an aggregate expression that labels each row's grouping set over ``equipe`` and ``month_start``."""
    by_team = grouping("equipe") == 0
    by_month = grouping("month_start") == 0
    return (
        when(by_team & by_month, "team_month")
        .when(by_team, "team")
        .when(by_month, "month")
        .otherwise("all")
    )


def _aggregate_agent_months(agent_days: DataFrame) -> DataFrame:
    return agent_days.groupBy(
        truncate_to_month("work_date").alias("month_start"), "login", "equipe"
    ).agg(F.sum("hours").alias("hours"), F.sum("items").alias("items"))


def find_attendance_activity_gaps(agent_days: DataFrame) -> DataFrame:
    """Find agent-days with hours but no recorded activity, or activity but no hours."""
    has_hours = col("hours") > 0
    has_activity = col("items") > 0
    gap_type = when(has_hours, "no_activity").otherwise("no_hours")
    return agent_days.filter(has_hours != has_activity).select(
        *AGENT_DAY, "equipe", gap_type.alias("gap"), "hours", "items"
    )


def build_team_rollup(agent_days: DataFrame) -> DataFrame:
    """Aggregate agent counts, hours and items by team and month, with subtotals and a grand total."""
    totals = (
        _aggregate_agent_months(agent_days)
        .cube("equipe", "month_start")
        .agg(
            grouping_level_name().alias("level_name"),
            count_distinct("login").alias("agents"),
            F.sum("hours").alias("hours"),
            F.sum("items").alias("items"),
        )
    )
    return totals.select(
        "level_name",
        "equipe",
        "month_start",
        "agents",
        "hours",
        "items",
        safe_divide("items", "hours").alias("items_per_hour"),
    )


def build_team_leaderboard(agent_days: DataFrame) -> DataFrame:
    """Compute each agent's monthly items per hour, rank within the team and percentile rank among all agents."""
    agent_months = _aggregate_agent_months(
        filter_not_null(agent_days, "equipe")
    ).filter(col("hours") > 0)
    monthly_rates = materialize(
        agent_months.withColumn("items_per_hour", col("items") / col("hours"))
    )
    below_count = col("below")
    tie_count = col("tied")
    total_count = col("ranked")
    rank_exprs = {
        ("month_start", "equipe"): (total_count - below_count - tie_count + 1).alias(
            "team_rank"
        ),
        ("month_start",): or_zero(safe_divide(below_count, total_count - 1)).alias(
            "overall_percentile"
        ),
    }
    rank_tables = map_concurrently(
        monthly_rates.sparkSession,
        lambda group_keys: rank_table(monthly_rates, group_keys, ["items_per_hour"]),
        rank_exprs,
    )
    leaderboard = monthly_rates
    for (group_keys, rank_expr), ranks in zip(rank_exprs.items(), rank_tables):
        join_keys = [*group_keys, "items_per_hour"]
        leaderboard = balanced_join(
            leaderboard, ranks.select(*join_keys, rank_expr), join_keys
        )
    return leaderboard.select(*monthly_rates.columns, "team_rank", "overall_percentile")


def compute_rolling_productivity(
    agent_days: DataFrame, window_days: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute hours, items and items per hour over trailing calendar-day windows ending on each row's date."""
    metric_cols = []
    for days in window_days:
        trailing_window = (
            Window.partitionBy("login").orderBy("_day_no").rangeBetween(1 - days, 0)
        )
        hours = F.sum("hours").over(trailing_window)
        items = F.sum("items").over(trailing_window)
        metric_cols += [
            hours.alias(f"hours_{days}d"),
            items.alias(f"items_{days}d"),
            safe_divide(items, hours).alias(f"rate_{days}d"),
        ]
    return agent_days.withColumn("_day_no", unix_date("work_date")).select(
        *AGENT_DAY, *metric_cols
    )


def attendance_streaks(
    attendance: DataFrame, date_formats: Sequence[str] = MONTH_FIRST
) -> DataFrame:
    """Find streaks of consecutive days worked per agent name, with the number of rest days before each streak."""
    attendance_hours = nans_as_nulls(attendance).select(
        normalize_key("pseudos").alias("agent"),
        normalize_date("date_saisie", date_formats).alias("work_date"),
        row_total(HOUR_COLUMNS).alias("hours"),
    )
    agent_window = Window.partitionBy("agent")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = unix_date("work_date") - row_number().over(
        agent_window.orderBy("work_date")
    )
    previous_end = lag("last_date").over(agent_window.orderBy("first_date"))
    return (
        sum_by_keys(attendance_hours, ["agent", "work_date"])
        .filter(col("hours") > 0)
        .withColumn("streak", streak_id)
        .groupBy("agent", "streak")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            count("*").cast("int").alias("days_worked"),
            F.sum("hours").alias("hours"),
        )
        .withColumn("rest_days_before", datediff("first_date", previous_end) - 1)
        .drop("streak")
    )


def compute_team_handling_time(call_fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute mean handling and talk time per team and month, weighted by each day's handled calls."""
    handled_calls = col("appels_traites")
    durations = {"handling": col("duree_moy_traitement"), "talk": col("duree_moy_com")}
    agent_months = (
        call_fact.filter(handled_calls > 0)
        .groupBy("login", truncate_to_month("work_date").alias("month_start"))
        .agg(
            F.sum(handled_calls).alias("calls"),
            *(
                F.sum(seconds * handled_calls).alias(f"{name}_seconds")
                for name, seconds in durations.items()
            ),
            *(
                F.sum(when(seconds.isNotNull(), handled_calls)).alias(f"{name}_calls")
                for name, seconds in durations.items()
            ),
        )
    )
    return (
        agent_months.join(teams, "login", "left")
        .groupBy("equipe", "month_start")
        .agg(
            count("*").alias("agents"),
            F.sum("calls").alias("calls"),
            *(
                safe_divide(F.sum(f"{name}_seconds"), F.sum(f"{name}_calls")).alias(
                    f"mean_{name}_seconds"
                )
                for name in durations
            ),
        )
    )
