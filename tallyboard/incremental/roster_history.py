"""Team history per login (SCD Type 2), so that past work stays attributed to the team at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    lit,
    struct,
    when,
)

from tallyboard.functions.dates import truncate_to_month
from tallyboard.plans.facts import agent_roster, login_teams
from tallyboard.sinks.merge_table import MergeTable


def merge_roster_version(
    history_df: DataFrame, teams_df: DataFrame, valid_from: dt.date
) -> DataFrame:
    """Merge a roster version into the history. A team change closes the open validity period and starts a new one.

    Logins absent from the new version keep their open period, since their site's file may simply be missing.
    """
    updates_df = teams_df.select(
        "login", col("equipe").alias("new_team"), lit(True).alias("listed")
    )
    is_listed = col("listed").isNotNull()
    has_history = col("valid_from").isNotNull()
    team_changed = (
        has_history
        & is_listed
        & col("valid_to").isNull()
        & ~col("equipe").eqNullSafe(col("new_team"))
    )

    def build_period(start: Column, end: Column, team_column: str) -> Column:
        return struct(
            start.alias("valid_from"),
            end.cast("date").alias("valid_to"),
            col(team_column).alias("equipe"),
        )

    periods = array(
        when(
            has_history,
            build_period(
                col("valid_from"),
                when(team_changed, lit(valid_from)).otherwise(col("valid_to")),
                "equipe",
            ),
        ),
        when(
            team_changed | ~has_history,
            build_period(lit(valid_from), lit(None), "new_team"),
        ),
    )
    return history_df.join(updates_df, "login", "full").select(
        "login", inline(array_compact(periods)), is_listed.alias("listed_now")
    )


def with_teams_as_of(agent_days_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each login's team as of ``work_date`` (``team_then``) and its current team (``team_now``), or null if none.

    A login has at most one period per roster version, so its periods are collected into a small array for the join.
    """
    periods = collect_list(struct("valid_from", "valid_to", "equipe")).alias("periods")

    def get_team_as_of(as_of_date: Column) -> Column:
        def is_effective(period: Column) -> Column:
            return (period["valid_from"] <= as_of_date) & (
                period["valid_to"].isNull() | (as_of_date < period["valid_to"])
            )

        return get(F.filter("periods", is_effective), 0)["equipe"]

    team_columns = {
        "team_then": get_team_as_of(col("work_date")),
        "team_now": get_team_as_of(lit(dt.date.max)),
    }
    return (
        agent_days_df.join(history_df.groupBy("login").agg(periods), "login", "left")
        .withColumns(team_columns)
        .drop("periods")
    )


def aggregate_by_team(agent_days_df: DataFrame) -> DataFrame:
    """Aggregate agents, hours and items from :func:`with_teams_as_of` by month, historical team and current team."""
    return agent_days_df.groupBy(
        truncate_to_month("work_date").alias("month_start"), "team_then", "team_now"
    ).agg(
        count_distinct("login").alias("agents"),
        F.sum("hours").alias("hours"),
        F.sum("items").alias("items"),
    )


class RosterHistory:
    """A table with one row per login and validity period. ``valid_to`` is exclusive, and null for the open period."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = MergeTable(
            spark,
            base_dir,
            "login string, valid_from date, valid_to date, equipe string, listed_now boolean",
        )

    def merge(self, roster_df: DataFrame, valid_from: dt.date) -> None:
        """Merge a raw roster effective from ``valid_from``. Already applied versions are skipped."""
        version = valid_from.isoformat()
        applied_versions = self.table.applied_batches()
        if version not in applied_versions and any(
            applied > version for applied in applied_versions
        ):
            raise ValueError(
                f"The roster of {version} is older than that of {max(applied_versions)}, which is already merged"
            )
        self.table.overwrite(
            version,
            merge_roster_version(
                self.table.read(), login_teams(agent_roster(roster_df)), valid_from
            ),
        )
