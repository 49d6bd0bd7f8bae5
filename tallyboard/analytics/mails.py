"""Reports on mail volume over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    percentile,
    unix_date,
    weekday,
    when,
)

from tallyboard.analytics.productivity import grouping_level_name
from tallyboard.functions.dates import (
    MONTH_FIRST,
    truncate_to_month,
    normalize_date,
    truncate_to_week,
)
from tallyboard.functions.numbers import or_zero, safe_divide
from tallyboard.functions.sketches import distinct_count_sketch
from tallyboard.operators.aggregate import with_agent_day
from tallyboard.operators.columns import move_keys_first, nans_as_nulls
from tallyboard.operators.rows import fill_zero, filter_not_null
from tallyboard.operators.skew import balanced_join
from tallyboard.plans.config import AUTOMATIC_LOGIN

# Maps each market to the attendance column that holds its staffed hours.
MARKET_HOUR_COLUMNS = {"FR": "h_prod_sc_fr", "BEFR": "h_prod_sc_befr"}

# Tukey's fences, in interquartile ranges beyond the quartiles.
OUTLIER_IQR_MULTIPLIER = 1.5


def filter_authored_mails(mails: DataFrame) -> DataFrame:
    """Keep mails that have an author and a timestamp, and add ``login`` and ``work_date``."""
    return with_agent_day(
        filter_not_null(mails, "cree_par", "date_message"), "date_message", "cree_par"
    )


def filter_case_mails(mails: DataFrame) -> DataFrame:
    """Keep authored mails that also have a case number. These are the mails counted by the scorecard."""
    return filter_authored_mails(filter_not_null(mails, "numero_requete"))


def count_daily_mails(mails: DataFrame) -> DataFrame:
    """Count case mails per login and day, across all markets."""
    return (
        filter_case_mails(mails)
        .groupBy("login", "work_date")
        .agg(count("*").alias("mails"))
    )


def market_week_trend(
    mails: DataFrame, attendance: DataFrame, date_formats: Sequence[str] = MONTH_FIRST
) -> DataFrame:
    """Compare each market's weekly mail count with its staffed hours and with the previous calendar week."""
    weekly_mails = (
        filter_case_mails(mails.filter(col("market").isin(*MARKET_HOUR_COLUMNS)))
        .groupBy("market", truncate_to_week("work_date").alias("week_start"))
        .agg(count("*").alias("mails"))
    )
    weekly_hours = (
        nans_as_nulls(attendance)
        .groupBy(
            truncate_to_week(normalize_date("date_saisie", date_formats)).alias(
                "week_start"
            )
        )
        .agg(
            *(
                F.sum(column).alias(market)
                for market, column in MARKET_HOUR_COLUMNS.items()
            )
        )
        .unpivot("week_start", list(MARKET_HOUR_COLUMNS), "market", "hours")
    )
    previous_week_window = (
        Window.partitionBy("market")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        fill_zero(
            weekly_mails.join(weekly_hours, ["market", "week_start"], "left"), ["hours"]
        )
        .withColumn("mails_per_hour", safe_divide("mails", "hours"))
        .withColumn(
            "previous_mails", or_zero(F.sum("mails").over(previous_week_window))
        )
        .withColumn("week_ratio", safe_divide("mails", "previous_mails"))
    )


def find_daily_mail_outliers(mails: DataFrame) -> DataFrame:
    """Find days on which a login's mail count falls outside Tukey's fences for that login's daily counts."""
    quartiles = percentile("mails", [0.25, 0.75]).over(Window.partitionBy("login"))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    fence_margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    direction = when(col("mails") > q3 + fence_margin, "high").when(
        col("mails") < q1 - fence_margin, "low"
    )
    daily_counts = count_daily_mails(mails).withColumn("quartiles", quartiles)
    flagged_days = daily_counts.withColumns(
        {"q1_mails": q1, "q3_mails": q3, "direction": direction}
    )
    return filter_not_null(flagged_days, "direction").drop("quartiles")


def compute_hourly_mail_load(mails: DataFrame) -> DataFrame:
    """Count mails and active agent-hours per market, weekday and hour, excluding automatic mails."""
    return (
        filter_authored_mails(mails)
        .groupBy("market", "login", "work_date", hour("date_message").alias("hour_no"))
        .agg(count("*").alias("mails"))
        .filter(col("login") != AUTOMATIC_LOGIN)
        .groupBy("market", (weekday("work_date") + 1).alias("weekday_no"), "hour_no")
        .agg(F.sum("mails").alias("mails"), count("*").alias("agent_hours"))
        .withColumn(
            "market_share",
            col("mails") / F.sum("mails").over(Window.partitionBy("market")),
        )
    )


def build_team_day_case_sketches(mails: DataFrame, teams: DataFrame) -> DataFrame:
    """Build an exact ``mails`` count and a bounded-size HLL sketch of ``cases`` per team and day."""
    case_mails = filter_case_mails(mails).select("login", "work_date", "numero_requete")
    return (
        balanced_join(case_mails, filter_not_null(teams, "equipe"), ["login"])
        .groupBy("equipe", "work_date")
        .agg(
            count("*").alias("mails"),
            distinct_count_sketch(col("numero_requete")).alias("cases"),
        )
    )


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct cases per team and month, per team and per month."""
    grouping_sets = [["equipe", "month_start"], ["equipe"], ["month_start"]]
    sketches_with_month = sketches.withColumn(
        "month_start", truncate_to_month("work_date")
    )
    estimates = sketches_with_month.groupingSets(
        grouping_sets, "equipe", "month_start"
    ).agg(
        grouping_level_name().alias("level_name"),
        F.sum("mails").alias("mails"),
        hll_sketch_estimate(hll_union_agg("cases")).alias("approx_cases"),
    )
    return move_keys_first(estimates, ["level_name"])
