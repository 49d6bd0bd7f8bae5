"""Daily mail volume forecasts per team."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    when,
)

from tallyboard.analytics.mails import count_daily_mails
from tallyboard.functions.numbers import or_zero, safe_divide, row_total
from tallyboard.operators.rows import filter_not_null
from tallyboard.scratch import materialize_with_metrics

HORIZON_DAYS = 14
# Exponential decay factor per week of history.
WEEKLY_DECAY = 0.8
# Weight of the global day-of-week seasonality, in weeks of a team's own history.
PRIOR_WEEKS = 2

_WEEKDAYS = range(7)


def team_mail_forecast(
    mails: DataFrame, teams: DataFrame, origin: dt.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual volumes for ``horizon`` days from ``origin``, for each team with earlier mails.

    The forecast is the team's weekly volume times its day-of-week share, both exponentially weighted over its full
    history. Shares are noisy for small and new teams, so they are shrunk toward the global shares. Forecasts use
    only data before ``origin``.
    """
    age_days = datediff(lit(origin), "work_date")
    weighted = when(
        age_days > 0, col("mails") * F.pow(WEEKLY_DECAY, floor((age_days - 1) / 7))
    )
    weekday_sums = {
        f"weekday_{day}": or_zero(F.sum(when(F.weekday("work_date") == day, weighted)))
        for day in _WEEKDAYS
    }
    team_days = (
        count_daily_mails(mails)
        .join(filter_not_null(teams, "equipe"), "login")
        .groupBy("equipe", "work_date")
    )
    daily_df, global_totals = materialize_with_metrics(
        team_days.agg(F.sum("mails").alias("mails")), **weekday_sums
    )
    global_shares = lit(
        [
            global_totals[name] / (sum(global_totals.values()) or 1)
            for name in weekday_sums
        ]
    )

    history_df = (
        daily_df.filter(age_days > 0)
        .groupBy("equipe")
        .agg(
            array(*weekday_sums.values()).alias("by_weekday"),
            row_total(weekday_sums.values()).alias("volume"),
            (
                (1 - F.pow(WEEKLY_DECAY, greatest(F.max(age_days) / 7, lit(1))))
                / (1 - WEEKLY_DECAY)
            ).alias("weeks"),
        )
    )
    weekday = F.weekday("work_date")
    weeks = col("weeks")
    team_share = or_zero(safe_divide(get("by_weekday", weekday), "volume"))
    smoothed_share = (
        weeks * team_share + PRIOR_WEEKS * get(global_shares, weekday)
    ) / (weeks + PRIOR_WEEKS)
    forecast_dates = explode(
        lit([origin + dt.timedelta(days=offset) for offset in range(horizon)])
    )
    return (
        history_df.withColumn("work_date", forecast_dates)
        .join(daily_df.filter(age_days <= 0), ["equipe", "work_date"], "left")
        .select(
            "equipe",
            "work_date",
            or_zero("mails").alias("actual_mails"),
            (col("volume") / weeks * smoothed_share).alias("forecast_mails"),
        )
    )
