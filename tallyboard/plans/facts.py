"""The roster and the daily fact tables built from flat exports.

Facts are keyed by ``work_date`` and ``login``. Null means no record exists, while 0 is a recorded zero.
Manually entered sheets are not deduplicated, so hours and tallies may have duplicate keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyboard.functions.numbers import any_nonzero
from tallyboard.functions.text import normalize_key, equals_after_repair, trim_label
from tallyboard.operators.aggregate import (
    AGENT_DAY,
    count_sum_by_channel,
    daily_metrics,
    pivot_status_counts,
    sum_by_channel,
    with_agent_day,
)
from tallyboard.operators.columns import (
    move_keys_first,
    nans_as_nulls,
    normalize_all_columns,
    select_columns,
    parse_work_date,
)
from tallyboard.operators.joins import join_outer_many, resolve_identity
from tallyboard.operators.rows import (
    drop_inactive_rows,
    fill_zero,
    fill_zero_if_active,
    filter_equals,
    filter_not_null,
)
from tallyboard.plans.config import CLOSED_FEED, DEFAULTS, ScorecardConfig
from tallyboard.sources.catalog import BO_ACTIVITIES, HOUR_COLUMNS

PHONE, MAIL = "phone", "mail"

# Metrics per channel: sums of each survey score, then evaluation counts and score sums.
SURVEY_SUMS = {
    PHONE: {
        "amabilite_telephone": "q3a_amabilite",
        "resolution_telephone": "q1_resolution",
    },
    MAIL: {"amabilite_mail": "q3a_amabilite", "resolution_mail": "q1_resolution"},
}
EVALUATION_METRICS = {
    MAIL: ("retour_mail", "eval_mail"),
    PHONE: ("retour_call", "eval_call"),
}

# Value that the attendance sheet's formula produces in the date cell of an unused row.
PLACEHOLDER_DATE = "0"


def agent_roster(roster_df: DataFrame) -> DataFrame:
    """Normalize teams, logins and attendance names without dropping or deduplicating rows."""
    selected_df = select_columns(roster_df, ["equipe", "log_sf", "fiche_de_presence"])
    return normalize_all_columns(selected_df.toDF("equipe", "login", "agent"))


def login_teams(roster_df: DataFrame) -> DataFrame:
    """Return one team per login from a cleaned roster, taking the lexicographically first if there are several."""
    return (
        filter_not_null(roster_df, "login")
        .groupBy("login")
        .agg(F.min("equipe").alias("equipe"))
    )


def production_hours(
    attendance_df: DataFrame,
    roster_df: DataFrame,
    config: ScorecardConfig = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the hours of each attendance row, once per login that matches its name in the cleaned roster.

    Template rows, which have neither a date nor hours, are dropped. On worked days, null hours are filled with 0.
    """
    valid_df = nans_as_nulls(attendance_df).filter(
        (col("date_saisie") != PLACEHOLDER_DATE) | any_nonzero(HOUR_COLUMNS)
    )
    hours_df = fill_zero_if_active(valid_df, HOUR_COLUMNS).select(
        parse_work_date(
            attendance_df, "date_saisie", config.formats_of("attendance")
        ).alias("work_date"),
        normalize_key("pseudos").alias("agent"),
        *HOUR_COLUMNS,
        *keep,
    )
    return move_keys_first(resolve_identity(hours_df, roster_df), AGENT_DAY)


def manual_tallies(
    tally_bo_df: DataFrame, config: ScorecardConfig = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the manually entered total of each BO row with activity, even if its date cannot be parsed."""
    active_df = drop_inactive_rows(
        nans_as_nulls(filter_not_null(tally_bo_df, "agent")), BO_ACTIVITIES
    )
    keyed_df = with_agent_day(
        active_df, "date_saisie", "agent", config.formats_of("tally_bo")
    )
    return keyed_df.select(*AGENT_DAY, col("total_saisi").alias("bat_bo"), *keep)


def backoffice_tallies(
    tables: Mapping[str, DataFrame], config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Outer-join the daily item counts of the BA, PDD and RS queues with the manually entered BO totals."""
    counts_df = daily_metrics(tables, config.tally_counts, config.date_formats)
    tallies_df = join_outer_many(
        [counts_df, manual_tallies(tables["tally_bo"], config)],
        AGENT_DAY,
        [True, False],
    )
    return select_columns(
        tallies_df, [*AGENT_DAY, *sorted(set(tallies_df.columns) - set(AGENT_DAY))]
    )


def mail_volume(
    tables: Mapping[str, DataFrame], config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Count emails sent per market and emails archived. Counts are of messages, not distinct cases."""
    counts_df = daily_metrics(tables, config.mail_counts, config.date_formats)
    return fill_zero(counts_df, [count.metric for count in config.mail_counts])


def survey_channel(config: ScorecardConfig = DEFAULTS) -> Column:
    """Map a customer survey's repaired but untrimmed origin to a channel, or null if unrecognized."""
    return when(equals_after_repair("origin", config.phone_origin), PHONE).when(
        equals_after_repair("origin", config.mail_origin), MAIL
    )


def evaluation_channel(config: ScorecardConfig = DEFAULTS) -> Column:
    """Map an evaluation's trimmed type to a channel, or null if unrecognized."""
    eval_type = trim_label("type_appel")
    return when(eval_type == config.call_evaluation, PHONE).when(
        eval_type == config.mail_evaluation, MAIL
    )


def _with_agent_day_channel(
    df: DataFrame, date_col: str, agent_col: str, channel: Column
) -> DataFrame:
    keyed_df = with_agent_day(
        nans_as_nulls(filter_not_null(df, date_col, agent_col)), date_col, agent_col
    )
    return filter_not_null(keyed_df.withColumn("channel", channel), "channel")


def scored_surveys(
    surveys_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Return the customer surveys eligible for scoring, with ``work_date``, ``login`` and ``channel`` added."""
    return _with_agent_day_channel(
        surveys_df, "date_enquete", "owner_lastname", survey_channel(config)
    )


def scored_evaluations(
    evaluations_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Return the evaluations eligible for scoring, with ``work_date``, ``login`` and ``channel`` added."""
    return _with_agent_day_channel(
        evaluations_df, "date_evaluation", "agent", evaluation_channel(config)
    )


def csat_scores(surveys_df: DataFrame, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Sum (rather than average) the friendliness and resolution scores per agent, day and channel."""
    return sum_by_channel(
        scored_surveys(surveys_df, config),
        ["login", "work_date"],
        "channel",
        SURVEY_SUMS,
    )


def quality_evaluations(
    evaluations_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Count the evaluations that have a code and sum all scores per agent, day and channel."""
    scored_df = scored_evaluations(evaluations_df, config)
    return count_sum_by_channel(
        scored_df,
        ["login", "work_date"],
        "channel",
        "code_evaluation",
        "note",
        EVALUATION_METRICS,
    )


def closed_cases(
    closures_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Count case closures per agent and day, pivoted by status. The total includes statuses without a column."""
    closed_df = filter_equals(closures_df, "feed", CLOSED_FEED).withColumn(
        "statut", trim_label("statut")
    )
    keyed_df = with_agent_day(closed_df, "date_fermeture", "proprietaire")
    return pivot_status_counts(keyed_df, AGENT_DAY, "statut", config.case_statuses)
