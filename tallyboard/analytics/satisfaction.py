"""Agent quality reports that combine customer satisfaction surveys with internal evaluations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyboard.analytics.mails import filter_authored_mails, filter_case_mails
from tallyboard.functions.dates import SECONDS_PER_DAY, epoch_seconds, truncate_to_month
from tallyboard.functions.numbers import nan_as_null, or_zero, safe_divide
from tallyboard.functions.text import normalize_key
from tallyboard.operators.ordering import FILE_ORDER, top_k_per_group
from tallyboard.operators.rows import filter_equals, filter_not_null, union_by_name
from tallyboard.operators.running import aggregate_as_of
from tallyboard.plans.facts import MAIL, scored_evaluations, scored_surveys

EFFECT_WINDOW_DAYS = 14
CASES_PER_REVIEW = 3


def _month_start() -> Column:
    return truncate_to_month("work_date").alias("month_start")


def get_evaluation_scores(evaluations: DataFrame) -> DataFrame:
    """Return ``login``, ``evaluated_at`` and ``mark`` for every scored evaluation, regardless of type."""
    scores = evaluations.select(
        normalize_key("agent").alias("login"),
        col("date_evaluation").alias("evaluated_at"),
        nan_as_null("note").alias("mark"),
    )
    return filter_not_null(scores, "mark")


def aggregate_agent_month_quality(
    surveys: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """Compute survey and evaluation counts and mean scores per agent, month and channel."""
    keys = (_month_start(), "login", "channel")
    scores = union_by_name(
        [
            scored_surveys(surveys).select(
                *keys, lit(1).alias("answer"), "q3a_amabilite", "q1_resolution"
            ),
            scored_evaluations(evaluations).select(
                *keys, lit(1).alias("evaluation"), "note"
            ),
        ]
    )
    return scores.groupBy("month_start", "login", "channel").agg(
        count("answer").alias("surveys"),
        avg("q3a_amabilite").alias("mean_friendliness"),
        avg("q1_resolution").alias("resolution_rate"),
        count("evaluation").alias("reviews"),
        avg("note").alias("mean_mark"),
    )


def compute_evaluation_effect(
    evaluations: DataFrame, surveys: DataFrame, window_days: int = EFFECT_WINDOW_DAYS
) -> DataFrame:
    """Compare an agent's friendliness scores in the ``window_days`` before and after each evaluation.

    The "after" window includes the evaluation time. Time is split into buckets of ``window_days``, so each window is
    a suffix of one bucket plus a prefix of the next, computed as backward and forward running totals. This avoids a
    range join between evaluations and individual scores, and scores outside a window never enter its sum.
    """
    window_seconds = window_days * SECONDS_PER_DAY
    is_forward = col("forwards")

    def add_as_of_keys(
        df: DataFrame,
        agent_col: str,
        timestamp: Column,
        backward_offset: Decimal = Decimal(0),
    ) -> DataFrame:
        bucket = floor(timestamp / window_seconds).cast("long")
        sort_key = when(is_forward, timestamp).otherwise(backward_offset - timestamp)
        return df.withColumns(
            {
                "login": normalize_key(agent_col),
                "slot": bucket,
                "at": sort_key.cast("decimal(18,6)"),
            }
        )

    directions = explode(lit([False, True])).alias("forwards")
    responses = surveys.select(
        "owner_lastname",
        "date_enquete",
        nan_as_null("q3a_amabilite").alias("score"),
        directions,
    )
    scores = add_as_of_keys(
        filter_not_null(responses, "score"),
        "owner_lastname",
        epoch_seconds("date_enquete"),
    )

    boundaries = filter_not_null(evaluations, "agent", "date_evaluation").select(
        "*", directions
    )
    boundaries = boundaries.withColumn("span", explode(lit([-1, 0])))
    boundary_time = (
        epoch_seconds("date_evaluation")
        + (col("span") + is_forward.cast("int")) * window_seconds
    )
    # The window start is inclusive, so the backward total must extend one microsecond further.
    probes = add_as_of_keys(boundaries, "agent", boundary_time, Decimal("1e-6")).select(
        *FILE_ORDER, "span", "login", "slot", "forwards", "at"
    )
    sums = {"answers": lit(1), "points": col("score")}
    totals = aggregate_as_of(
        probes, scores, ["login", "slot", "forwards"], "at", sums=sums
    )

    agg_exprs = []
    for period, window_offset in (("before", -1), ("after", 0)):
        survey_count, score_sum = (
            F.sum(when(col("span") == window_offset, col(sum_col))) for sum_col in sums
        )
        agg_exprs += [
            survey_count.alias(f"surveys_{period}"),
            safe_divide(score_sum, survey_count).alias(f"mean_{period}"),
        ]
    return totals.groupBy(*FILE_ORDER, "login").agg(*agg_exprs)


def join_latest_evaluation_scores(
    surveys: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """As-of join each survey to its agent's latest evaluation score, breaking timestamp ties by highest score."""
    probes = surveys.select(
        *FILE_ORDER, normalize_key("owner_lastname").alias("login"), "date_enquete"
    )
    events = get_evaluation_scores(evaluations).withColumn(
        "date_enquete", col("evaluated_at")
    )
    max_exprs = {"latest": struct("evaluated_at", col("mark").alias("latest_mark"))}
    joined_df = aggregate_as_of(
        probes, events, ["login"], "date_enquete", maxima=max_exprs, inclusive=True
    )
    return joined_df.select(
        *probes.columns, "latest.latest_mark", "latest.evaluated_at"
    )


def compute_evaluation_coverage(
    mails: DataFrame, evaluations: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count mail authors, those with a mail evaluation, and mails from unevaluated agents, per team and month."""
    mail_evaluations = filter_equals(scored_evaluations(evaluations), "channel", MAIL)
    events = union_by_name(
        [
            filter_authored_mails(mails).select(
                "login", _month_start(), lit(1).alias("mail")
            ),
            mail_evaluations.select(
                "login", _month_start(), lit(1).alias("evaluation")
            ),
        ]
    )
    is_reviewed = col("evaluations") > 0
    return (
        events.groupBy("login", "month_start")
        .agg(count("mail").alias("mails"), count("evaluation").alias("evaluations"))
        .filter(col("mails") > 0)
        .join(teams, "login", "left")
        .groupBy("equipe", "month_start")
        .agg(
            count("*").alias("active_agents"),
            count_if(is_reviewed).alias("reviewed_agents"),
            or_zero(F.sum(when(~is_reviewed, col("mails")))).alias("unreviewed_mails"),
        )
    )


def sample_cases_for_review(
    mails: DataFrame, sample_size: int = CASES_PER_REVIEW, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` cases per agent and month, regardless of each case's mail count.

    Cases with the smallest seeded hashes are selected, so the sample is deterministic and independent of row order.
    """
    group_keys = ["login", "month_start"]
    cases = (
        filter_case_mails(mails)
        .select("login", _month_start(), "numero_requete")
        .distinct()
    )
    hash_order = [
        xxhash64(lit(seed), *group_keys, "numero_requete"),
        col("numero_requete"),
    ]
    case_counts = cases.groupBy(*group_keys).agg(count("*").alias("case_count"))
    sampled_cases = top_k_per_group(
        cases, group_keys, hash_order, sample_size, "pick_no"
    )
    return sampled_cases.join(case_counts, group_keys).select(
        *group_keys, "pick_no", "numero_requete", "case_count"
    )
