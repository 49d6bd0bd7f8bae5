"""Per-agent anomaly detection on daily metrics, to catch issues such as inflated tallies or mistyped hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    size,
    sqrt,
    stddev_pop,
    transform,
    when,
)

from tallyboard.functions.numbers import or_zero
from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import Tables

REVIEW_SCORE = 6.0
# Weight of a metric's pooled variance, in days of an agent's own history.
PRIOR_DAYS = 10
# Floor on sigma: a deviation of one case, mail or hour is normal, even for sparse counts whose quartiles are all 0.
MIN_SIGMA = 1.0

# These metrics are averaged across rows for the same agent-day; all others are summed.
MEAN_METRICS = ("duree_moy_traitement", "duree_moy_com")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def _summarize_agent_history(
    agent_days: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute quartiles, standard deviations and counts per login, as arrays in ``metrics`` order.

    Each login has one row per day, so exact percentiles need little memory.
    """
    probabilities = lit([0.25, 0.5, 0.75])
    return agent_days.groupBy("login").agg(
        array(*(percentile(name, probabilities) for name in metrics)).alias(
            "quartiles"
        ),
        array(*map(stddev_pop, metrics)).alias("spread"),
        array(*map(count, metrics)).alias("days"),
    )


def _compute_baselines(agent_stats: DataFrame) -> DataFrame:
    """Compute each metric's median (``usual``) and smoothed robust standard deviation (``sigma``) per login."""
    # The pooled estimate for each metric is the median of the agents' nonzero standard deviations.
    nonzero_stddev = when(col("spread") > 0, col("spread"))
    pooled_stats = (
        agent_stats.select(posexplode("spread").alias("place", "spread"))
        .groupBy("place")
        .agg(or_zero(percentile_approx(nonzero_stddev, 0.5)))
    )
    pooled_sigmas = lit([sigma for _, sigma in sorted(pooled_stats.collect())]).cast(
        "array<double>"
    )

    def estimate_sigma(quartiles: Column, index: Column) -> Column:
        agent_sigma = (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA
        n_days = get("days", index)
        variance = (
            n_days * agent_sigma**2 + PRIOR_DAYS * get(pooled_sigmas, index) ** 2
        ) / (n_days + PRIOR_DAYS)
        return greatest(sqrt(variance), lit(MIN_SIGMA))

    return agent_stats.select(
        "login",
        transform("quartiles", lambda quartiles: quartiles[1]).alias("usual"),
        transform("quartiles", estimate_sigma).alias("sigma"),
    )


def anomaly_scores(
    facts: Tables, teams: DataFrame, review_threshold: float = REVIEW_SCORE
) -> DataFrame:
    """Score each agent-day by its largest absolute robust z-score across metrics, relative to the agent's median.

    Each agent's standard deviation is estimated from the interquartile range, which is robust to outliers. It is
    shrunk toward the pooled estimate, so short or low-variance histories do not cause false positives.
    """
    facts_df = filter_not_null(union_by_name(facts.values()), *AGENT_DAY)
    metrics = [name for name in facts_df.columns if name not in AGENT_DAY]
    agg_exprs = (
        (avg(name) if name in MEAN_METRICS else F.sum(name)).alias(name)
        for name in metrics
    )
    agent_days = materialize(facts_df.groupBy(*AGENT_DAY).agg(*agg_exprs))
    baselines = _compute_baselines(
        materialize(_summarize_agent_history(agent_days, metrics))
    )

    def compute_z_score(value: Column, index: Column) -> Column:
        return F.abs(value - get("usual", index)) / get("sigma", index)

    return (
        agent_days.select(
            *AGENT_DAY, array(*metrics).cast("array<double>").alias("values")
        )
        .filter(array_max("values").isNotNull())
        .join(baselines, "login", "left")
        .join(teams, "login", "left")
        .withColumn("scores", transform("values", compute_z_score))
        .withColumn(
            "worst", (array_position("scores", array_max("scores")) - 1).cast("int")
        )
        .select(
            *AGENT_DAY,
            "equipe",
            get("scores", "worst").alias("anomaly_score"),
            get(lit(metrics), "worst").alias("metric"),
            get("values", "worst").alias("value"),
            get("usual", "worst").alias("usual_value"),
            size(array_compact("scores")).alias("metrics_compared"),
        )
        .withColumn("needs_review", col("anomaly_score") >= review_threshold)
    )
