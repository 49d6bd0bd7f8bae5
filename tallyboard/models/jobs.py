"""Entry points that fit and apply the models. Each reads from a directory of loaded exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyboard.analytics.jobs import load_agent_days, load_teams
from tallyboard.models import anomalies, forecast, resolution, segments
from tallyboard.models.time_standards import fit_time_standards
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import agent_roster, login_teams
from tallyboard.plans.scorecard import ROSTER_TABLE, build_facts
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate, snapshot_path
from tallyboard.sources.catalog import (
    CASE_CLOSURES,
    CSAT_SURVEYS,
    EVALUATIONS,
    MAIL_MESSAGES,
    ROSTER,
    SCORECARD_SOURCES,
)
from tallyboard.sources.tables import scan_source, scan_sources_by_name, scan_sources

MODEL_TABLE = "resolution_model"

# Default holdout periods: the last month and the last two weeks of the reporting quarter, respectively.
TRAINING_END = dt.date(2022, 12, 1)
FORECAST_ORIGIN = dt.date(2022, 12, 18)


def predict_resolutions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    training_end: dt.date = TRAINING_END,
) -> DataFrame:
    """Train on survey answers before ``training_end``, save the model, and score the remaining answers."""
    output = RunOutput(spark, output_dir, run_date)
    sources = scan_sources(
        spark, input_dir, CSAT_SURVEYS, MAIL_MESSAGES, CASE_CLOSURES, EVALUATIONS
    )
    features = output.stage(
        "resolution_features", resolution.build_answer_features(*sources, training_end)
    )
    model_path = snapshot_path(output.table(MODEL_TABLE), output.run_date)
    resolution.train_resolution_model(features.filter(features["known"]), model_path)
    return resolution.predict_resolution(
        features.filter(~features["known"]), model_path
    )


def activity_time_standards(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
) -> DataFrame:
    """Estimate hours per mail, call and tallied item, for use as weights in a fair productivity metric."""
    return fit_time_standards(load_agent_days(spark, input_dir, config, agent_days))


def agent_segments(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
    max_steps: int = segments.MAX_STEPS,
) -> DataFrame:
    """Cluster agents by activity mix, so each can be compared with similar peers."""
    return segments.agent_segments(
        load_agent_days(spark, input_dir, config, agent_days), max_steps=max_steps
    )


def team_mail_forecast(
    spark: SparkSession, input_dir: str, origin: dt.date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast each team's daily mail volume for the two weeks starting at ``origin``, for staffing."""
    return forecast.team_mail_forecast(
        scan_source(spark, input_dir, MAIL_MESSAGES),
        load_teams(spark, input_dir),
        origin,
    )


def scorecard_anomaly_scores(
    spark: SparkSession, input_dir: str, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Score each agent-day against that agent's baseline across all scorecard metrics."""
    sources = scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES)
    roster = agent_roster(sources[ROSTER.name])
    facts = build_facts(
        {**sources, ROSTER_TABLE: roster.select("agent", "login").distinct()}, config
    )
    return anomalies.anomaly_scores(facts, login_teams(roster))
