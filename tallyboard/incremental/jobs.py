"""Entry points that incrementally maintain tables under ``output_dir``. Reruns process only new data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyboard.analytics.agent_days import agent_day_facts
from tallyboard.analytics.jobs import load_agent_days
from tallyboard.incremental.attendance import CurrentAttendance
from tallyboard.incremental.batches import (
    iter_monthly_batches,
    filter_received_before,
    filter_received_between,
)
from tallyboard.incremental.mail_volume import StoredMailVolume
from tallyboard.incremental.restatements import find_restated_closures
from tallyboard.incremental.roster_history import (
    RosterHistory,
    aggregate_by_team,
    with_teams_as_of,
)
from tallyboard.incremental.scorecard import PublishedScorecard
from tallyboard.ingest.jobs import (
    REPORT_MONTH,
    load_complete_deliveries,
    decode_or_quarantine,
    load_uploads,
)
from tallyboard.operators.aggregate import AGENT_DAY, sum_by_keys
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import closed_cases
from tallyboard.session import map_concurrently, run_concurrently
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate
from tallyboard.sources.catalog import (
    ATTENDANCE,
    CASE_CLOSURES,
    MAIL_MESSAGES,
    ROSTER,
    ROSTER_FILE,
    SCORECARD_SOURCES,
)
from tallyboard.sources.tables import scan_source, scan_sources_by_name

# Milestones of the reporting quarter, used as default dates.
QUARTER_START = dt.date(2022, 10, 1)
MONTH_END_RUN = dt.date(2022, 12, 2)
MID_MONTH_PUBLICATION = dt.date(2022, 12, 15)


def refresh_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Refresh the published scorecard, overwriting only the date partitions affected by new files."""
    scorecard = PublishedScorecard(
        spark, RunOutput(spark, output_dir).table("published"), config
    )
    scorecard.refresh(scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES))
    return scorecard.read()


def backfill_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_cutoff: dt.date = MID_MONTH_PUBLICATION,
) -> DataFrame:
    """Publish the scorecard as of ``first_cutoff``, then refresh it with all data received since."""
    sources = scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES)
    scorecard = PublishedScorecard(
        spark, RunOutput(spark, output_dir).table("published")
    )
    scorecard.refresh(filter_received_before(sources, first_cutoff))
    scorecard.refresh(sources)
    return scorecard.read()


def merge_mail_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Idempotently merge monthly batches into the mail fact table, skipping months incomplete as of ``today``."""
    mail_volume = StoredMailVolume(
        spark, RunOutput(spark, output_dir).table("stored_mail_volume")
    )
    for month, batch in iter_monthly_batches(
        scan_sources_by_name(spark, input_dir, [MAIL_MESSAGES, CASE_CLOSURES]), today
    ):
        mail_volume.merge(month, batch)
    return mail_volume.table.read()


def merge_attendance_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    today: dt.date | None = None,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Idempotently upsert monthly attendance batches by agent and day, skipping months incomplete as of ``today``."""
    attendance_dir = RunOutput(spark, output_dir).table("current_attendance")
    attendance = CurrentAttendance(
        spark, attendance_dir, config.formats_of(ATTENDANCE.name)
    )
    for month, batch in iter_monthly_batches(
        scan_sources_by_name(spark, input_dir, [ATTENDANCE]), today
    ):
        attendance.merge(month.isoformat(), batch[ATTENDANCE.name])
    return attendance.read()


def build_roster_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loaded_from: dt.date = QUARTER_START,
    uploaded_from: dt.date = REPORT_MONTH,
) -> DataFrame:
    """Initialize the team history from the loaded roster, then merge in the newly uploaded roster workbooks."""
    output = RunOutput(spark, output_dir, uploaded_from)
    history = RosterHistory(spark, output.table("roster_history"))
    history.merge(scan_source(spark, input_dir, ROSTER), loaded_from)
    decoded = decode_or_quarantine(
        load_uploads(spark, input_dir), [ROSTER_FILE], output
    )
    history.merge(decoded.table(ROSTER), uploaded_from)
    return history.table.read()


def dated_team_credit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    config: ScorecardConfig = DEFAULTS,
    report_month: dt.date = REPORT_MONTH,
) -> DataFrame:
    """Attribute previously loaded and newly uploaded work to each agent's team as of the work date."""
    output = RunOutput(spark, output_dir, run_date)
    uploaded_sources, history_df = run_concurrently(
        spark,
        lambda: load_complete_deliveries(
            load_uploads(spark, input_dir), output, report_month, config=config
        ),
        lambda: build_roster_history(
            spark, input_dir, output.table("teams"), uploaded_from=report_month
        ),
    )
    combined_df = load_agent_days(spark, input_dir, config).unionByName(
        agent_day_facts(uploaded_sources, config)
    )
    agent_days_df = with_teams_as_of(
        sum_by_keys(combined_df.drop("equipe"), AGENT_DAY), history_df
    )
    return aggregate_by_team(output.stage("dated_agent_days", agent_days_df))


def restated_agent_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    earlier_run: dt.date = MONTH_END_RUN,
) -> DataFrame:
    """Stage closed cases as of ``earlier_run`` and now, and return restatements in months complete at the earlier run."""
    output = RunOutput(spark, output_dir, run_date)
    if output.run_date <= earlier_run:
        raise ValueError(
            f"The run date {output.run_date} must be after the earlier run of {earlier_run}"
        )
    closures_df = scan_source(spark, input_dir, CASE_CLOSURES)
    closures_by_run = {
        RunOutput(spark, output.folder, earlier_run): filter_received_between(
            closures_df, None, earlier_run
        ),
        output: closures_df,
    }
    before_df, after_df = map_concurrently(
        spark,
        lambda run: run.stage("closed_cases", closed_cases(closures_by_run[run])),
        closures_by_run,
    )
    return find_restated_closures(
        before_df, after_df, published_until=earlier_run.replace(day=1)
    )
