"""Scorecard job entry points, each taking a directory of loaded exports.

Every job writes snapshots for its run date under ``output_dir``, then reads back and returns its main table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.ordering import with_sort_position
from tallyboard.plans import calls
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.run import ScorecardRun
from tallyboard.plans.scorecard import (
    CALLS_TABLE,
    FACTS,
    HOURS_TABLE,
    ROSTER_TABLE,
    SCORECARD_ORDER,
    SCORECARD_TABLE,
    agent_scorecard,
)
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate
from tallyboard.sources.catalog import CALL_REPORT_ROWS, SCORECARD_SOURCES, SOURCES
from tallyboard.sources.tables import scan_source, scan_sources_by_name

CONSOLIDATED_TABLE = "consolidated_facts"
WRITTEN_WORK_FACTS = ("mail_volume", "quality_evaluations", "closed_cases")


def run_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    config: ScorecardConfig = DEFAULTS,
    resume: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run the full pipeline: stage the roster and seven facts, merge them, and publish the sorted CSV and the audit.

    With ``resume``, steps already completed by an interrupted run for the same date are skipped.
    """
    output = RunOutput(spark, output_dir, run_date)
    sources = scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES)
    ScorecardRun(output, config).execute(sources, resume, single_file)
    return output.read(SCORECARD_TABLE)


def preview_scorecard(
    spark: SparkSession, input_dir: str, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Build the scorecard without writing snapshots or publishing an export."""
    return agent_scorecard(
        scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES), config
    )


def stage_tables(
    output: RunOutput,
    input_dir: str,
    table_names: Sequence[str],
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Stage the given tables (roster first, if listed), reading only their sources. Return the last table listed."""
    unknown_tables = [
        name for name in table_names if name != ROSTER_TABLE and name not in FACTS
    ]
    if unknown_tables:
        raise ValueError(
            f"Unknown tables {unknown_tables}; choose from {[ROSTER_TABLE, *FACTS]}"
        )
    fact_names = [name for name in table_names if name in FACTS]
    required_sources = {
        source for name in fact_names for source in FACTS[name].sources(config)
    }
    if ROSTER_TABLE in table_names:
        required_sources.add("roster")
    sources = scan_sources_by_name(
        output.spark, input_dir, [SOURCES[name] for name in sorted(required_sources)]
    )
    run = ScorecardRun(output, config)
    if ROSTER_TABLE in table_names:
        run.stage_roster(sources)
    run.stage_facts(fact_names, sources)
    return output.read(table_names[-1])


def stage_agent_roster(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage the cleaned roster of teams, logins and attendance names."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, [ROSTER_TABLE]
    )


def stage_production_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage daily hours per login.

    If ``output_dir`` is given, it must already contain the run date's roster; otherwise the roster is staged first.
    """
    table_names = [HOURS_TABLE] if output_dir else [ROSTER_TABLE, HOURS_TABLE]
    return stage_tables(RunOutput(spark, output_dir, run_date), input_dir, table_names)


def stage_backoffice_tallies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage daily item counts for the four back-office queues."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, ["backoffice_tallies"]
    )


def stage_mail_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Stage daily email counts for the feeds in ``config.mail_counts``."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, ["mail_volume"], config
    )


def stage_csat_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage daily sums of customer satisfaction scores."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, ["csat_scores"]
    )


def stage_quality_evaluations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage daily counts and score sums of quality evaluations."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, ["quality_evaluations"]
    )


def stage_closed_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage daily counts of closed cases by status."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, ["closed_cases"]
    )


def stage_call_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Stage daily call metrics, and record reports with no handled calls in ``call_report_errors``."""
    return stage_tables(
        RunOutput(spark, output_dir, run_date), input_dir, [CALLS_TABLE]
    )


def consolidate_staged(
    output: RunOutput,
    fact_names: Sequence[str],
    single_file: bool = False,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Merge the given facts and the roster, all already staged in ``output``, and publish them as sorted CSV."""
    run = ScorecardRun(output, config)
    run.merge(fact_names, CONSOLIDATED_TABLE)
    run.publish(CONSOLIDATED_TABLE, single_file)
    return output.read(CONSOLIDATED_TABLE)


def stage_and_consolidate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    fact_names: Sequence[str] = WRITTEN_WORK_FACTS,
    single_file: bool = False,
) -> DataFrame:
    """Stage, merge and publish the given facts, returning each row with its ``sort_position`` in the published CSV."""
    output = RunOutput(spark, output_dir, run_date)
    stage_tables(output, input_dir, [ROSTER_TABLE, *fact_names])
    return with_sort_position(
        consolidate_staged(output, fact_names, single_file), SCORECARD_ORDER
    )


def list_report_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the blocks of every call report, with their titles and row counts."""
    return calls.report_blocks(scan_source(spark, input_dir, CALL_REPORT_ROWS))


def list_report_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the agent-day cells of every titled block in the call reports."""
    return calls.report_cells_long(scan_source(spark, input_dir, CALL_REPORT_ROWS))
