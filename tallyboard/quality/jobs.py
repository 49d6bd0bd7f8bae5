"""Data quality jobs. Each one reads the loaded exports from ``input_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.filesystem import qualified_uri
from tallyboard.operators.rows import filter_equals, union_by_name
from tallyboard.operators.sizing import with_shuffle_partitions
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import agent_roster
from tallyboard.plans.scorecard import ROSTER_TABLE, build_facts, with_roster
from tallyboard.profiling.values import ColumnSet
from tallyboard.quality import (
    arrivals,
    calls,
    identities,
    lineage,
    mails,
    reconciliation,
    sheets,
)
from tallyboard.quality.repairs import RESENT, RepairedSource
from tallyboard.session import map_concurrently, run_concurrently
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate, snapshot_path
from tallyboard.sources.catalog import (
    ATTENDANCE,
    CALL_REPORT_ROWS,
    CSAT_SURVEYS,
    FLAT_SOURCES,
    MAIL_MESSAGES,
    MANUAL_SHEETS,
    ROSTER,
    SCORECARD_SOURCES,
    SYSTEM_EXPORTS,
    TALLY_BO,
)
from tallyboard.sources.tables import scan_source, scan_sources_by_name, scan_sources

QUARANTINE_TABLE = "quarantined_rows"
LINEAGE_TABLE = "scorecard_contributions"
REPAIRED_FOLDER = "repaired"
REPAIR_LOG_TABLE = "repair_log"


def sheet_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify the dates in all manual sheets, flagging unparseable and ambiguous values."""
    return sheets.classify_sheet_dates(
        scan_sources_by_name(spark, input_dir, MANUAL_SHEETS)
    )


def sheet_date_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer which manual sheets use day-first dates and count the dates that would be misparsed."""
    return sheets.infer_sheet_date_orders(
        scan_sources_by_name(spark, input_dir, MANUAL_SHEETS)
    )


def encoding_repair(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Repair mojibake in the origin and comment columns of customer surveys."""
    return sheets.audit_encoding_repairs(
        scan_source(spark, input_dir, CSAT_SURVEYS), ["origin", "commentaire"], strict
    )


def tally_total_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find back-office tally rows whose entered total differs from the sum of their activity counts."""
    return sheets.find_tally_total_mismatches(scan_source(spark, input_dir, TALLY_BO))


def duplicate_ticket_rows(
    spark: SparkSession, input_dir: str, market: str = "FR"
) -> DataFrame:
    """Return all mails in a market with a duplicate (case number, author) key."""
    return mails.find_duplicate_tickets(
        scan_source(spark, input_dir, MAIL_MESSAGES), market
    )


def first_duplicate_tickets(
    spark: SparkSession, input_dir: str, market: str = "FR", k: int = 20
) -> DataFrame:
    """Return the first ``k`` duplicate mails by case number for manual review."""
    return mails.first_duplicate_tickets(
        scan_source(spark, input_dir, MAIL_MESSAGES), market, k
    )


def duplicate_ticket_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much mail counts overstate the distinct cases handled by each author."""
    return mails.count_duplicate_tickets(scan_source(spark, input_dir, MAIL_MESSAGES))


def mail_file_ends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last five rows of each delivered mail file."""
    return mails.get_file_head_and_tail(
        scan_source(spark, input_dir, MAIL_MESSAGES).select(*mails.MAIL_COLUMNS)
    )


def call_total_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile daily call counts with the totals stated in the reports."""
    return calls.check_call_totals(scan_source(spark, input_dir, CALL_REPORT_ROWS))


def lost_outbound_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count outbound calls dropped from the scorecard because the agent is missing from the handled-calls block."""
    return calls.count_dropped_outbound_calls(
        scan_source(spark, input_dir, CALL_REPORT_ROWS)
    )


def unmatched_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find logins and attendance names that are missing from the roster."""
    tables = scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    roster = agent_roster(tables.pop(ROSTER.name))
    return identities.find_unmatched_identities(tables, roster)


def name_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the closest roster name for each misspelled attendance name."""
    attendance, roster = scan_sources(spark, input_dir, ATTENDANCE, ROSTER)
    return identities.suggest_name_matches(attendance, agent_roster(roster))


def recoverable_hours(
    spark: SparkSession, input_dir: str, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Compute the hours each agent would recover if unambiguous misspellings of their name were corrected."""
    attendance, roster = scan_sources(spark, input_dir, ATTENDANCE, ROSTER)
    suggestions = identities.suggest_name_matches(attendance, agent_roster(roster))
    return identities.compute_recoverable_hours(
        attendance, suggestions, config.formats_of(ATTENDANCE.name)
    )


def roster_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate logins and names in the roster."""
    return identities.roster_conflicts(
        agent_roster(scan_source(spark, input_dir, ROSTER))
    )


def identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the old and new logins that belong to the same person."""
    return identities.cluster_identities(
        agent_roster(scan_source(spark, input_dir, ROSTER))
    )


def row_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Count every exported row as used or dropped, and write the dropped ones to a quarantine table."""
    tables = scan_sources_by_name(spark, input_dir, [ROSTER, *SYSTEM_EXPORTS])
    roster = agent_roster(tables.pop(ROSTER.name))
    outcomes = reconciliation.classify_row_outcomes(tables, roster)
    output = RunOutput(spark, output_dir, run_date)
    dropped_rows = output.stage(
        QUARANTINE_TABLE, outcomes.filter(outcomes["outcome"] != reconciliation.USED)
    )
    return reconciliation.count_outcomes(tables, dropped_rows)


def scorecard_fanout(
    spark: SparkSession, input_dir: str, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Find agent-days where duplicate join keys cause fan-out in the scorecard."""
    tables = with_roster(scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES))
    return reconciliation.compute_scorecard_fanout(
        build_facts(tables, config), tables[ROSTER_TABLE]
    )


def source_day_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag days on which a daily export is missing or has unusually low volume."""
    return arrivals.compute_daily_coverage(
        scan_sources_by_name(spark, input_dir, SYSTEM_EXPORTS)
    )


def arrival_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each export's arrival delay distribution, to help size the lookback window for reruns."""
    return arrivals.compute_arrival_delays(
        scan_sources_by_name(spark, input_dir, SYSTEM_EXPORTS)
    )


def resent_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find daily exports that contain duplicate rows or overlap an earlier export."""
    return arrivals.count_duplicates_per_file(
        scan_sources_by_name(spark, input_dir, SYSTEM_EXPORTS)
    )


def scorecard_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Write row-level lineage for every scorecard metric, validate the sums, and return totals per file."""
    sources = scan_sources_by_name(spark, input_dir, SCORECARD_SOURCES)
    tables = with_roster(sources)
    contributions = with_shuffle_partitions(
        lineage.compute_contributions(tables, config),
        ColumnSet.of(sources).cell_count(),
    )
    staged_contributions = RunOutput(spark, output_dir, run_date).stage(
        LINEAGE_TABLE, contributions
    )
    lineage.validate_contribution_totals(staged_contributions, tables, config)
    return lineage.aggregate_by_file(staged_contributions)


def repair_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Copy the flat sources, dropping resent rows and repairing dates, names and encoding, and log each change.

    The copy is written to ``<output_dir>/repaired/run_date=<date>``, which the other jobs can use as input. It cannot
    overwrite ``input_dir``, which is still being read while the copy is written.
    """
    output = RunOutput(spark, output_dir, run_date)
    tables = scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    repaired_path = snapshot_path(output.table(REPAIRED_FOLDER), output.run_date)
    if qualified_uri(spark, repaired_path) == qualified_uri(spark, input_dir):
        raise ValueError(f"The repaired copy would replace its own input {input_dir}")
    roster = agent_roster(tables[ROSTER.name])
    repaired_sources = map_concurrently(
        spark,
        lambda source: RepairedSource.of(source, tables[source.name], roster),
        FLAT_SOURCES,
    )
    input_counts, written_counts, repair_log = run_concurrently(
        spark,
        lambda: map_concurrently(spark, lambda df: df.count(), tables.values()),
        lambda: output.write_sources(
            REPAIRED_FOLDER,
            {repaired.source.name: repaired.rows() for repaired in repaired_sources},
        ),
        lambda: output.stage(
            REPAIR_LOG_TABLE,
            union_by_name(repaired.log() for repaired in repaired_sources),
        ),
    )
    dropped_counts = dict(
        filter_equals(repair_log, "repair", RESENT)
        .groupBy("source_table")
        .count()
        .collect()
    )
    if mismatched_tables := [
        name
        for name, count in zip(tables, input_counts)
        if count != written_counts[name] + dropped_counts.get(name, 0)
    ]:
        raise ValueError(
            f"Rows written and dropped do not add up to the rows read of {mismatched_tables}"
        )
    return repair_log
