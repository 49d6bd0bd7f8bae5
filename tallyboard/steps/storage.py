"""Steps that read stored exports and round-trip data through the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from tallyboard import scratch
from tallyboard.ingest.jobs import QUARANTINE_TABLE
from tallyboard.operators.columns import rename_columns
from tallyboard.plans.facts import closed_cases
from tallyboard.plans.jobs import WRITTEN_WORK_FACTS, stage_tables
from tallyboard.plans.run import AUDIT_TABLE, ScorecardRun
from tallyboard.quality import arrivals
from tallyboard.sinks.csv import sink_csv
from tallyboard.sinks.files import unpack_uploads
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import scan_parquet, sink_parquet
from tallyboard.sources import catalog
from tallyboard.sources.csv import scan_csv
from tallyboard.sources.tables import scan_source, scan_sources_by_name
from tallyboard.sources.uploads import file_name
from tallyboard.sources.workbooks import (
    scan_cell_grid,
    scan_workbooks,
    scan_workbooks_offset,
)


def _restore_workbook_uploads(
    spark: SparkSession, input_dir: str, workbook: catalog.Workbook
) -> str:
    """Extract all archived uploads of a workbook to a scratch directory and return its path."""
    folder = scratch.new_folder(spark, "uploads")
    unpack_uploads(
        scan_source(spark, input_dir, catalog.UPLOADS).filter(
            file_name() == workbook.file_name
        ),
        folder,
    )
    return folder


def _permissive_read_options(spark: SparkSession, output_dir: str | None) -> dict:
    return {
        "strict": False,
        "quarantine": RunOutput(spark, output_dir).table(QUARANTINE_TABLE),
    }


def satisfaction_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read typed rows from the CSAT workbooks, quarantining invalid files."""
    workbook = catalog.CSAT_FILE
    folder = _restore_workbook_uploads(spark, input_dir, workbook)
    df = scan_workbooks(
        spark,
        folder,
        workbook.source.sheet_schema,
        **_permissive_read_options(spark, output_dir),
    )
    return rename_columns(df, workbook.source.names_by_header).drop("received_at")


def attendance_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read typed rows from the attendance workbooks, skipping banner rows and quarantining invalid files."""
    workbook = catalog.ATTENDANCE_FILE
    folder = _restore_workbook_uploads(spark, input_dir, workbook)
    schema = workbook.source.sheet_schema
    df = scan_workbooks_offset(
        spark,
        folder,
        schema,
        workbook.banner_rows,
        **_permissive_read_options(spark, output_dir),
    )
    return rename_columns(df, workbook.source.names_by_header).drop("received_at")


def call_report_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read call reports with each row's cells serialized as a JSON array, quarantining unreadable files."""
    grid_df = scan_cell_grid(
        spark,
        _restore_workbook_uploads(spark, input_dir, catalog.CALL_REPORT_FILE),
        **_permissive_read_options(spark, output_dir),
    )
    return grid_df.select("src_file", "src_row", to_json("cells").alias("cells"))


def source_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify that each scorecard source is readable and return its row count and arrival time range."""
    return arrivals.build_source_inventory(
        scan_sources_by_name(spark, input_dir, catalog.SCORECARD_SOURCES)
    )


def snapshot_source(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: catalog.Source = catalog.MAIL_MESSAGES,
) -> DataFrame:
    """Snapshot a source for the run date, so that a disputed run can be reproduced from the same input."""
    output = RunOutput(spark, output_dir)
    sink_parquet(
        scan_source(spark, input_dir, source),
        output.table(source.name),
        output.run_date,
    )
    return scan_parquet(spark, output.table(source.name), output.run_date)


def snapshot_closures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the closed-case fact table from a snapshot of its source."""
    return closed_cases(
        snapshot_source(spark, input_dir, output_dir, catalog.CASE_CLOSURES)
    )


def _export_closed_cases(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[DataFrame, str]:
    output = RunOutput(spark, output_dir)
    fact_df = closed_cases(scan_source(spark, input_dir, catalog.CASE_CLOSURES))
    return fact_df, sink_csv(
        fact_df,
        output.table("closed_cases_csv"),
        output.run_date,
        sort_by=["login", "work_date"],
    )


def exported_closed_cases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the closed-case fact table to CSV and read it back with an explicit schema, as a BI tool would."""
    fact_df, path = _export_closed_cases(spark, input_dir, output_dir)
    return scan_csv(spark, path, fact_df.schema)


def inferred_closed_cases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the closed-case fact table to CSV and read it back with schema inference."""
    _, path = _export_closed_cases(spark, input_dir, output_dir)
    return scan_csv(spark, path)


def staged_sizes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the written-work fact tables and return their row and column counts from the audit table."""
    output = RunOutput(spark, output_dir)
    stage_tables(output, input_dir, WRITTEN_WORK_FACTS)
    ScorecardRun(output).write_audit()
    return output.read(AUDIT_TABLE).drop("finished_in_start")
