"""Entry points for workbook ingestion.

``input_dir`` is either a tree of delivery directories or a directory containing the archive table ``workbooks.parquet``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, posexplode

from tallyboard import filesystem, scratch
from tallyboard.ingest.deliveries import (
    DecodedUploads,
    check_deliveries,
    list_delivery_errors,
    delivery_name,
    summarize_header_drift,
)
from tallyboard.operators.rows import filter_not_null
from tallyboard.operators.sizing import balance_files
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.run import ScorecardRun
from tallyboard.plans.scorecard import SCORECARD_TABLE
from tallyboard.profiling.completeness import profile_shape
from tallyboard.profiling.workbooks import WorkbookProfile
from tallyboard.session import map_concurrently, run_concurrently
from tallyboard.sinks.files import restore_uploads
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate, snapshot_path
from tallyboard.sources import catalog
from tallyboard.sources.catalog import DELIVERY_WORKBOOKS, UPLOADS, Tables, Workbook
from tallyboard.sources.tables import scan_source, scan_sources_by_name, source_path
from tallyboard.sources.uploads import BYTES_PER_TASK, file_name, scan_uploads
from tallyboard.sources.workbooks import (
    infer_column_types,
    decode_workbooks,
    find_invalid_files,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_files"
DELIVERY_ERRORS_TABLE = "delivery_faults"
PROFILE_TABLE = "workbook_profile"
LOADED_FOLDER = "loaded"

# The reporting month implied by the standard file names, such as "FDP JANV".
REPORT_MONTH = dt.date(2023, 1, 1)

_WORKBOOKS_WITH_HEADERS = tuple(
    workbook for workbook in DELIVERY_WORKBOOKS if workbook.headers
)


def _is_archive(spark: SparkSession, input_dir: str) -> bool:
    return filesystem.exists(spark, source_path(input_dir, UPLOADS))


def load_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all uploads for decoding, from either the delivery directories or the archive table in ``input_dir``."""
    if not _is_archive(spark, input_dir):
        return scan_uploads(spark, input_dir, with_bytes=False)
    return balance_files(scan_source(spark, input_dir, UPLOADS), BYTES_PER_TASK)


def _load_as_files(
    spark: SparkSession, input_dir: str, workbooks: Sequence[Workbook] = ()
) -> DataFrame:
    """Load uploads as individual files. An archive is first restored to shared storage."""
    file_filter = (
        file_name().isin([workbook.file_name for workbook in workbooks])
        if workbooks
        else lit(True)
    )
    if not _is_archive(spark, input_dir):
        return scan_uploads(spark, input_dir, with_bytes=False).filter(file_filter)
    archived_df = scan_source(spark, input_dir, UPLOADS).filter(file_filter)
    return restore_uploads(
        archived_df, scratch.new_folder(spark, "uploads"), with_bytes=False
    )


def _report_errors(
    output: RunOutput, table_name: str, errors_df: DataFrame
) -> DataFrame:
    staged_df = output.stage(table_name, errors_df)
    if error_count := output.record(table_name).row_count:
        log.warning(
            "Found %d faults in the uploads; see %s",
            error_count,
            output.table(table_name),
        )
    return staged_df


def decode_or_quarantine(
    uploads_df: DataFrame, workbooks: Sequence[Workbook], output: RunOutput
) -> DecodedUploads:
    """Decode the given workbooks and record invalid files, with the failure reason, in the quarantine table."""
    decoded = DecodedUploads(uploads_df, workbooks, output)
    _report_errors(output, QUARANTINE_TABLE, find_invalid_files(decoded.files))
    return decoded


def load_complete_deliveries(
    uploads_df: DataFrame,
    output: RunOutput,
    report_month: dt.date = REPORT_MONTH,
    workbooks: Sequence[Workbook] = DELIVERY_WORKBOOKS,
    config: ScorecardConfig = DEFAULTS,
) -> Tables:
    """Load the scorecard sources from all valid deliveries and report errors for the rest.

    An invalid delivery is rejected entirely, since a partial load would give its agents plausible but incorrect metrics.
    """
    decoded = DecodedUploads(uploads_df, workbooks, output)
    errors_df, tables = run_concurrently(
        output.spark,
        lambda: _report_errors(
            output,
            DELIVERY_ERRORS_TABLE,
            list_delivery_errors(
                check_deliveries(uploads_df, decoded.files, workbooks)
            ),
        ),
        lambda: decoded.sources(report_month, config),
    )
    is_rejected = delivery_name() == errors_df["delivery"]
    return {
        name: df.join(errors_df, is_rejected, "left_anti")
        for name, df in tables.items()
    }


def run_scorecard_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    report_month: dt.date = REPORT_MONTH,
    workbooks: Sequence[Workbook] = DELIVERY_WORKBOOKS,
    config: ScorecardConfig = DEFAULTS,
    single_file: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline from workbooks: validate deliveries, then stage, merge and publish the complete ones."""
    output = RunOutput(spark, output_dir, run_date)
    sources = load_complete_deliveries(
        _load_as_files(spark, input_dir), output, report_month, workbooks, config
    )
    ScorecardRun(output, config).execute(sources, single_file=single_file)
    return output.read(SCORECARD_TABLE)


def ingest_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    report_month: dt.date = REPORT_MONTH,
    workbooks: Sequence[Workbook] = DELIVERY_WORKBOOKS,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Load the complete deliveries into Parquet source tables for downstream jobs.

    Writes to ``<output_dir>/loaded/run_date=<date>`` and returns the size of each table.
    """
    output = RunOutput(spark, output_dir, run_date)
    snapshot_dir = snapshot_path(output.table(LOADED_FOLDER), output.run_date)
    tables = load_complete_deliveries(
        load_uploads(spark, input_dir), output, report_month, workbooks, config
    )
    output.write_sources(LOADED_FOLDER, tables)
    return profile_shape(
        scan_sources_by_name(spark, snapshot_dir, catalog.SCORECARD_SOURCES)
    )


def run_delivery_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Check every delivery for missing workbooks, unreadable files and missing headers, and report the errors."""
    output = RunOutput(spark, output_dir, run_date)
    uploads_df = load_uploads(spark, input_dir)
    records_df = decode_workbooks(uploads_df, DELIVERY_WORKBOOKS, keep_rows=False)
    statuses_df = output.stage(
        "delivery_check", check_deliveries(uploads_df, records_df)
    )
    _report_errors(output, DELIVERY_ERRORS_TABLE, list_delivery_errors(statuses_df))
    return statuses_df.select(
        "delivery",
        "file_name",
        "status",
        array_size("absent_headers").alias("missing_headers"),
    )


def ingest_mail_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Load both markets' mail workbooks into one typed Parquet table, resolving columns by header."""
    output = RunOutput(spark, output_dir, run_date)
    decoded = decode_or_quarantine(
        _load_as_files(spark, input_dir, catalog.MAIL_FILES), catalog.MAIL_FILES, output
    )
    return output.stage(
        "mail_messages", decoded.table(catalog.MAIL_MESSAGES).drop("received_at")
    )


def ingest_attendance_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    banner_rows: int = catalog.ATTENDANCE_FILE.banner_rows,
) -> DataFrame:
    """Load attendance workbooks into a Parquet table, skipping ``banner_rows`` rows above the header."""
    output = RunOutput(spark, output_dir, run_date)
    workbook = replace(catalog.ATTENDANCE_FILE, banner_rows=banner_rows)
    decoded = decode_or_quarantine(load_uploads(spark, input_dir), [workbook], output)
    return output.stage(
        "attendance", decoded.table(catalog.ATTENDANCE).drop("received_at")
    )


def ingest_call_report_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Load call reports into a Parquet table with one row per non-null cell, including its row and column number."""
    output = RunOutput(spark, output_dir, run_date)
    decoded = decode_or_quarantine(
        load_uploads(spark, input_dir), [catalog.CALL_REPORT_FILE], output
    )
    exploded_df = decoded.call_reports(REPORT_MONTH).select(
        "*", posexplode("cells").alias("index", "cell_text")
    )
    cells_df = exploded_df.select(
        "src_file", "src_row", (col("index") + 1).alias("column_no"), "cell_text"
    )
    return output.stage("call_report_cells", filter_not_null(cells_df, "cell_text"))


def report_header_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report differences in header spelling and position across sites, along with any extra columns."""
    records_df = decode_workbooks(
        load_uploads(spark, input_dir), _WORKBOOKS_WITH_HEADERS, keep_rows=False
    )
    return summarize_header_drift(records_df, _WORKBOOKS_WITH_HEADERS)


def profile_workbook_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the completeness and inferred type of every raw workbook column, declared or not, without sampling."""
    records_df = decode_workbooks(
        load_uploads(spark, input_dir), _WORKBOOKS_WITH_HEADERS, all_columns=True
    )
    return infer_column_types(records_df, file_name().alias("file_name"))


def profile_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Profile every raw workbook column and write its statistics, top values, histograms and correlations."""
    output = RunOutput(spark, output_dir, run_date)
    uploads_df = _load_as_files(spark, input_dir, _WORKBOOKS_WITH_HEADERS)
    records_df = scratch.materialize(
        decode_workbooks(uploads_df, _WORKBOOKS_WITH_HEADERS, all_columns=True)
    )
    _, profile = run_concurrently(
        spark,
        lambda: _report_errors(
            output, QUARANTINE_TABLE, find_invalid_files(records_df)
        ),
        lambda: WorkbookProfile(records_df),
    )
    table_builders = {
        PROFILE_TABLE: profile.report,
        "workbook_top_values": profile.top_values,
        "workbook_histograms": profile.histograms,
        "workbook_correlations": profile.correlations,
    }
    map_concurrently(
        spark,
        lambda table_name: output.write(table_name, table_builders[table_name]()),
        table_builders,
    )
    return output.read(PROFILE_TABLE)
