"""Row-level cleaning steps. Results keep ``src_file`` and ``src_row`` for lineage back to the source sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, month, posexplode, year

from tallyboard.functions.dates import (
    day_number_to_date,
    duration_to_seconds,
    normalize_date,
)
from tallyboard.functions.numbers import row_total
from tallyboard.functions.text import first_token, normalize_key, trim_label
from tallyboard.operators import columns, rows
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.reshape import split_stacked_tables
from tallyboard.plans.config import DEFAULTS
from tallyboard.plans.facts import quality_evaluations
from tallyboard.profiling.completeness import flag_incomplete_rows
from tallyboard.sources import catalog
from tallyboard.sources.tables import scan_source


def _scan_sheet_rows(
    spark: SparkSession, input_dir: str, source: catalog.Source
) -> DataFrame:
    return columns.nans_as_nulls(scan_source(spark, input_dir, source)).drop(
        "received_at"
    )


def _explode_non_null_cells(grid: DataFrame) -> DataFrame:
    cells = grid.select(
        *FILE_ORDER, "report_month", posexplode("cells").alias("column_no", "cell_text")
    )
    return rows.filter_not_null(cells, "cell_text").withColumn(
        "column_no", col("column_no") + 1
    )


def renamed_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the raw roster's columns to match the fact tables."""
    roster = _scan_sheet_rows(spark, input_dir, catalog.ROSTER)
    return columns.rename_columns(
        roster, {"log_sf": "login", "fiche_de_presence": "agent"}
    )


def normalized_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize all roster values for comparison."""
    return columns.normalize_all_columns(
        _scan_sheet_rows(spark, input_dir, catalog.ROSTER).drop(*FILE_ORDER)
    )


def counted_mail_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the columns used by the mail fact table."""
    mails = _scan_sheet_rows(spark, input_dir, catalog.MAIL_MESSAGES)
    return columns.select_columns(
        mails, ["date_message", "cree_par", "market", "numero_requete"]
    )


def closures_without_case_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the case number columns, which exist only in the ingested export, so closures match their workbooks."""
    closures = _scan_sheet_rows(spark, input_dir, catalog.CASE_CLOSURES)
    return columns.drop_columns(closures, ["numero_requete", "requete_parente"])


def evaluations_keys_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reorder the evaluation columns so the timestamp and agent come first."""
    return columns.move_keys_first(
        _scan_sheet_rows(spark, input_dir, catalog.EVALUATIONS),
        ["date_evaluation", "agent"],
    )


def mail_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the CSAT surveys whose origin exactly matches the mail channel's origin."""
    return rows.filter_equals(
        _scan_sheet_rows(spark, input_dir, catalog.CSAT_SURVEYS),
        "origin",
        DEFAULTS.mail_origin,
    )


def report_row_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the first token of each call report row as its candidate login."""
    grid = _scan_sheet_rows(spark, input_dir, catalog.CALL_REPORT_ROWS)
    return grid.select(*FILE_ORDER, first_token(get("cells", 0)).alias("login"))


def report_agent_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter call report rows to those with the agent login prefix."""
    return rows.filter_prefix(
        report_row_labels(spark, input_dir), "login", DEFAULTS.login_prefix
    )


def report_day_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse call report column headers as dates, returning null for totals and invalid days."""
    blocks = split_stacked_tables(
        scan_source(spark, input_dir, catalog.CALL_REPORT_ROWS)
    )
    headers = _explode_non_null_cells(
        blocks.filter(col("src_row") == col("first_row"))
    ).filter(col("column_no") > 1)
    work_date = day_number_to_date(
        "cell_text", year("report_month"), month("report_month")
    )
    return headers.withColumn("work_date", work_date)


def report_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each non-null call report cell as a duration in seconds."""
    cells = _explode_non_null_cells(
        scan_source(spark, input_dir, catalog.CALL_REPORT_ROWS)
    )
    return cells.withColumn("duration_seconds", duration_to_seconds("cell_text"))


def active_tally_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop BO rows with no activity."""
    return rows.drop_inactive_rows(
        _scan_sheet_rows(spark, input_dir, catalog.TALLY_BO), catalog.BO_ACTIVITIES
    )


def zero_filled_tallies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill null activity counts in BO rows with 0."""
    return rows.fill_zero(
        _scan_sheet_rows(spark, input_dir, catalog.TALLY_BO), catalog.BO_ACTIVITIES
    )


def whole_evaluation_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast both counts in the evaluation fact table to integers, keeping nulls for channels without evaluations."""
    fact = quality_evaluations(scan_source(spark, input_dir, catalog.EVALUATIONS))
    return columns.cast_nullable_int(fact, ["retour_mail", "retour_call"])


def zero_filled_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill null attendance hours with 0, on worked days only."""
    return rows.fill_zero_if_active(
        _scan_sheet_rows(spark, input_dir, catalog.ATTENDANCE), catalog.HOUR_COLUMNS
    )


def total_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the hours in each attendance row. The total determines whether the row counts as a worked day."""
    attendance = _scan_sheet_rows(spark, input_dir, catalog.ATTENDANCE)
    return attendance.select(
        *FILE_ORDER, row_total(catalog.HOUR_COLUMNS).alias("hours")
    )


def attendance_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each manually entered attendance date with its parsed value."""
    attendance = _scan_sheet_rows(spark, input_dir, catalog.ATTENDANCE)
    return attendance.select(
        *FILE_ORDER, "date_saisie", normalize_date("date_saisie").alias("work_date")
    )


def mail_logins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each mail's author with the normalized login used for aggregation."""
    mails = _scan_sheet_rows(spark, input_dir, catalog.MAIL_MESSAGES)
    return mails.select(
        *FILE_ORDER, "cree_par", normalize_key("cree_par").alias("login")
    )


def closing_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim each case closure's status for comparison."""
    return _scan_sheet_rows(spark, input_dir, catalog.CASE_CLOSURES).select(
        *FILE_ORDER, trim_label("statut").alias("statut")
    )


def repaired_origins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair the encoding of each CSAT survey's origin for comparison."""
    return columns.repair_encoding(
        _scan_sheet_rows(spark, input_dir, catalog.CSAT_SURVEYS).select(
            *FILE_ORDER, "origin"
        ),
        ["origin"],
    )


def incomplete_evaluations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every evaluation with an ``incomplete`` flag and the columns that have missing values."""
    flagged = flag_incomplete_rows(
        _scan_sheet_rows(spark, input_dir, catalog.EVALUATIONS)
    )
    return flagged.select(*FILE_ORDER, "incomplete", "missing_columns")
