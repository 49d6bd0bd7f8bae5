"""Profiling jobs for the loaded exports. Each job takes the input directory that contains them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyboard.operators.rows import union_by_name
from tallyboard.profiling import (
    alerts,
    completeness,
    correlations,
    distributions,
    drift,
    estimates,
)
from tallyboard.profiling.previews import PREVIEW_ROWS, preview
from tallyboard.profiling.report import write_profile
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate
from tallyboard.sources.catalog import (
    ATTENDANCE,
    CSAT_SURVEYS,
    FLAT_SOURCES,
    MAIL_MESSAGES,
    NUMERIC_SOURCES,
    SOURCES,
    SYSTEM_EXPORTS,
    TALLY_BO,
    Source,
)
from tallyboard.sources.tables import scan_source, scan_sources_by_name

# The column that identifies each export within a source, and the sources or exports with a longer preview tail.
PREVIEW_SPLIT_COLUMNS = {"mail_messages": "market", "case_closures": "feed"}
PREVIEW_TAIL_OVERRIDES = {
    "attendance": {"": 12},
    "mail_messages": {"BEFR": 10},
    "case_closures": {"archived": 10},
}


def profile_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    source: Source = ATTENDANCE,
) -> DataFrame:
    """Write the full profiling report of one flat source, for review before loading."""
    output = RunOutput(spark, output_dir, run_date)
    return write_profile(
        scan_source(spark, input_dir, source), source.name, output
    ).drop("source_table")


def profile_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size, incomplete row count and duplicate row count of every flat source."""
    return completeness.profile_sources(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def profile_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows and columns of every flat source."""
    return completeness.profile_shape(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def profile_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the data type, null count and duplicate value count of every source column."""
    return completeness.profile_columns(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def profile_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the nulls in every source column."""
    return completeness.profile_null_counts(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def count_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the duplicate rows in every flat source, excluding first occurrences."""
    return completeness.count_duplicate_rows(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def count_duplicate_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the duplicate values in every source column, excluding first occurrences."""
    return completeness.count_duplicate_values(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def incomplete_attendance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each attendance row has missing values, and list the affected columns."""
    flagged_df = completeness.flag_incomplete_rows(
        scan_source(spark, input_dir, ATTENDANCE)
    )
    return flagged_df.select("src_file", "src_row", "incomplete", "missing_columns")


def profile_gap_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows and files for each combination of null columns in every flat source."""
    return completeness.profile_null_patterns(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def profile_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute descriptive statistics for every flat source, according to its column types."""
    return distributions.profile_describe(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def describe_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for every numeric source column."""
    return distributions.describe_numbers(
        scan_sources_by_name(spark, input_dir, NUMERIC_SOURCES)
    )


def describe_timestamps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact range, mean and quartiles of each export's event time, to show which period it covers."""
    return distributions.describe_timestamps(
        scan_sources_by_name(spark, input_dir, SYSTEM_EXPORTS)
    )


def describe_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, distinct count, most frequent value and length range of every text column."""
    return distributions.describe_text(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def profile_top_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most frequent values in the system exports, to spot label variants and skewed keys."""
    return distributions.top_values(
        scan_sources_by_name(spark, input_dir, SYSTEM_EXPORTS)
    )


def profile_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an equal-width histogram for every numeric source column."""
    return distributions.histograms(
        scan_sources_by_name(spark, input_dir, NUMERIC_SOURCES)
    )


def profile_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the numeric columns of each source."""
    return correlations.correlations(
        scan_sources_by_name(spark, input_dir, [ATTENDANCE, TALLY_BO, CSAT_SURVEYS])
    )


def profile_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return inferred semantic types, associations and ranked warnings for every flat source."""
    return alerts.profile_alerts(scan_sources_by_name(spark, input_dir, FLAT_SOURCES))


def approx_distinct_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of every source column."""
    return estimates.approx_distinct(
        scan_sources_by_name(spark, input_dir, FLAT_SOURCES)
    )


def approx_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric source column."""
    return estimates.approx_quantiles(
        scan_sources_by_name(spark, input_dir, NUMERIC_SOURCES)
    )


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the most frequent authors and case numbers in the mail export, without counting every value."""
    mail_df = scan_source(spark, input_dir, MAIL_MESSAGES).select(
        "cree_par", "numero_requete"
    )
    return estimates.approx_frequent({MAIL_MESSAGES.name: mail_df}).drop("source_table")


def profile_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-column drift between consecutive arrival months for every dated source."""
    return drift.profile_drift(
        scan_sources_by_name(
            spark, input_dir, [source for source in FLAT_SOURCES if source.date]
        )
    )


def source_previews(
    spark: SparkSession,
    input_dir: str,
    source: str = "",
    head: int = PREVIEW_ROWS,
    tail: int = -1,
) -> DataFrame:
    """Preview the first and last rows of one or all flat sources. A negative ``tail`` uses each source's default."""

    def preview_source(name: str, df: DataFrame) -> DataFrame:
        tail_size, overrides = (
            (PREVIEW_ROWS, PREVIEW_TAIL_OVERRIDES.get(name))
            if tail < 0
            else (tail, None)
        )
        preview_df = preview(
            df, head, tail_size, PREVIEW_SPLIT_COLUMNS.get(name), overrides
        )
        return preview_df.select(lit(name).alias("source_table"), "*")

    tables = scan_sources_by_name(
        spark, input_dir, [SOURCES[source]] if source else FLAT_SOURCES
    )
    return union_by_name(preview_source(name, df) for name, df in tables.items())
