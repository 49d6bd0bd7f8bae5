"""Export tables as CSV for BI tools and validate how the exports read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    length,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tallyboard.functions.dates import normalize_date
from tallyboard.functions.names import as_column
from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.rows import union_by_name
from tallyboard.plans.facts import quality_evaluations
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate
from tallyboard.sources.catalog import CSAT_SURVEYS, EVALUATIONS
from tallyboard.sources.csv import scan_csv, scan_csv_text
from tallyboard.sources.tables import scan_source


def normalize_csv_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, since CSV exports cannot distinguish them."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return nans_as_nulls(df).withColumns(
        {name: nullif(as_column(name), lit("")) for name in string_columns}
    )


def require_same_rows(expected_df: DataFrame, actual_df: DataFrame) -> None:
    """Raise ValueError if the row counts or checksums differ. Summing row hashes avoids shuffling the rows."""

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        columns = [as_column(name) for name in df.columns]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
        return df.select(
            lit(sign).alias("rows"),
            (row_hash.cast("decimal(20,0)") * sign).alias("content"),
        )

    count_diff, checksum_diff = (
        union_by_name(
            [
                compute_signed_hashes(expected_df, 1),
                compute_signed_hashes(actual_df, -1),
            ]
        )
        .agg(F.sum("rows"), F.sum("content"))
        .first()
    )
    if count_diff or checksum_diff:
        raise ValueError(
            f"The export does not read back as written; {count_diff} more rows were written than read"
        )


def export_and_verify(df: DataFrame, output: RunOutput, name: str) -> DataFrame:
    """Export a table as CSV, read it back with the same schema, verify the round trip and return the reloaded rows."""
    reloaded_df = scan_csv(df.sparkSession, output.export(name, df), df.schema)
    require_same_rows(normalize_csv_nulls(df), reloaded_df)
    return reloaded_df


def _infer_field_type(column: Column) -> Column:
    def all_match(condition: Column) -> Column:
        return count_if(condition) == count(column)

    return (
        when(count(column) == 0, "empty")
        .when(
            all_match(
                (length(column) == 10)
                & normalize_date(column, ["yyyy-MM-dd"]).isNotNull()
            ),
            "date",
        )
        .when(all_match(column.rlike(r"\A[-+]?[0-9]++\z")), "integer")
        .when(
            all_match(
                column.rlike(
                    r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
                )
            ),
            "number",
        )
        .otherwise("text")
    )


def inspect_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return each CSV column's name, position, inferred type, row count and non-null count from one full scan."""
    raw_df = scan_csv_text(spark, path)
    column_profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            _infer_field_type(as_column(name)).alias("inferred_kind"),
            count("*").alias("row_count"),
            count(as_column(name)).alias("non_null"),
        )
        for position, name in enumerate(raw_df.columns, start=1)
    )
    return raw_df.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )


def export_customer_surveys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Export the customer surveys, including free-text comments, and return the rows read back from the CSV."""
    surveys_df = scan_source(spark, input_dir, CSAT_SURVEYS).drop("received_at")
    return export_and_verify(
        surveys_df, RunOutput(spark, output_dir, run_date), "csat_surveys_csv"
    )


def inspect_evaluation_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Export the evaluation fact table as CSV and profile its columns as read without a schema."""
    evaluations_df = quality_evaluations(scan_source(spark, input_dir, EVALUATIONS))
    return inspect_csv(
        spark,
        RunOutput(spark, output_dir, run_date).export(
            "quality_evaluations_csv", evaluations_df
        ),
    )
