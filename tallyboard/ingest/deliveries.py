"""Validate and decode deliveries. Each delivery is a directory expected to contain the same 13 workbooks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    left,
    length,
    lit,
    posexplode,
    when,
)

from tallyboard.functions.text import normalize_header
from tallyboard.operators.columns import select_columns
from tallyboard.operators.rows import filter_equals
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sources import xlsx
from tallyboard.sources.catalog import (
    CALL_REPORT_ROWS,
    DELIVERY_WORKBOOKS,
    FLAT_SOURCES,
    Source,
    Tables,
    Workbook,
)
from tallyboard.sources.uploads import file_name
from tallyboard.sources.workbooks import (
    MISSING,
    OK,
    decode_workbooks,
    get_file_statuses,
    extract_grid_rows,
    lookup_by_file_name,
    extract_typed_rows,
)

RECORDS_TABLE = "workbook_records"
_FILE_RECORDS = "files"


def delivery_name() -> Column:
    """Return the directory part of ``src_file``, or an empty string if it has none."""
    return left("src_file", length("src_file") - length(file_name()) - 1)


def check_deliveries(
    uploads_df: DataFrame,
    records_df: DataFrame,
    workbooks: Sequence[Workbook] = DELIVERY_WORKBOOKS,
) -> DataFrame:
    """Return the ``status`` of each expected file in each delivery. Any directory containing a file counts as a delivery."""
    expected_df = (
        uploads_df.select(delivery_name().alias("delivery"))
        .distinct()
        .withColumn(
            "file_name", explode(lit([workbook.file_name for workbook in workbooks]))
        )
    )
    statuses_df = get_file_statuses(records_df).withColumns(
        {"delivery": delivery_name(), "file_name": file_name()}
    )
    return expected_df.join(statuses_df, ["delivery", "file_name"], "left").select(
        "delivery",
        "file_name",
        coalesce("status", lit(MISSING)).alias("status"),
        "absent_headers",
        "reason",
    )


def list_delivery_errors(statuses_df: DataFrame) -> DataFrame:
    """Return one row per missing file, unreadable file or missing header, so each site knows what to re-upload."""
    return statuses_df.filter(col("status") != OK).select(
        "delivery",
        "file_name",
        "status",
        explode_outer("absent_headers").alias("absent_header"),
        "reason",
    )


def summarize_header_drift(
    records_df: DataFrame, workbooks: Sequence[Workbook] = DELIVERY_WORKBOOKS
) -> DataFrame:
    """Return the file count, spelling count and column position range per file name and normalized header."""
    required_headers = lookup_by_file_name(
        {
            workbook.file_name: workbook.headers
            for workbook in workbooks
            if workbook.headers
        }
    )
    headers_df = (
        records_df.filter(col("src_row").isNull())
        .select("src_file", posexplode("cells").alias("index", "cell"))
        .filter(col("cell.kind") == xlsx.TEXT)
        .withColumns(
            {"file_name": file_name(), "header": normalize_header(col("cell.text"))}
        )
        .withColumn("required", array_contains(required_headers, col("header")))
    )
    return headers_df.groupBy("file_name", "header").agg(
        count_distinct("src_file").alias("files"),
        count_distinct("cell.text").alias("spellings"),
        (F.min("index") + 1).alias("min_column"),
        (F.max("index") + 1).alias("max_column"),
        F.max("required").alias("required"),
    )


def build_source_table(
    records_df: DataFrame,
    workbooks: Sequence[Workbook],
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Convert one source's workbook records to its table schema. Columns the workbooks do not provide are null."""
    source = workbooks[0].source
    typed_df = extract_typed_rows(
        records_df, source.headed_fields, config.formats_of(source.name)
    )
    implied_columns = {
        field.name: lookup_by_file_name(
            {workbook.file_name: workbook.implied(field.name) for workbook in workbooks}
        ).cast(field.data_type)
        for field in source.fields
        if field.header is None
    }
    return select_columns(typed_df.withColumns(implied_columns), source.schema.names)


class DecodedUploads:
    """Uploads decoded once into a staging table, partitioned by source so that each reader scans only its own rows."""

    def __init__(
        self, uploads_df: DataFrame, workbooks: Sequence[Workbook], output: RunOutput
    ):
        self.workbooks = workbooks
        source_name = lookup_by_file_name(
            {workbook.file_name: workbook.source.name for workbook in workbooks}
        )
        records_df = decode_workbooks(uploads_df, workbooks).withColumn(
            "source",
            when(col("src_row").isNull(), _FILE_RECORDS).otherwise(source_name),
        )
        self._records = output.stage(
            RECORDS_TABLE,
            records_df.hint("rebalance", "source"),
            partition_by=["source"],
        )

    @property
    def files(self) -> DataFrame:
        """One metadata record per file, containing its header and validation errors."""
        return filter_equals(self._records, "source", _FILE_RECORDS)

    def table(self, source: Source, config: ScorecardConfig = DEFAULTS) -> DataFrame:
        """Return the typed rows from all valid workbooks for ``source``."""
        source_workbooks = [
            workbook for workbook in self.workbooks if workbook.source == source
        ]
        return build_source_table(
            filter_equals(self._records, "source", source.name),
            source_workbooks,
            config,
        )

    def call_reports(self, report_month: dt.date) -> DataFrame:
        """Return the call report grid rows. Reports do not include their month, so the caller must supply it."""
        grid_df = extract_grid_rows(
            filter_equals(self._records, "source", CALL_REPORT_ROWS.name)
        )
        return grid_df.withColumn("report_month", lit(report_month)).select(
            CALL_REPORT_ROWS.schema.names
        )

    def sources(
        self, report_month: dt.date, config: ScorecardConfig = DEFAULTS
    ) -> Tables:
        """Return all scorecard source tables, keyed by name."""
        flat_tables = {
            source.name: self.table(source, config) for source in FLAT_SOURCES
        }
        return {**flat_tables, CALL_REPORT_ROWS.name: self.call_reports(report_month)}
