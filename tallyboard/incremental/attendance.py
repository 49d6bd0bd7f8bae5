"""Current attendance table: one record per agent and work date, upserted as corrections arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyboard import filesystem
from tallyboard.functions.dates import MONTH_FIRST, normalize_date, truncate_to_week
from tallyboard.functions.text import normalize_key
from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.rows import filter_not_null
from tallyboard.session import run_concurrently
from tallyboard.sinks.merge_table import BatchId, MergeTable
from tallyboard.sources.catalog import HOUR_COLUMNS

_KEY_COLUMNS = ("agent", "work_date")
_RECORD_SCHEMA = (
    "received_at timestamp_ntz, src_file string, src_row bigint, "
    "h_prod_sc_fr double, h_prod_sc_befr double, rs_bo_pdd double"
)


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_record = F.max(struct("received_at", "src_file", "src_row", *HOUR_COLUMNS))
    latest_df = df.groupBy(*_KEY_COLUMNS).agg(
        latest_record.alias("last"), F.sum("versions").alias("versions")
    )
    return latest_df.select(*_KEY_COLUMNS, "last.*", "versions")


def _upsert_corrections(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _get_latest_records(stored.unionByName(changes))


class CurrentAttendance:
    """Latest attendance record per agent and day. Records keep ``received_at``, so batches can be applied in any order."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        date_formats: Sequence[str] = MONTH_FIRST,
    ):
        self.formats = date_formats
        self.table = MergeTable(
            spark,
            filesystem.join(base_dir, "current"),
            f"agent string, work_date date, {_RECORD_SCHEMA}, versions bigint",
            truncate_to_week("work_date"),
        )
        self.quarantine = MergeTable(
            spark,
            filesystem.join(base_dir, "quarantine"),
            f"date_saisie string, pseudos string, {_RECORD_SCHEMA}, reason string",
        )

    def merge(self, batch_id: BatchId, attendance_df: DataFrame) -> None:
        """Upsert a batch of attendance rows, quarantining those without an agent name or a parseable date."""
        quarantine_reason = when(col("agent").isNull(), "no_agent").when(
            col("work_date").isNull(), "no_date"
        )
        work_date = normalize_date("date_saisie", self.formats)
        normalized_df = nans_as_nulls(attendance_df).withColumns(
            {
                "agent": normalize_key("pseudos"),
                "work_date": work_date,
                "versions": lit(1),
            }
        )
        run_concurrently(
            attendance_df.sparkSession,
            lambda: self.table.upsert(
                batch_id,
                _get_latest_records(filter_not_null(normalized_df, *_KEY_COLUMNS)),
                _upsert_corrections,
            ),
            lambda: self.quarantine.append(
                batch_id,
                filter_not_null(
                    normalized_df.withColumn("reason", quarantine_reason), "reason"
                ),
            ),
        )

    def read(self) -> DataFrame:
        """Return the current records with their source file, source row and ``versions`` count."""
        return self.table.read().select(
            *_KEY_COLUMNS, *HOUR_COLUMNS, "src_file", "src_row", "versions"
        )
