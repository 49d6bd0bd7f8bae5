"""Parquet snapshots by run date, stored as ``<table>/run_date=<date>``.

A snapshot is complete once it contains an audit record, which is written after the data and overwritten with it.
The run date only identifies a snapshot; it never filters rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DateType, StructType

from tallyboard import filesystem
from tallyboard.operators.columns import move_keys_first, select_columns

log = logging.getLogger(__name__)

RunDate = dt.date | str

AUDIT_FILE = "_audit.json"
_FOLDER_PREFIX = "run_date="


@dataclass(frozen=True)
class AuditRecord:
    """Metadata for a completed write; ``start`` is the run attempt that produced it."""

    row_count: int
    column_count: int
    start: int
    schema: dict


def parse_run_date(run_date: RunDate | None) -> dt.date:
    """Parse and validate a run date, defaulting to today if it is None."""
    return dt.date.today() if run_date is None else dt.date.fromisoformat(str(run_date))


def snapshot_path(table: str, run_date: RunDate) -> str:
    """Return the snapshot path for a run date. The date is validated to prevent directory traversal."""
    return filesystem.join(table, f"{_FOLDER_PREFIX}{parse_run_date(run_date)}")


def write_and_count(
    df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> tuple[int, int]:
    """Run ``write_fn`` and return the row and column counts. Rows are counted during the write to avoid a rescan."""
    observation = Observation()
    write_fn(df.observe(observation, count(lit(1)).alias("rows")))
    return observation.get["rows"], len(df.columns)


def write_audited(
    df: DataFrame, path: str, write_fn: Callable[[DataFrame], None], attempt: int = 1
) -> AuditRecord:
    """Run ``write_fn``, which must write to ``path``, then add an audit record to mark the output as complete."""
    row_count, column_count = write_and_count(df, write_fn)
    record = AuditRecord(row_count, column_count, attempt, df.schema.jsonValue())
    filesystem.write_json_atomic(
        df.sparkSession, filesystem.join(path, AUDIT_FILE), asdict(record)
    )
    log.info("Wrote %d rows and %d columns to %s", row_count, column_count, path)
    return record


def read_audit_record(
    spark: SparkSession, table: str, run_date: RunDate
) -> AuditRecord | None:
    """Return a snapshot's audit record, or None if the snapshot is missing or incomplete."""
    path = filesystem.join(snapshot_path(table, run_date), AUDIT_FILE)
    return (
        AuditRecord(**filesystem.read_json(spark, path))
        if filesystem.exists(spark, path)
        else None
    )


def sink_parquet(
    df: DataFrame,
    table: str,
    run_date: RunDate,
    partition_by: Sequence[str] = (),
    attempt: int = 1,
) -> str:
    """Write a snapshot and return its path. A rerun, even with no rows, overwrites only its own run date."""
    path = snapshot_path(table, run_date)

    def write_parquet(out_df: DataFrame) -> None:
        writer = out_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(path)

    write_audited(df, path, write_parquet, attempt)
    return path


def scan_parquet(spark: SparkSession, table: str, run_date: RunDate) -> DataFrame:
    """Read a completed snapshot; raise FileNotFoundError naming the table if there is none."""
    record = read_audit_record(spark, table, run_date)
    if record is None:
        raise FileNotFoundError(
            f"{table} has no finished snapshot for run date {parse_run_date(run_date)}"
        )
    schema = StructType.fromJson(record.schema)
    return select_columns(
        spark.read.schema(schema).parquet(snapshot_path(table, run_date)), schema.names
    )


def list_completed_run_dates(spark: SparkSession, table: str) -> list[dt.date]:
    """Return the run dates that have a completed snapshot, oldest first."""
    names = [
        name
        for name in filesystem.list_names(spark, table)
        if name.startswith(_FOLDER_PREFIX)
    ]
    dates = [parse_run_date(name.removeprefix(_FOLDER_PREFIX)) for name in names]
    return [date for date in dates if read_audit_record(spark, table, date)]


def scan_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """Read all completed snapshots of a table, with ``run_date`` as the first column."""
    dates = list_completed_run_dates(spark, table)
    if not dates:
        raise FileNotFoundError(f"{table} has no finished snapshot")
    schema = StructType.fromJson(read_audit_record(spark, table, dates[-1]).schema).add(
        "run_date", DateType()
    )
    paths = [snapshot_path(table, date) for date in dates]
    return move_keys_first(
        spark.read.schema(schema).option("basePath", table).parquet(*paths),
        ["run_date"],
    )
