"""Read and write tables in a run's output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyboard import filesystem, scratch
from tallyboard.session import map_concurrently
from tallyboard.sinks.csv import sink_csv
from tallyboard.sinks.snapshots import (
    AuditRecord,
    RunDate,
    parse_run_date,
    read_audit_record,
    scan_parquet,
    sink_parquet,
    snapshot_path,
    write_audited,
)
from tallyboard.sources.catalog import SOURCES, Tables
from tallyboard.sources.tables import source_path


class RunOutput:
    """Named tables that share an output directory and a run date.

    ``folder`` defaults to a new directory on shared storage, and ``run_date`` defaults to today.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        run_date: RunDate | None = None,
    ):
        self.spark = spark
        self.folder = folder or scratch.new_folder(spark, "run")
        self.run_date = parse_run_date(run_date)

    def table(self, name: str) -> str:
        """Return the table's base path, which holds its snapshots for all run dates."""
        return filesystem.join(self.folder, name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), start: int = 1
    ) -> str:
        """Write this run date's Parquet snapshot and return its path.

        ``start`` is the run attempt number stored in the audit record.
        """
        return sink_parquet(df, self.table(name), self.run_date, partition_by, start)

    def read(self, name: str) -> DataFrame:
        """Read this run date's completed snapshot; raise FileNotFoundError naming the table if there is none."""
        return scan_parquet(self.spark, self.table(name), self.run_date)

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a snapshot and return a scan of it."""
        self.write(name, df, partition_by)
        return self.read(name)

    def write_sources(self, name: str, tables: Tables) -> dict[str, int]:
        """Write source tables under one snapshot directory for downstream jobs and return their row counts."""
        snapshot_dir = snapshot_path(self.table(name), self.run_date)

        def write_source(source: str) -> int:
            path = source_path(snapshot_dir, SOURCES[source])
            record = write_audited(
                tables[source],
                path,
                lambda out_df: out_df.write.mode("overwrite").parquet(path),
            )
            return record.row_count

        return dict(zip(tables, map_concurrently(self.spark, write_source, tables)))

    def export(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        single_file: bool = False,
        start: int = 1,
    ) -> str:
        """Write this run date's CSV snapshot and return its path."""
        return sink_csv(
            df, self.table(name), self.run_date, single_file, sort_by, start
        )

    def record(self, name: str) -> AuditRecord | None:
        """Return the table's audit record for this run date, or None if there is no completed snapshot."""
        return read_audit_record(self.spark, self.table(name), self.run_date)
