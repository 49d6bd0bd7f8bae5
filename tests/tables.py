"""Helpers for building small source tables in tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyboard.operators.literals import literal_table
from tallyboard.sources.catalog import SCORECARD_SOURCES, SOURCES

at = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def add_ingestion_metadata(
    rows: Iterable[tuple], source_file: str = "sheet.xlsx", received: str = "2023-01-10"
) -> list[tuple]:
    """Prepend the source file, row number and received timestamp to each row."""
    return [
        (source_file, row_number, at(received), *row)
        for row_number, row in enumerate(rows, start=1)
    ]


def create_source_df(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    return literal_table(spark, rows, SOURCES[name].schema.toDDL())


def create_source_dfs(
    spark: SparkSession, **tables: list[tuple]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each scorecard source. Sources omitted from ``tables`` are empty."""
    return {
        source.name: create_source_df(spark, source.name, tables.get(source.name, []))
        for source in SCORECARD_SOURCES
    }


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each ingested source table as Parquet and return the directory. Sources omitted from ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, source in SOURCES.items():
        records = [
            dict(zip(source.schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(source.schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
