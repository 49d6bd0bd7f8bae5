"""Readers for ingested exports, stored as one Parquet table per source at ``<folder>/<source>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyboard import filesystem
from tallyboard.operators.columns import require_columns
from tallyboard.session import map_concurrently
from tallyboard.sources.catalog import Source


def source_path(folder: str, source: Source) -> str:
    """Return the path to a source's Parquet file or directory."""
    return filesystem.join(folder, f"{source.name}.parquet")


def _require_sources_exist(
    spark: SparkSession, folder: str, sources: Sequence[Source]
) -> None:
    missing = [
        source.name
        for source in sources
        if not filesystem.exists(spark, source_path(folder, source))
    ]
    if missing:
        raise FileNotFoundError(f"{folder} lacks the sources {missing}")


def _scan_with_schema(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    path = source_path(folder, source)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise FileNotFoundError(
            f"Source {source.name} has no Parquet files in {path}"
        ) from error
    # Validate first: with an explicit schema, Spark would silently read a missing column as nulls.
    require_columns(df, source.schema.names, f"Source {source.name}")
    # Reuse the DataFrame when the schemas match exactly to avoid listing the files again.
    return (
        df
        if df.schema == source.schema
        else spark.read.schema(source.schema).parquet(path)
    )


def scan_source(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a source with its declared schema. Raise an error naming the source or its columns if missing."""
    _require_sources_exist(spark, folder, [source])
    return _scan_with_schema(spark, folder, source)


def scan_sources(spark: SparkSession, folder: str, *sources: Source) -> list[DataFrame]:
    """Return one DataFrame per source, in the order given. Raise an error listing any missing sources."""
    _require_sources_exist(spark, folder, sources)
    return map_concurrently(
        spark, lambda source: _scan_with_schema(spark, folder, source), sources
    )


def scan_sources_by_name(
    spark: SparkSession, folder: str, sources: Sequence[Source]
) -> dict[str, DataFrame]:
    """Read the required sources into a dict keyed by source name."""
    return dict(
        zip((source.name for source in sources), scan_sources(spark, folder, *sources))
    )
