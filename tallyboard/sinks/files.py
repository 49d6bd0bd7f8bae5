"""Restore uploaded files from an archive table to the filesystem."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from tallyboard import filesystem
from tallyboard.session import with_settings
from tallyboard.sources import folders
from tallyboard.sources.uploads import percent_decode, scan_uploads

_ESCAPE_MARKER = "%00"

# Each row holds a whole file, and by default a Python worker receives up to 10,000 rows per Arrow batch.
_SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}


def _sanitize_path(path: Column) -> Column:
    """Escape paths that allow directory traversal or that Spark would ignore or reject. Safe paths are unchanged."""
    escaped = replace(replace(path, lit("%"), lit("%25")), lit(":"), lit("%3A"))
    return regexp_replace(escaped, r"(?<![^/])(?=[._/]|\z)", _ESCAPE_MARKER)


def unpack_uploads(uploads_df: DataFrame, output_dir: str) -> None:
    """Write each row to ``output_dir/src_file`` on the executors. Task retries are idempotent."""
    filesystem.make_folder(uploads_df.sparkSession, output_dir)
    write_fn = partial(
        folders.write_files,
        uri=filesystem.arrow_uri(uploads_df.sparkSession, output_dir),
    )
    files_df = uploads_df.select(
        _sanitize_path(col("src_file")).alias("src_file"), "file_bytes"
    )
    with_settings(files_df, _SMALL_ARROW_BATCH_SETTINGS).mapInArrow(
        write_fn, "src_file string"
    ).write.format("noop").mode("append").save()


def restore_uploads(
    uploads_df: DataFrame, output_dir: str, with_bytes: bool = True
) -> DataFrame:
    """Unpack an archive into ``output_dir`` and scan the files, preserving their archived ``src_file`` names."""
    unpack_uploads(uploads_df, output_dir)
    archived_name = percent_decode(
        replace(col("src_file"), lit(_ESCAPE_MARKER), lit(""))
    )
    return scan_uploads(
        uploads_df.sparkSession, output_dir, with_bytes=with_bytes
    ).withColumn("src_file", archived_name)
