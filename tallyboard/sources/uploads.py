"""Read uploaded files as rows of ``src_file``, ``received_at`` and ``file_bytes``.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, which could silently drop an
entire upload. Executors therefore list and read the folders directly. File contents are never shuffled.
"""

from __future__ import annotations

import fnmatch
import math
import uuid
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    replace,
    struct,
    substring_index,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tallyboard import filesystem
from tallyboard.operators.sizing import task_count_for_size
from tallyboard.scratch import materialize_with_metrics
from tallyboard.sources import folders

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(folders)

ANY_FILE = "*"

# Keep tasks small: workbooks are zipped XML, which expands tenfold and is slow to parse.
BYTES_PER_TASK = 16 * 2**20

_MANIFEST_SCHEMA = "src_file string, received_at timestamp_ntz, size bigint"


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def file_name() -> Column:
    """Return the basename of ``src_file``."""
    return substring_index("src_file", "/", -1)


def list_uploads(
    spark: SparkSession, folder: str, pattern: str = ANY_FILE
) -> DataFrame:
    """List ``src_file``, ``received_at`` and ``size`` for every file under ``folder`` whose name matches the glob."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"The upload folder {folder} does not exist")
    uri = filesystem.arrow_uri(spark, folder)
    schema = from_arrow_schema(folders.ENTRY_SCHEMA)
    top_level = spark.range(1, numPartitions=1).mapInArrow(
        partial(folders.list_top, uri=uri), schema
    )
    entries = top_level.repartition(task_count_for_size(spark), "src_file").mapInArrow(
        partial(folders.list_below, uri=uri), schema
    )
    files = entries.where(
        col("size").isNotNull() & file_name().rlike(rf"\A{fnmatch.translate(pattern)}")
    )
    return files.select(
        "src_file",
        col("modified_at").cast("timestamp_ntz").alias("received_at"),
        "size",
    )


def read_uploads(listing: DataFrame, folder: str, with_bytes: bool = True) -> DataFrame:
    """Add ``file_bytes`` to a :func:`list_uploads` result. Files are only opened if that column is used.

    If ``with_bytes`` is false, add ``location`` instead, so the decoding task can read one file at a time.
    """
    uri = filesystem.arrow_uri(listing.sparkSession, folder)
    if not with_bytes:
        location = struct(lit(uri).alias("folder"), col("src_file").alias("name"))
        return listing.select("src_file", "received_at", location.alias("location"))

    def read_bytes(names: pa.Array) -> pa.Array:
        return folders.read_files(names, uri)

    return listing.select(
        "src_file",
        "received_at",
        arrow_udf(read_bytes, "binary")("src_file").alias("file_bytes"),
    )


def scan_uploads(
    spark: SparkSession,
    folder: str,
    pattern: str = ANY_FILE,
    required: bool = False,
    with_bytes: bool = True,
) -> DataFrame:
    """Snapshot the :func:`list_uploads` listing, repartition it evenly across the cluster and read the files."""
    listing, metrics = materialize_with_metrics(
        list_uploads(spark, folder, pattern), files=count("*"), size=F.sum("size")
    )
    if required and not metrics["files"]:
        raise FileNotFoundError(f"{folder} holds no file named {pattern}")
    repartitioned = listing.repartition(
        task_count_for_size(spark, metrics["size"] or 0, BYTES_PER_TASK), "src_file"
    )
    return read_uploads(repartitioned, folder, with_bytes)


def write_upload_manifests(
    listing: DataFrame, manifest_dir: str, bytes_per_manifest: int | None = None
) -> None:
    """Atomically append the :func:`list_uploads` rows that are not yet recorded in ``manifest_dir``.

    If set, ``bytes_per_manifest`` is the approximate total size of the files listed in each new manifest.
    """
    spark = listing.sparkSession
    filesystem.make_folder(spark, manifest_dir)
    recorded_files = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        manifest_dir, recursiveFileLookup=True
    )
    unrecorded_files = listing.join(recorded_files, "src_file", "left_anti")
    new_files, metrics = materialize_with_metrics(
        unrecorded_files, files=count("*"), size=F.sum("size")
    )
    if not metrics["files"]:
        return
    if bytes_per_manifest:
        num_partitions = min(
            metrics["files"], math.ceil(metrics["size"] / bytes_per_manifest)
        )
        new_files = new_files.repartitionByRange(
            max(num_partitions, 1), "received_at", "src_file"
        )
    filesystem.publish_folder(
        spark, filesystem.join(manifest_dir, uuid.uuid4().hex), new_files.write.parquet
    )


def stream_uploads(reader: DataStreamReader, manifest_dir: str) -> DataFrame:
    """Stream the entries that :func:`write_upload_manifests` adds to ``manifest_dir``, emitting each file once.

    Streaming the upload folder directly would fetch the status of every file in it, including irrelevant ones, in a
    single process on every trigger.
    """
    return reader.schema(_MANIFEST_SCHEMA).parquet(
        manifest_dir, recursiveFileLookup=True
    )
