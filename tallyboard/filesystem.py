"""Lightweight metadata operations on any file system accessible to the Spark session.

PySpark has no API for these, so this is the only module that calls into the JVM directly.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path segments to a folder, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a JVM class by its fully qualified name, avoiding one Py4J call per package segment."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a PyArrow-compatible URI for a path."""
    return re.sub(r"^s3[an]:", "s3:", qualified_uri(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _sibling_temp_path(path: str) -> str:
    return join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Publish a folder atomically by calling ``write`` on a temporary path and renaming it. Skip if it exists."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(target_path):
        write(temp_path := _sibling_temp_path(path))
        if fs.exists(target_path) or not fs.rename(
            _resolve_hadoop_path(spark, temp_path)[1], target_path
        ):
            raise FileExistsError(f"{path} was already written by another run")


def write_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, _sibling_temp_path(path))
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document).encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was already written by another run")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a table scan with only filters and column pruning, so rereading it recomputes nothing."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Filter", "Project") and plan.outputSet().subsetOf(
        plan.inputSet()
    ):
        plan = plan.child()
    return plan.nodeName() in ("LogicalRelation", "LocalRelation")


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df`` in bytes from plan statistics, without running a job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).computeStats().sizeInBytes()))
        for index in range(scans.size())
    )
