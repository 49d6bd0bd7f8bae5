"""Helpers that scale task and partition counts to the input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyboard.filesystem import input_bytes
from tallyboard.session import with_settings

# Target number of rows for one task to sort or aggregate in memory.
ROWS_PER_TASK = 1_000_000

# Approximate shuffle size of ROWS_PER_TASK narrow rows. Their in-memory size is at least ten times larger.
_SHUFFLE_BYTES_PER_TASK = 8 * 2**20


def task_count_for_size(
    spark: SparkSession, size: int = 0, size_per_task: int = 1
) -> int:
    """Return the number of tasks needed for ``size``, with the default parallelism as the minimum."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / size_per_task))


def task_count_for_input(df: DataFrame, bytes_per_task: int) -> int:
    """Apply :func:`task_count_for_size` to the on-disk size of the input files of ``df``."""
    return task_count_for_size(df.sparkSession, input_bytes(df), bytes_per_task)


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Apply :func:`task_count_for_size` to the number of rows to sort or aggregate."""
    return task_count_for_size(spark, rows, ROWS_PER_TASK)


def with_shuffle_partitions(df: DataFrame, rows: int) -> DataFrame:
    """Return ``df`` with shuffle partitions sized for up to ``rows`` narrow rows. Call just before computing it.

    Unlike ``repartition``, this preserves partial aggregation before each shuffle, so hot keys stay cheap.
    """
    spark = df.sparkSession
    num_partitions = max(
        task_count_for_rows(spark, rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_SHUFFLE_BYTES_PER_TASK),
    }
    return with_settings(df, settings)


def balance_files(files: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition an archive table evenly by file, since a scan reads a whole row group of files in one task."""
    return files.repartition(task_count_for_input(files, bytes_per_task), "src_file")
