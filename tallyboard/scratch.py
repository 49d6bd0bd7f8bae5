"""Scratch directories and intermediate tables on the cluster's shared storage.

Everything is stored under ``spark.checkpoint.dir``, so intermediate results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyboard import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_tables: ContextVar[list[str] | None] = ContextVar(
    "short_lived_tables", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyboard-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage."""
    return filesystem.join(
        _get_checkpoint_dir(spark), "tallyboard", f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table on shared storage and return a scan of it.

    This truncates the lineage and gives the optimizer accurate size statistics. The table is deleted when the
    enclosing :func:`short_lived_tables` block exits, or at application exit if there is no such block.
    """
    spark = df.sparkSession
    path = new_folder(spark, "step")
    df.write.parquet(path)
    if (temp_paths := _temp_tables.get()) is None:
        filesystem.remove_at_exit(spark, path)
    else:
        temp_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def stored(df: DataFrame) -> DataFrame:
    """Return ``df`` as a deterministic scan, materializing it unless it is already a plain scan."""
    return df if filesystem.is_plain_scan(df) else materialize(df)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this block on exit, to limit storage use in long-running jobs."""
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in temp_paths:
            filesystem.remove(spark, path)
