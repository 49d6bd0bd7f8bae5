"""SparkSession setup and helpers for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12

# A session can hold Spark core configs, such as its checkpoint directory, so a cloned session must accept them.
_ALLOW_CORE_CONFS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tallyboard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a clone of its session with ``settings`` applied, leaving other queries unaffected."""
    session = df.sparkSession.newSession()
    for name, value in {
        **_ALLOW_CORE_CONFS,
        **df.sparkSession.conf.getAll,
        **settings,
    }.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    # A union inherits the session of its left DataFrame.
    return session.range(0).select(*null_columns).limit(0).union(df)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that independent Spark jobs share the cluster.

    All actions finish before the first failure is raised. Actions inherit the caller's context, job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
