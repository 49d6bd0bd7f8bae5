"""Helpers for overriding Spark configuration and running checks concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallyboard.operators.skew import HOT_KEY_ROWS_SETTING

# Force small inputs through the large-input code paths: shuffle joins, salted keys and many partitions.
LARGE_INPUT_CONF = {
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_MAX_CONCURRENT_CHECKS = 6


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[Callable, Future]:
    """Run ``check`` on the ``job`` of each selected test that uses the requesting fixture; return futures keyed by job.

    A single job leaves most cores idle on small inputs, so running jobs concurrently greatly reduces total runtime.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS) as pool:
        return {job: pool.submit(check, job) for job in jobs}
