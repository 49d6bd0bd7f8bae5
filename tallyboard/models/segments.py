"""Cluster agents into segments by their shares of mail, call and back-office work.

Uses k-means, initialized by grouping agents on their largest share. An iteration never increases the sum of
squared errors (SSE), so the result is never worse than that baseline, which random initialization cannot guarantee.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, col, struct

from tallyboard.functions.numbers import row_total
from tallyboard.scratch import materialize

log = logging.getLogger(__name__)

SEGMENTS = 4
MAX_STEPS = 30
# Convergence tolerance: stop once an iteration reduces the SSE by less than this fraction.
MIN_IMPROVEMENT = 1e-3

SHARES = {"mail_share": "mails", "call_share": "calls", "tally_share": "tallies"}

Point = Sequence[float]


def _squared_distance(centre: Point) -> Column:
    return row_total((col(share) - value) ** 2 for share, value in zip(SHARES, centre))


def _assign_segments(features: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    distances = array(*map(_squared_distance, centroids))
    nearest = array_position(distances, array_min(distances)) - 1
    return features.withColumns(
        {"segment_no": nearest.cast("int"), "distance": array_min(distances)}
    )


def _summarize_segments(features: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Collect the mean, SSE and farthest point of each non-empty cluster."""
    summary = (
        _assign_segments(features, centroids)
        .groupBy("segment_no")
        .agg(
            array(*map(avg, SHARES)).alias("mean"),
            F.sum("distance").alias("spread"),
            F.max(struct("distance", array(*SHARES).alias("mix"))).alias("farthest"),
        )
    )
    return sorted(summary.collect())


def _update_centroids(segments: Sequence[Row], k: int) -> list[Point]:
    """Return the cluster means, reseeding empty clusters with the other clusters' farthest points."""
    outliers = sorted(
        (segment.farthest for segment in segments if segment.farthest.distance),
        reverse=True,
    )
    return [segment.mean for segment in segments] + [
        outlier.mix for outlier in outliers[: k - len(segments)]
    ]


def _fit_centroids(features: DataFrame, k: int, max_steps: int) -> list[Point]:
    """Return the last centroids with ``k`` non-empty clusters or zero SSE, falling back to the last ones evaluated."""
    # One-hot initial centroids assign each agent to the cluster of their largest share.
    centroids = [[float(share == other) for other in SHARES] for share in SHARES]
    best_centroids, best_sse = centroids, float("inf")
    for _ in range(max_steps):
        segments = _summarize_segments(features, centroids)
        sse = sum(segment.spread for segment in segments)
        if len(segments) == k or not sse:
            converged = not sse or sse >= best_sse * (1 - MIN_IMPROVEMENT)
            best_centroids, best_sse = centroids, sse
            if converged:
                break
        elif best_sse == float("inf"):
            best_centroids = centroids
        next_centroids = _update_centroids(segments, k)
        if next_centroids == centroids:
            break
        centroids = next_centroids
    else:
        log.warning(
            "The segments were still improving after %d steps; raise max_steps to let them settle",
            max_steps,
        )
    return best_centroids


def agent_segments(
    agent_days: DataFrame, k: int = SEGMENTS, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return each active agent's shares of mails, calls and tallies, with a ``segment_no`` from 0 to ``k - 1``."""
    if k < len(SHARES):
        raise ValueError(
            f"There must be at least {len(SHARES)} segments, one per kind of work"
        )
    totals = agent_days.groupBy("login").agg(
        *(F.sum(name).alias(name) for name in (*SHARES.values(), "items"))
    )
    features = materialize(
        totals.filter(col("items") > 0).select(
            "login",
            *(
                (col(kind) / col("items")).alias(share)
                for share, kind in SHARES.items()
            ),
        )
    )
    return _assign_segments(features, _fit_centroids(features, k, max_steps)).drop(
        "distance"
    )
