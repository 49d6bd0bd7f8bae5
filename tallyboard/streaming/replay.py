"""Backfill a streaming job by replaying stored exports in arrival order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from tallyboard import filesystem
from tallyboard.incremental.batches import filter_received_between
from tallyboard.operators.rows import union_by_name
from tallyboard.sources.tables import scan_sources
from tallyboard.streaming.base import Feed, StreamJob

MIN_BATCHES = 3
BATCH_BYTES = 64 * 2**30

BACKFILL = Feed("backfill")


def compute_batch_boundaries(
    source_dfs: Sequence[DataFrame], num_batches: int
) -> list[str]:
    """Return the arrival times that divide the input into roughly equal batches without splitting any file."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    arrivals_df = union_by_name(df.select("received_at") for df in source_dfs)
    (quantiles,) = arrivals_df.agg(
        percentile_approx("received_at", fractions, 100 * num_batches)
    ).first()
    return sorted({str(timestamp) for timestamp in (quantiles or [])[:-1]})


def _backfill_metadata_path(job: StreamJob, name: str) -> str:
    return filesystem.join(job.folder, BACKFILL.name, name)


def _process_inbox(job: StreamJob) -> None:
    """Process the inbox. An externally stopped query raises no error, so detect it by its lack of progress."""
    query = job.start(feed=BACKFILL)
    query.awaitTermination()
    if query.lastProgress is None:
        raise InterruptedError(
            f"The backfill of {job.folder} was stopped; run it again to resume"
        )


def replay(job: StreamJob, input_dir: str, num_batches: int | None = None) -> DataFrame:
    """Write batches to the job's inbox, restarting the job from its checkpoint for each, and return its result.

    Batch boundaries are persisted first. Each batch has a deterministic name and gets a completion marker once
    processed. A rerun therefore resumes an interrupted backfill and is a no-op after a completed one.
    """
    spark = job.spark
    boundaries_path = _backfill_metadata_path(job, "cuts.json")
    source_dfs = scan_sources(spark, input_dir, *job.sources)
    if not filesystem.exists(spark, boundaries_path):
        if filesystem.exists(spark, job.checkpoint(Feed())):
            raise FileExistsError(
                f"{job.folder} already follows live files; a backfill could count them twice"
            )
        default_num_batches = max(
            MIN_BATCHES,
            math.ceil(sum(map(filesystem.input_bytes, source_dfs)) / BATCH_BYTES),
        )
        filesystem.write_json_atomic(
            spark,
            boundaries_path,
            compute_batch_boundaries(source_dfs, num_batches or default_num_batches),
        )

    for batch_number, (start, end) in enumerate(
        pairwise([None, *filesystem.read_json(spark, boundaries_path), None])
    ):
        if not filesystem.exists(
            spark,
            marker_path := _backfill_metadata_path(
                job, f"absorbed-{batch_number}.json"
            ),
        ):
            job.deliver(
                *(filter_received_between(df, start, end) for df in source_dfs),
                name=f"backfill-{batch_number}",
            )
            _process_inbox(job)
            filesystem.write_json_atomic(
                spark, marker_path, {"from": start, "until": end}
            )
    return job.result()


def get_backfilled_exports(job: StreamJob) -> DataFrame | None:
    """Return the exports delivered by :func:`replay`, or None if there was no backfill. Raise if it is incomplete."""
    spark = job.spark
    boundaries_path = _backfill_metadata_path(job, "cuts.json")
    exports_path = _backfill_metadata_path(job, "exports")
    if not filesystem.exists(spark, boundaries_path):
        return None
    if not filesystem.exists(
        spark,
        _backfill_metadata_path(
            job, f"absorbed-{len(filesystem.read_json(spark, boundaries_path))}.json"
        ),
    ):
        raise FileNotFoundError(
            f"The backfill of {job.folder} is unfinished; run it again before following"
        )
    filesystem.publish_folder(
        spark,
        exports_path,
        lambda staging_dir: job.delivered().write.parquet(staging_dir),
    )
    return spark.read.parquet(exports_path)
