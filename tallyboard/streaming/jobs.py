"""Entry points for the streaming jobs.

:func:`follow` runs a job on live input directories. :func:`backfill` and the ``stream_*`` functions backfill a job from
stored exports and return its table. Each resumes where it stopped when called again with the same ``output_dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyboard import filesystem
from tallyboard.analytics.jobs import load_teams
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.sinks.outputs import RunOutput
from tallyboard.streaming.base import Feed, StreamJob
from tallyboard.streaming.cases import (
    CaseStatusStream,
    ClosedCaseUploadStream,
    ClosingAnswerStream,
)
from tallyboard.streaming.mails import (
    MailDedupStream,
    MailSessionStream,
    MailVolumeStream,
)
from tallyboard.streaming.replay import BATCH_BYTES, get_backfilled_exports, replay
from tallyboard.streaming.satisfaction import (
    TeamSatisfactionStream,
    UnresolvedAlertStream,
)

JOBS = {
    "mail_volume": MailVolumeStream,
    "mail_dedup": MailDedupStream,
    "mail_sessions": MailSessionStream,
    "case_status": CaseStatusStream,
    "closure_surveys": ClosingAnswerStream,
    "team_csat": TeamSatisfactionStream,
    "unresolved_alerts": UnresolvedAlertStream,
    "workbook_arrivals": ClosedCaseUploadStream,
}


def _job(
    output: RunOutput, name: str, input_dir: str, config: ScorecardConfig, live: bool
) -> StreamJob:
    """Build a job that reads ``input_dir`` when live, or its own inbox when backfilling. Both write the same tables."""
    inbox = input_dir if live else filesystem.join(output.folder, "inboxes", name)
    build_job = partial(JOBS[name], output.spark, inbox, output.table(f"stream_{name}"))
    if JOBS[name] is TeamSatisfactionStream:
        return build_job(load_teams(output.spark, input_dir))
    return build_job(config) if JOBS[name] is ClosedCaseUploadStream else build_job()


def follow(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    config: ScorecardConfig = DEFAULTS,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start one of :data:`JOBS` on the files that arrive under ``input_dir``, resuming from its checkpoint.

    After a :func:`backfill` into the same ``output_dir``, it continues from that state and skips backfilled exports.
    """
    build_job = partial(_job, RunOutput(spark, output_dir), name, input_dir, config)
    feed = Feed(
        batch_bytes=batch_bytes, covered=get_backfilled_exports(build_job(live=False))
    )
    return build_job(live=True).start(every, feed)


def current_result(
    spark: SparkSession, name: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Return the current output of one of :data:`JOBS`."""
    return _job(
        RunOutput(spark, output_dir), name, input_dir, DEFAULTS, live=True
    ).result()


def backfill(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Run or resume a backfill of one of :data:`JOBS`, replaying stored exports in arrival order."""
    return replay(
        _job(RunOutput(spark, output_dir), name, input_dir, config, live=False),
        input_dir,
        batches,
    )


def stream_mail_volume(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily mail counts per agent, excluding rows that exceed the allowed lateness."""
    return backfill(spark, "mail_volume", input_dir, output_dir)


def stream_mail_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate mails across overlapping exports, emitting each mail once."""
    return backfill(spark, "mail_dedup", input_dir, output_dir)


def stream_mail_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each agent's mails by inactivity gap as they arrive."""
    return backfill(spark, "mail_sessions", input_dir, output_dir)


def stream_case_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current status and owner of every case from closures that arrive out of order."""
    return backfill(spark, "case_status", input_dir, output_dir)


def stream_closure_surveys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join case closures to customer surveys answered within three days, as both exports arrive."""
    return backfill(spark, "closure_surveys", input_dir, output_dir)


def stream_team_csat(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each team's customer satisfaction over sliding seven-day windows."""
    return backfill(spark, "team_csat", input_dir, output_dir)


def stream_unresolved_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert a supervisor when three consecutive surveys for an agent report an unresolved issue."""
    return backfill(spark, "unresolved_alerts", input_dir, output_dir)


def stream_workbook_arrivals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch an upload folder and update the closed-case fact table as workbooks arrive."""
    return backfill(spark, "workbook_arrivals", input_dir, output_dir)
