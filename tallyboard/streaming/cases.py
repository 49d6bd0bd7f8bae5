"""Streaming jobs for case closures that arrive as rows or workbooks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyboard import filesystem
from tallyboard.analytics.cases import CASE_ID_COLUMN, filter_valid_closures
from tallyboard.functions.dates import (
    truncate_to_day,
    seconds_between,
    time_bucket,
    truncate_to_week,
)
from tallyboard.functions.numbers import nan_as_null
from tallyboard.functions.text import normalize_key, trim_label
from tallyboard.ingest.deliveries import build_source_table
from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.sizing import task_count_for_size
from tallyboard.operators.skew import balanced_join, salted_joins
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import closed_cases
from tallyboard.scratch import materialize, materialize_with_metrics, short_lived_tables
from tallyboard.session import run_concurrently
from tallyboard.sinks.files import unpack_uploads
from tallyboard.sinks.merge_table import BatchId
from tallyboard.sources.catalog import (
    CASE_CLOSURES,
    CLOSED_CASE_FILE,
    CSAT_SURVEYS,
    UPLOADS,
    Source,
)
from tallyboard.sources.uploads import (
    BYTES_PER_TASK,
    write_upload_manifests,
    list_uploads,
    read_uploads,
    stream_uploads,
)
from tallyboard.sources.workbooks import decode_workbooks, find_invalid_files
from tallyboard.streaming.base import UNLIMITED_FILE_AGE, Feed, StatefulJob, StreamJob

RESPONSE_WINDOW = dt.timedelta(hours=72)


class CaseStatusStream(StatefulJob):
    """Upsert the latest status and owner of each case. A late-arriving older closure never overwrites a newer one.

    A streaming aggregation emits the cases updated by each batch. The table has one row per case, partitioned by first
    closure date. A late closure can change that date, so the state also tracks the partitions that may hold the old row.
    """

    sources = (CASE_CLOSURES,)

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        schema = (
            "numero_requete string, statut string, login string, first_closed_at timestamp_ntz, "
            "last_closed_at timestamp_ntz, rows_seen bigint, received_at timestamp_ntz, src_file string, src_row bigint"
        )
        self.table = self._table("status", schema, truncate_to_day("first_closed_at"))

    def combine(self, *streams: DataFrame) -> DataFrame:
        return filter_valid_closures(*streams).select(
            CASE_ID_COLUMN,
            trim_label("statut").alias("statut"),
            normalize_key("proprietaire").alias("login"),
            col("date_fermeture").alias("first_closed_at"),
            col("date_fermeture").alias("last_closed_at"),
            lit(1).cast("bigint").alias("rows_seen"),
            "received_at",
            *FILE_ORDER,
        )

    def backfilled_states(self) -> DataFrame:
        return self.table.read()

    def track(self, df: DataFrame) -> DataFrame:
        state_df = df.groupBy(CASE_ID_COLUMN).agg(
            F.max(
                struct(
                    "last_closed_at",
                    "received_at",
                    "src_file",
                    "src_row",
                    "statut",
                    "login",
                )
            ).alias("last"),
            F.min("first_closed_at").alias("first_closed_at"),
            F.sum("rows_seen").alias("rows_seen"),
            collect_set(truncate_to_day("first_closed_at")).alias("days"),
        )
        return state_df.select(
            CASE_ID_COLUMN, "last.*", "first_closed_at", "rows_seen", "days"
        )

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        affected_days = self.table.partitions_of(
            batch_df.select(explode("days").alias("first_closed_at"))
        )
        unchanged_df = self.table.read(affected_days).join(
            batch_df.select(CASE_ID_COLUMN), CASE_ID_COLUMN, "left_anti"
        )
        self.table.replace(
            batch_id, unchanged_df.unionByName(batch_df.drop("days")), affected_days
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            CASE_ID_COLUMN,
            "statut",
            "login",
            "first_closed_at",
            "last_closed_at",
            "rows_seen",
        )


def build_case_events(closures_df: DataFrame, surveys_df: DataFrame) -> DataFrame:
    """Union closures and survey responses, with ``is_closing`` as the event type and ``moment`` as the event time."""
    closure_events_df = filter_valid_closures(closures_df).select(
        *FILE_ORDER,
        CASE_ID_COLUMN,
        col("date_fermeture").alias("moment"),
        lit(True).alias("is_closing"),
        normalize_key("proprietaire").alias("login"),
    )
    response_events_df = filter_not_null(
        surveys_df, CASE_ID_COLUMN, "date_enquete"
    ).select(
        *FILE_ORDER,
        CASE_ID_COLUMN,
        col("date_enquete").alias("moment"),
        lit(False).alias("is_closing"),
        nan_as_null("q1_resolution").alias("q1_resolution"),
    )
    return union_by_name([closure_events_df, response_events_df])


def join_new_closure_responses(
    batch_id: BatchId, events_df: DataFrame, window: dt.timedelta
) -> DataFrame:
    """Join each closure to its case's responses within ``window`` after it, keeping pairs completed by this batch.

    New closures join all responses, while existing closures join only new responses. The join key includes a time
    bucket, so rows with a hot case ID are compared only with rows close in time.
    """
    responded_at = col("moment")
    is_new = col("batch_id") == batch_id
    window_start = responded_at - lit(window)
    closures_df = events_df.filter("is_closing").select(
        CASE_ID_COLUMN,
        time_bucket("moment", window).alias("slot"),
        is_new.alias("new_closing"),
        col("src_file").alias("closure_file"),
        col("src_row").alias("closure_row"),
        col("moment").alias("closed_at"),
        "login",
    )
    responses_df = (
        events_df.filter("NOT is_closing")
        .drop("login")
        .withColumn(
            "slot",
            explode(
                sequence(
                    time_bucket(window_start, window), time_bucket(responded_at, window)
                )
            ),
        )
        .withColumn(
            "new_closing",
            explode(when(is_new, lit([True, False])).otherwise(lit([True]))),
        )
    )
    return (
        salted_joins(
            closures_df, [responses_df], [CASE_ID_COLUMN, "slot", "new_closing"]
        )
        .filter(col("closed_at").between(window_start, responded_at))
        .select(
            "closure_file",
            "closure_row",
            col("src_file").alias("survey_file"),
            col("src_row").alias("survey_row"),
            CASE_ID_COLUMN,
            "login",
            floor(seconds_between("closed_at", responded_at)).alias("delay_seconds"),
            "q1_resolution",
        )
    )


class ClosingAnswerStream(StreamJob):
    """Join closures to subsequent customer survey responses, appending each pair exactly once.

    Either side may arrive first and arbitrarily late. Both are therefore stored in weekly partitions, and each batch is
    joined only with the partitions within the join window of its rows.
    """

    sources = (CASE_CLOSURES, CSAT_SURVEYS)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        window: dt.timedelta = RESPONSE_WINDOW,
    ):
        super().__init__(spark, inbox, folder)
        self.window = window
        self.events = self._table(
            "events",
            "src_file string, src_row bigint, numero_requete string, moment timestamp_ntz, is_closing boolean, "
            "login string, q1_resolution double, batch_id string",
            truncate_to_week("moment"),
        )
        self.table = self._table(
            "pairs",
            "closure_file string, closure_row bigint, survey_file string, survey_row bigint, "
            "numero_requete string, login string, delay_seconds bigint, q1_resolution double",
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        return build_case_events(*streams)

    def _weeks_in_reach(self, batch_weeks: set[str]) -> list[str]:
        max_distance = self.window + dt.timedelta(weeks=1)
        week_starts = [*map(dt.date.fromisoformat, batch_weeks)]
        return [
            week
            for week in self.events.partitions()
            if any(
                abs(dt.date.fromisoformat(week) - week_start) < max_distance
                for week_start in week_starts
            )
        ]

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id))
        new_df, metrics = materialize_with_metrics(
            tagged_df, weeks=collect_set(self.events.label)
        )
        # Exclude this batch's rows, which may already be stored if it is a replay.
        existing_df = self.events.read(
            self._weeks_in_reach(set(metrics["weeks"]))
        ).filter(col("batch_id") != batch_id)
        candidates_df = balanced_join(
            existing_df,
            new_df.select(CASE_ID_COLUMN).distinct(),
            [CASE_ID_COLUMN],
            "left_semi",
        ).unionByName(new_df)
        run_concurrently(
            self.spark,
            lambda: self.events.append(batch_id, new_df),
            lambda: self.table.append(
                batch_id,
                join_new_closure_responses(batch_id, candidates_df, self.window),
            ),
        )


class ClosedCaseUploadStream(StreamJob):
    """Update the closed-case fact table from workbooks that land in ``inbox``, quarantining invalid files.

    Each path is read once, so files must be written atomically and corrections must be uploaded to a new folder.

    Executors list new workbooks at startup and, if the job runs continuously, after every batch. The stream reads the
    resulting manifests, so a running job picks up a file within two trigger intervals.
    """

    sources = (UPLOADS,)
    export_key = ("src_file",)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        config: ScorecardConfig = DEFAULTS,
    ):
        super().__init__(spark, inbox, folder)
        self.config = config
        counts_ddl = ", ".join(
            f"{name} bigint" for name in (*config.case_statuses, "total")
        )
        self.table = self._table(
            "closed_cases",
            f"work_date date, login string, {counts_ddl}",
            truncate_to_week("work_date"),
        )
        self.quarantine = self._table(
            "quarantine", "src_file string, status string, reason string"
        )
        self._keeps_running = False

    def _lists(self, feed: Feed) -> str:
        return filesystem.join(self.folder, "arrivals", feed.name)

    def _announce(self, feed: Feed) -> None:
        files_df = list_uploads(self.spark, self.inbox, CLOSED_CASE_FILE.file_name)
        with short_lived_tables(self.spark):
            write_upload_manifests(
                self._uncovered(files_df, UPLOADS, feed),
                self._lists(feed),
                feed.batch_bytes,
            )

    def _stream(self, feed: Feed) -> DataFrame:
        rate_limit = {"maxFilesPerTrigger": 1} if feed.batch_bytes else {}
        files_df = stream_uploads(
            self.spark.readStream.options(maxFileAge=UNLIMITED_FILE_AGE, **rate_limit),
            self._lists(feed),
        )
        # The heartbeat adds no rows. It forces a batch on every trigger, so that an idle job keeps polling for files.
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return union_by_name([files_df, heartbeat_df.filter("value < 0")]).select(
            files_df.columns
        )

    def start(
        self, trigger_interval: str | None = None, feed: Feed = Feed()
    ) -> StreamingQuery:
        self._keeps_running = bool(trigger_interval)
        self._announce(feed)
        return super().start(trigger_interval, feed)

    def deliver(self, uploads_df: DataFrame, name: str | None = None) -> None:
        """Extract uploads to the inbox. Files keep their original names, so redelivery is idempotent."""
        unpack_uploads(uploads_df, self.inbox)

    def delivered(self) -> DataFrame:
        files_df = list_uploads(self.spark, self.inbox, CLOSED_CASE_FILE.file_name)
        return files_df.withColumn("source", lit(UPLOADS.name))

    def _process(self, batch_df: DataFrame, batch_id: BatchId, feed: Feed) -> None:
        file_count, total_bytes = batch_df.agg(count("*"), F.sum("size")).first()
        if file_count:
            repartitioned_df = batch_df.repartition(
                task_count_for_size(self.spark, total_bytes, BYTES_PER_TASK), "src_file"
            )
            self.absorb(
                read_uploads(repartitioned_df, self.inbox, with_bytes=False), batch_id
            )
        if self._keeps_running:
            self._announce(feed)

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        records_df = materialize(decode_workbooks(batch_df, [CLOSED_CASE_FILE]))
        counts_df = closed_cases(
            build_source_table(records_df, [CLOSED_CASE_FILE], self.config), self.config
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add(batch_id, counts_df, AGENT_DAY),
            lambda: self.quarantine.append(batch_id, find_invalid_files(records_df)),
        )
