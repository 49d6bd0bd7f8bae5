"""Streaming jobs that count, deduplicate and sessionize mails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyboard.analytics.mails import filter_authored_mails
from tallyboard.functions.dates import (
    timestamp_ntz_literal,
    truncate_to_day,
    time_bucket,
    truncate_to_week,
)
from tallyboard.functions.text import normalize_key
from tallyboard.operators.aggregate import AGENT_DAY, daily_metrics
from tallyboard.operators.joins import join_null_safe
from tallyboard.operators.rows import fill_zero, filter_not_null
from tallyboard.plans.config import MARKETS, SENT_MAIL_COUNTS, SENT_MAIL_METRICS
from tallyboard.scratch import materialize_with_metrics
from tallyboard.session import run_concurrently
from tallyboard.sinks.merge_table import BatchId
from tallyboard.sources.catalog import MAIL_MESSAGES
from tallyboard.streaming.base import StreamJob

MAX_DELAY = dt.timedelta(hours=168)
SESSION_GAP = dt.timedelta(minutes=30)

_MAIL_DEDUP_KEY = ("market", "date_message", "login", "numero_requete")

# Sentinel arrival time for stored mails, so that they always sort before their duplicates.
_MIN_ARRIVAL_TIME = "-99999-01-01"


def _is_on_time(max_delay: dt.timedelta) -> Column:
    """Check lateness using only the row's own timestamps, so that the result is independent of batch boundaries."""
    return col("received_at") - col("date_message") <= lit(max_delay)


class MailVolumeStream(StreamJob):
    """Maintain daily mail counts per login. Rows that arrive more than ``max_delay`` late go to ``too_late`` instead."""

    sources = (MAIL_MESSAGES,)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        max_delay: dt.timedelta = MAX_DELAY,
    ):
        super().__init__(spark, inbox, folder)
        self.max_delay = max_delay
        self.table = self._table(
            "counts",
            "work_date date, login string, mails_befr bigint, mails_fr bigint",
            truncate_to_week("work_date"),
        )
        self.too_late = self._table("too_late", MAIL_MESSAGES.schema.toDDL())

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        mails_df = filter_not_null(batch_df, "cree_par", "date_message").filter(
            col("market").isin(*MARKETS)
        )
        is_on_time = _is_on_time(self.max_delay)
        counts_df = daily_metrics(
            {MAIL_MESSAGES.name: mails_df.filter(is_on_time)}, SENT_MAIL_COUNTS
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add(
                batch_id, fill_zero(counts_df, SENT_MAIL_METRICS), AGENT_DAY
            ),
            lambda: self.too_late.append(batch_id, mails_df.filter(~is_on_time)),
        )


def _select_dated_mails(df: DataFrame) -> DataFrame:
    dated_df = filter_not_null(df, "date_message").withColumn(
        "login", normalize_key("cree_par")
    )
    return dated_df.select(*_MAIL_DEDUP_KEY, "received_at")


class MailDedupStream(StreamJob):
    """Deduplicate mails, however late the duplicates arrive. Mails with a null timestamp go to ``undated``."""

    sources = (MAIL_MESSAGES,)

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        schema = (
            "market string, date_message timestamp_ntz, login string, numero_requete string, "
            "first_received_at timestamp_ntz"
        )
        self.table = self._table("mails", schema, truncate_to_day("date_message"))
        self.undated = self._table("undated", MAIL_MESSAGES.schema.toDDL())

    def _unseen(
        self, batch_df: DataFrame, staged_df: DataFrame, partitions: set[str]
    ) -> DataFrame:
        """Return the earliest record of each mail that is not stored yet.

        From the stored ``partitions``, only mails with a duplicate in ``staged_df`` are aggregated with the batch.
        """
        candidate_keys_df = (
            _select_dated_mails(staged_df).select(*_MAIL_DEDUP_KEY).distinct()
        )
        existing_df = join_null_safe(
            self.table.read(partitions), candidate_keys_df, _MAIL_DEDUP_KEY, "left_semi"
        )
        sentinel = timestamp_ntz_literal(_MIN_ARRIVAL_TIME)
        return (
            _select_dated_mails(batch_df)
            .unionByName(
                existing_df.select(*_MAIL_DEDUP_KEY, sentinel.alias("received_at"))
            )
            .groupBy(*_MAIL_DEDUP_KEY)
            .agg(F.min("received_at").alias("first_received_at"))
            .filter(~col("first_received_at").eqNullSafe(sentinel))
        )

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Append new mails. Duplicates share a timestamp, so only rows that fall in existing partitions need a lookup.

        Those rows are staged together with the undated rows in a single pass.
        """
        is_undated = col("date_message").isNull()
        in_existing_partition = truncate_to_day("date_message").isin(
            self.table.partitions()
        )
        staged_df, partitions = self.table.stage(
            batch_df.filter(is_undated | in_existing_partition)
        )
        run_concurrently(
            self.spark,
            lambda: self.table.append(
                batch_id, self._unseen(batch_df, staged_df, partitions)
            ),
            lambda: self.undated.append(batch_id, staged_df.filter(is_undated)),
        )


def merge_sessions(sessions_df: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge each login's sessions that overlap or are at most ``gap`` apart."""
    login_window = Window.partitionBy("login").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        login_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_break", col("started_at") - max_previous_end > lit(gap)
        )
        .withColumn("session", count_if("after_break").over(login_window))
        .groupBy("login", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("mails").alias("mails"),
        )
        .drop("session")
    )


class MailSessionStream(StreamJob):
    """Sessionize mails per login. A late mail may extend a stored session or merge two sessions.

    Mails are pre-aggregated into one partial session per time bucket of length ``gap``, so even a shared login
    contributes only a few dozen rows per day to the merge.
    """

    sources = (MAIL_MESSAGES,)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        gap: dt.timedelta = SESSION_GAP,
        max_delay: dt.timedelta = MAX_DELAY,
    ):
        super().__init__(spark, inbox, folder)
        self.gap = gap
        self.max_delay = max_delay
        schema = "login string, started_at timestamp_ntz, ended_at timestamp_ntz, mails bigint"
        self.table = self._table("sessions", schema, truncate_to_week("ended_at"))

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        buckets_df = (
            filter_authored_mails(batch_df.filter(_is_on_time(self.max_delay)))
            .groupBy("login", time_bucket("date_message", self.gap).alias("slot"))
            .agg(
                F.min("date_message").alias("started_at"),
                F.max("date_message").alias("ended_at"),
                count("*").alias("mails"),
            )
        )
        first_affected_week = F.min(
            truncate_to_week(col("started_at") - lit(self.gap))
        ).cast("string")
        sessions_df, metrics = materialize_with_metrics(
            buckets_df.drop("slot"), week=first_affected_week
        )
        affected_weeks = [
            week
            for week in self.table.partitions()
            if metrics["week"] and week >= metrics["week"]
        ]
        self.table.replace(
            batch_id,
            merge_sessions(
                self.table.read(affected_weeks).unionByName(sessions_df), self.gap
            ),
            affected_weeks,
        )
