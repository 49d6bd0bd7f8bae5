"""Streaming jobs over customer satisfaction surveys."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, struct, to_json, window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyboard.functions.dates import truncate_to_day, truncate_to_month
from tallyboard.functions.numbers import safe_divide
from tallyboard.functions.text import normalize_key
from tallyboard.operators.aggregate import AGENT_DAY, sum_by_keys
from tallyboard.operators.rows import filter_not_null
from tallyboard.plans.facts import scored_surveys
from tallyboard.sinks.merge_table import BatchId
from tallyboard.sources.catalog import CSAT_SURVEYS
from tallyboard.streaming.base import StatefulJob, StreamJob
from tallyboard.streaming.replay import BACKFILL

WINDOW_DAYS = 7
CONSECUTIVE_UNRESOLVED_THRESHOLD = 3
PAGE_ROWS = 50_000

_TEAM_WINDOW_KEYS = ["equipe", "window_start"]
_PAGE_KEYS = ("received_at", "src_file", "page")

# Timestamps are passed to Python as strings, which sort in the same order and avoid pandas' timestamp range limits.
_PAGE_SUMMARY_SCHEMA = (
    "login string, received_at string, src_file string, page bigint, "
    "head array<bigint>, raised array<bigint>, broken boolean, tail bigint, earlier_alerts bigint"
)
_STREAK_STATE_SCHEMA = "alerts bigint, unsolved bigint, started_at string"
_ALERT_SCHEMA = "login string, alert_no int, src_file string, src_row bigint, received_at string, run_started_at string"
_ALERT_COLUMNS = [field.split()[0] for field in _ALERT_SCHEMA.split(",")]


class TeamSatisfactionStream(StreamJob):
    """Maintain mean scores per team over daily sliding windows, accepting arbitrarily late responses.

    ``teams_df`` maps each login to its team. Responses are pre-aggregated by login and day before the join and the
    windowing to avoid skew from high-volume logins. The table stores sums and counts so it can be updated incrementally.
    """

    sources = (CSAT_SURVEYS,)

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        teams_df: DataFrame,
        days: int = WINDOW_DAYS,
    ):
        super().__init__(spark, input_dir, output_dir)
        self.teams = filter_not_null(teams_df, "equipe")
        self.days = days
        schema = (
            "equipe string, window_start date, surveys bigint, "
            "friendliness double, friendliness_scores bigint, resolution double, resolution_scores bigint"
        )
        self.table = self._table("windows", schema, truncate_to_month("window_start"))

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        daily_df = (
            scored_surveys(batch_df)
            .groupBy(*AGENT_DAY)
            .agg(
                count("*").alias("surveys"),
                F.sum("q3a_amabilite").alias("friendliness"),
                count("q3a_amabilite").alias("friendliness_scores"),
                F.sum("q1_resolution").alias("resolution"),
                count("q1_resolution").alias("resolution_scores"),
            )
        )
        windowed_df = (
            daily_df.join(self.teams, "login")
            .withColumn(
                "window",
                window(
                    col("work_date").cast("timestamp_ntz"), f"{self.days} days", "1 day"
                ),
            )
            .withColumn("window_start", truncate_to_day(col("window.start")))
            .drop("window", *AGENT_DAY)
        )
        self.table.add(
            batch_id, sum_by_keys(windowed_df, _TEAM_WINDOW_KEYS), _TEAM_WINDOW_KEYS
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *_TEAM_WINDOW_KEYS,
            "surveys",
            safe_divide("friendliness", "friendliness_scores").alias(
                "mean_friendliness"
            ),
            safe_divide("resolution", "resolution_scores").alias("resolution_rate"),
        )


def _select_resolution_responses(surveys_df: DataFrame) -> DataFrame:
    return (
        filter_not_null(surveys_df, "owner_lastname")
        .where(col("q1_resolution").isin(0.0, 1.0))
        .select(
            normalize_key("owner_lastname").alias("login"),
            col("received_at").cast("string"),
            "src_file",
            floor(col("src_row") / PAGE_ROWS).alias("page"),
            "src_row",
            (col("q1_resolution") == 1).alias("solved"),
        )
    )


def _summarise_page(
    page_key: tuple, responses_pdf: pd.DataFrame, streak_length: int
) -> pd.DataFrame:
    """Summarise the unresolved streaks in one page of a file, returning one row per login.

    ``head`` holds the first row numbers of the leading streak, which may continue from an earlier page, and ``broken``
    is true if a resolved response ends that streak. ``raised`` holds the row numbers at which later streaks reach
    ``streak_length``, and ``tail`` is the length of the trailing streak.
    """
    sorted_pdf = responses_pdf.sort_values(["login", "src_row"])
    summaries = []
    for login, responses in groupby(
        zip(sorted_pdf["login"], sorted_pdf["src_row"], sorted_pdf["solved"]),
        itemgetter(0),
    ):
        streaks = [[]]
        for _, src_row, is_resolved in responses:
            if is_resolved:
                streaks.append([])
            else:
                streaks[-1].append(src_row)
        alert_rows = [
            streak[streak_length - 1]
            for streak in streaks[1:]
            if len(streak) >= streak_length
        ]
        summaries.append(
            (
                login,
                *page_key,
                streaks[0][:streak_length],
                alert_rows,
                len(streaks) > 1,
                len(streaks[-1]),
                None,
            )
        )
    return pd.DataFrame(summaries)


def _arrival_sort_key(summary: dict) -> tuple:
    """Return a sort key that puts backfilled state first, followed by pages in arrival order.

    Only backfilled state has ``earlier_alerts``. Null fields are omitted from the summary and sort first.
    """
    return "earlier_alerts" not in summary, [
        (name in summary, summary.get(name)) for name in _PAGE_KEYS
    ]


def _update_streak_state(
    login: str, pdfs: Iterable[pd.DataFrame], state: GroupState, streak_length: int
) -> Iterator[pd.DataFrame]:
    """Apply a login's page summaries to its state in arrival order and yield the resulting alerts."""
    alert_count, unresolved_count, started_at = (
        state.get if state.exists else (0, 0, None)
    )
    alerts = []
    for summary in sorted(
        (json.loads(payload) for pdf in pdfs for payload in pdf["summary"]),
        key=_arrival_sort_key,
    ):
        received_at, head = summary.get("received_at"), summary["head"]
        if not unresolved_count:
            started_at = received_at
        page_alerts = [(src_row, received_at) for src_row in summary["raised"]]
        if unresolved_count < streak_length <= unresolved_count + len(head):
            page_alerts.insert(
                0, (head[streak_length - unresolved_count - 1], started_at)
            )
        alert_count += summary.get("earlier_alerts", 0)
        for src_row, streak_started_at in page_alerts:
            alert_count += 1
            alerts.append(
                (
                    login,
                    alert_count,
                    summary.get("src_file"),
                    src_row,
                    received_at,
                    streak_started_at,
                )
            )
        if summary["broken"]:
            unresolved_count, started_at = 0, received_at
        unresolved_count += summary["tail"]
        if len(alerts) >= PAGE_ROWS:
            yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)
            alerts = []
    state.update((alert_count, unresolved_count, started_at))
    if alerts:
        yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)


class UnresolvedAlertStream(StatefulJob):
    """Emit an alert when an agent receives ``streak_length`` consecutive unresolved responses, in arrival order.

    The state for each login holds its alert count and the length and start time of its current streak. A micro-batch
    reads and updates state only for the logins it contains. Responses are pre-aggregated by page of their source file,
    so a high-volume login is spread across many tasks and its state update processes only one row per page.
    """

    sources = (CSAT_SURVEYS,)

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        streak_length: int = CONSECUTIVE_UNRESOLVED_THRESHOLD,
    ):
        super().__init__(spark, input_dir, output_dir)
        self.length = streak_length
        response_fields = "src_file string, src_row bigint, received_at timestamp_ntz"
        self.table = self._table(
            "alerts",
            f"login string, alert_no int, {response_fields}, run_started_at timestamp_ntz",
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        pages = _select_resolution_responses(*streams).groupBy(*_PAGE_KEYS)
        streak_length = self.length
        return pages.applyInPandas(
            lambda key, pdf: _summarise_page(key, pdf, streak_length),
            _PAGE_SUMMARY_SCHEMA,
        )

    def backfilled_states(self) -> DataFrame:
        state_df = self.spark.read.format("statestore").load(self.checkpoint(BACKFILL))
        empty_array = array().cast("array<bigint>")
        return state_df.select("key.login", "value.groupState.*").select(
            "login",
            col("started_at").alias("received_at"),
            empty_array.alias("head"),
            empty_array.alias("raised"),
            lit(True).alias("broken"),
            col("unsolved").alias("tail"),
            col("alerts").alias("earlier_alerts"),
        )

    def track(self, df: DataFrame) -> DataFrame:
        """Track unresolved streaks per login and emit alerts.

        Each summary is serialised to one JSON string because Spark builds a pandas column per login and input column.
        """
        streak_length = self.length
        summary = to_json(
            struct(*df.drop("login").columns), {"ignoreNullFields": "true"}
        )
        return (
            df.select("login", summary.alias("summary"))
            .groupBy("login")
            .applyInPandasWithState(
                lambda key, pdfs, state: _update_streak_state(
                    key[0], pdfs, state, streak_length
                ),
                _ALERT_SCHEMA,
                _STREAK_STATE_SCHEMA,
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.append(batch_id, batch_df)
