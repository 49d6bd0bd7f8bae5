"""Row-level lineage from scorecard metrics back to the exports, for auditing disputed values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyboard.functions.text import trim_label
from tallyboard.operators.aggregate import (
    AGENT_DAY,
    daily_contributions,
    with_agent_day,
)
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import filter_equals, filter_not_null, union_by_name
from tallyboard.operators.sizing import with_shuffle_partitions, task_count_for_rows
from tallyboard.operators.skew import balanced_join
from tallyboard.plans import calls, facts
from tallyboard.plans.config import CLOSED_FEED, DEFAULTS, ScorecardConfig
from tallyboard.plans.scorecard import FACTS, ROSTER_TABLE
from tallyboard.sources.catalog import Tables

TOLERANCE = 1e-9

_LINEAGE_KEYS = [*AGENT_DAY, *FILE_ORDER]


def _select_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    return filter_not_null(df, "work_date").select(
        *_LINEAGE_KEYS, *(value.alias(name) for name, value in metrics.items())
    )


def _when_channel(channel: str, value: Column) -> Column:
    return when(col("channel") == channel, value)


def _iter_source_metrics(
    tables: Tables, config: ScorecardConfig
) -> Iterator[DataFrame]:
    """Yield each source's rows with one column per metric, holding the row's contribution to that metric."""
    login_lookup = tables[ROSTER_TABLE].select("agent", "login").distinct()
    yield facts.production_hours(
        tables["attendance"], login_lookup, config, keep=FILE_ORDER
    )
    yield facts.manual_tallies(tables["tally_bo"], config, keep=FILE_ORDER)
    count_specs = [*config.tally_counts, *config.mail_counts]
    yield filter_not_null(
        daily_contributions(tables, count_specs, config.date_formats, keep=FILE_ORDER),
        "work_date",
    )

    survey_metrics = {
        metric: _when_channel(channel, col(score_column))
        for channel, score_columns in facts.SURVEY_SUMS.items()
        for metric, score_column in score_columns.items()
    }
    yield _select_metrics(
        facts.scored_surveys(tables["csat_surveys"], config), survey_metrics
    )

    evaluation_metrics = {
        metric: _when_channel(channel, value)
        for channel, metrics in facts.EVALUATION_METRICS.items()
        for metric, value in zip(
            metrics, (col("code_evaluation").isNotNull(), col("note"))
        )
    }
    yield _select_metrics(
        facts.scored_evaluations(tables["evaluations"], config), evaluation_metrics
    )

    closures = filter_equals(tables["case_closures"], "feed", CLOSED_FEED)
    keyed_closures = with_agent_day(closures, "date_fermeture", "proprietaire")
    status_metrics = {
        metric: trim_label("statut") == status
        for metric, status in config.case_statuses.items()
    }
    yield _select_metrics(keyed_closures, {**status_metrics, "total": lit(1)})

    cells = calls.call_cells(tables["call_report_rows"], config)
    handled_keys = (
        filter_equals(cells, "label", config.handled_title)
        .select(*calls.CELL_KEY)
        .distinct()
    )
    call_metrics = {
        metric: when(col("label") == label, value)
        for metric, (label, value) in calls.call_metric_specs(config).items()
    }
    yield _select_metrics(
        balanced_join(cells, handled_keys, calls.CELL_KEY, "left_semi"), call_metrics
    )


def _unpivot_metrics(wide_df: DataFrame, keys: list[str]) -> DataFrame:
    values = [
        col(name).cast("double").alias(name)
        for name in wide_df.columns
        if name not in keys
    ]
    return wide_df.unpivot(keys, values, "metric", "worth").filter(col("worth") != 0)


def _filter_roster_logins(df: DataFrame, tables: Tables) -> DataFrame:
    return balanced_join(
        df, tables[ROSTER_TABLE].select("login").distinct(), ["login"], "left_semi"
    )


def compute_contributions(
    tables: Tables, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Return one row per source row and ``metric``, with its contribution in ``worth``, for roster logins only.

    ``tables`` holds the sources and the cleaned roster. Each contribution appears once, regardless of join fan-out
    in the scorecard. Empty, unparseable and zero values are excluded.
    """
    return _filter_roster_logins(
        union_by_name(
            _unpivot_metrics(df, _LINEAGE_KEYS)
            for df in _iter_source_metrics(tables, config)
        ),
        tables,
    )


def aggregate_by_file(contributions: DataFrame) -> DataFrame:
    """Return the contribution count, sum and first source row per agent-day, metric and file.

    ``contributions`` is the stored output of :func:`compute_contributions`. There are nearly as many groups as rows,
    and none is larger than a file, so rows are first repartitioned into evenly sized partitions. Map-side aggregation
    would hold most of each input partition in memory.
    """
    keys = [*AGENT_DAY, "metric", "src_file"]
    repartitioned = contributions.repartition(
        task_count_for_rows(contributions.sparkSession, contributions.count()), *keys
    )
    return repartitioned.groupBy(*keys).agg(
        count("*").alias("contributions"),
        F.sum("worth").alias("amount"),
        F.min("src_row").alias("first_row"),
    )


def validate_contribution_totals(
    contributions: DataFrame, tables: Tables, config: ScorecardConfig = DEFAULTS
) -> None:
    """Reconcile contribution totals with every fact table that has one row per agent and day.

    Raises ``ValueError`` with one example mismatch if they differ.
    """
    daily_facts = [
        fact.build(tables, config) for fact in FACTS.values() if fact.unique_keys
    ]
    expected = _filter_roster_logins(
        union_by_name(_unpivot_metrics(fact, list(AGENT_DAY)) for fact in daily_facts),
        tables,
    )
    actual = contributions.filter(
        col("metric").isin([name for fact in daily_facts for name in fact.columns])
    )
    differences = (
        union_by_name([actual, expected.withColumn("worth", -col("worth"))])
        .groupBy(*AGENT_DAY, "metric")
        .agg(F.sum("worth").alias("difference"), F.sum(F.abs("worth")).alias("volume"))
    )
    if (
        mismatch := with_shuffle_partitions(differences, contributions.count())
        .filter(F.abs("difference") > TOLERANCE * col("volume"))
        .first()
    ):
        raise ValueError(
            f"The lineage does not add up to the facts: {mismatch.asDict()}"
        )
