"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tallyboard.analytics import jobs as analytics
from tallyboard.plans.calls import select_latest_block_cells
from tallyboard.plans.config import DEFAULTS
from tallyboard.plans.scorecard import (
    FACTS,
    ROSTER_TABLE,
    build_facts,
    consolidate_scorecard,
    with_roster,
)
from tallyboard.profiling import jobs as profiling
from tallyboard.quality import jobs as quality
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import SCORECARD_SOURCES
from tallyboard.sources.tables import scan_sources_by_name
from tests.sessions import settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.fixture
def tables(spark, small_dir):
    return with_roster(scan_sources_by_name(spark, small_dir, SCORECARD_SOURCES))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("mail_volume", 2),
        ("csat_scores", 1),
        ("quality_evaluations", 1),
        ("closed_cases", 1),
    ],
)
def test_aggregated_facts_scan_each_table_once_and_shuffle_once(tables, name, scans):
    plan = get_executed_plan(FACTS[name].build(tables, DEFAULTS))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, 1)
    assert "partial_" in plan and not re.search("src_file|commentaire", plan)


def test_filters_are_pushed_down_to_scan(tables):
    assert "EqualTo(feed,closed)" in get_executed_plan(
        FACTS["closed_cases"].build(tables, DEFAULTS)
    )


def test_consolidation_avoids_extra_shuffles_and_forced_broadcasts(tables):
    staged_facts = {
        name: materialize(fact_df) for name, fact_df in build_facts(tables).items()
    }
    plan = get_executed_plan(consolidate_scorecard(staged_facts, tables[ROSTER_TABLE]))
    # One shuffle for all keys, one per fact with duplicate keys, and one per side of the roster join.
    assert plan.count("Exchange") == 1 + 3 + 2
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [quality.mail_file_ends, analytics.review_sample, profiling.profile_top_values],
)
def test_window_group_limits_apply_before_shuffle(spark, small_dir, job):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.name_suggestions,
        quality.duplicate_ticket_rows,
        analytics.evaluation_effect,
        analytics.case_backlog,
        profiling.describe_numbers,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_executed_plan(job(spark, small_dir)),
    )


def test_signatures_are_materialized_so_broadcast_depends_on_actual_size(
    spark, small_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plan = get_executed_plan(quality.name_suggestions(spark, small_dir))
    assert len(re.findall("FileScan.*signature#", plan)) == 2 and "Generate" not in plan


def test_call_metrics_use_single_aggregation_without_joins(tables):
    plan = get_executed_plan(FACTS["call_activity"].build(tables, DEFAULTS))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_call_reports_are_scanned_and_shuffled_once(tables):
    cells_df = select_latest_block_cells(
        tables["call_report_rows"], [DEFAULTS.handled_title, DEFAULTS.outgoing_title]
    )
    cells_df.collect()
    final_plan = get_executed_plan(cells_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)
