"""Analytics report jobs. Each takes the directory that contains the loaded exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyboard.analytics import cases, mails, productivity, satisfaction
from tallyboard.analytics.agent_days import (
    AGENT_DAY_SOURCES,
    agent_day_facts,
    require_unique_keys,
)
from tallyboard.functions.dates import truncate_to_month
from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.plans.calls import call_activity
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import agent_roster, login_teams
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate
from tallyboard.sources.catalog import (
    ATTENDANCE,
    CALL_REPORT_ROWS,
    CASE_CLOSURES,
    CSAT_SURVEYS,
    EVALUATIONS,
    MAIL_MESSAGES,
    ROSTER,
)
from tallyboard.sources.tables import scan_source, scan_sources_by_name, scan_sources


def load_agent_days(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
) -> DataFrame:
    """Read the published agent-day fact table from the ``agent_days`` path if given, or build it from the exports."""
    if agent_days:
        return spark.read.parquet(agent_days).drop("month_start")
    return agent_day_facts(
        scan_sources_by_name(spark, input_dir, AGENT_DAY_SOURCES), config
    )


def load_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the login-to-team lookup from the roster, with one row per login."""
    return login_teams(agent_roster(scan_source(spark, input_dir, ROSTER)))


def publish_agent_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    config: ScorecardConfig = DEFAULTS,
) -> DataFrame:
    """Write the agent-day fact table for BI, partitioned by month, and validate that its key is unique."""
    facts_df = load_agent_days(spark, input_dir, config).withColumn(
        "month_start", truncate_to_month("work_date")
    )
    staged_df = RunOutput(spark, output_dir, run_date).stage(
        "agent_day_facts", facts_df, partition_by=["month_start"]
    )
    require_unique_keys(staged_df, AGENT_DAY)
    return staged_df.drop("month_start")


def attendance_activity_gaps(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
) -> DataFrame:
    """Find agent-days with hours but no recorded activity, or activity but no hours."""
    return productivity.find_attendance_activity_gaps(
        load_agent_days(spark, input_dir, config, agent_days)
    )


def team_rollup(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
) -> DataFrame:
    """Aggregate hours, work items and productivity by team and month, with subtotals."""
    return productivity.build_team_rollup(
        load_agent_days(spark, input_dir, config, agent_days)
    )


def team_leaderboard(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
) -> DataFrame:
    """Rank agents by monthly items per hour, within their team and overall."""
    return productivity.build_team_leaderboard(
        load_agent_days(spark, input_dir, config, agent_days)
    )


def rolling_productivity(
    spark: SparkSession,
    input_dir: str,
    config: ScorecardConfig = DEFAULTS,
    agent_days: str = "",
) -> DataFrame:
    """Compute each agent's items per hour over the trailing 7 and 28 days."""
    return productivity.compute_rolling_productivity(
        load_agent_days(spark, input_dir, config, agent_days)
    )


def attendance_streaks(
    spark: SparkSession, input_dir: str, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Find streaks of consecutive days worked and the rest days between them, for workload checks."""
    attendance = scan_source(spark, input_dir, ATTENDANCE)
    return productivity.attendance_streaks(
        attendance, config.formats_of(ATTENDANCE.name)
    )


def team_handling_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean call handling and talk time per team and month."""
    call_fact = call_activity(scan_source(spark, input_dir, CALL_REPORT_ROWS))
    return productivity.compute_team_handling_time(
        call_fact, load_teams(spark, input_dir)
    )


def market_week_trend(
    spark: SparkSession, input_dir: str, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Compute weekly mail volume, staffed hours and week-over-week change for each market."""
    sources = scan_sources(spark, input_dir, MAIL_MESSAGES, ATTENDANCE)
    return mails.market_week_trend(*sources, config.formats_of(ATTENDANCE.name))


def mail_day_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which an agent's mail count is an outlier for that agent."""
    return mails.find_daily_mail_outliers(scan_source(spark, input_dir, MAIL_MESSAGES))


def mail_hourly_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mail volume by market, weekday and hour, for shift planning."""
    return mails.compute_hourly_mail_load(scan_source(spark, input_dir, MAIL_MESSAGES))


def approx_cases_touched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
) -> DataFrame:
    """Write an HLL sketch per team and day, then merge the sketches to estimate distinct cases at each level."""
    sketches = mails.build_team_day_case_sketches(
        scan_source(spark, input_dir, MAIL_MESSAGES), load_teams(spark, input_dir)
    )
    return mails.estimate_distinct_cases(
        RunOutput(spark, output_dir, run_date).stage("team_day_case_sketches", sketches)
    )


def case_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one row per mail case with effort, time to first closure, closure count and survey resolution rate."""
    return cases.build_case_timeline(
        *scan_sources(spark, input_dir, MAIL_MESSAGES, CASE_CLOSURES, CSAT_SURVEYS)
    )


def case_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily counts of mail cases opened, closed, still open, and open for a week or more."""
    return cases.compute_case_backlog(
        cases.build_case_lifetimes(
            *scan_sources(spark, input_dir, MAIL_MESSAGES, CASE_CLOSURES)
        )
    )


def approx_closing_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the time to close a case, per opening week."""
    lifetimes = cases.build_case_lifetimes(
        *scan_sources(spark, input_dir, MAIL_MESSAGES, CASE_CLOSURES)
    )
    return cases.estimate_closing_time_percentiles(lifetimes)


def duplicate_case_roots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each case closed as a duplicate to its original case."""
    return cases.resolve_duplicate_case_roots(
        scan_source(spark, input_dir, CASE_CLOSURES)
    )


def agent_handoffs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the case handoff count and mean wait time for each pair of agents."""
    return cases.aggregate_agent_handoffs(scan_source(spark, input_dir, MAIL_MESSAGES))


def handoff_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score agents by PageRank on the handoff graph to show where handed-off cases end up."""
    return cases.compute_handoff_pagerank(agent_handoffs(spark, input_dir))


def agent_month_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly mean survey and evaluation scores per agent and channel."""
    return satisfaction.aggregate_agent_month_quality(
        *scan_sources(spark, input_dir, CSAT_SURVEYS, EVALUATIONS)
    )


def evaluation_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare an agent's friendliness scores in the two weeks before and after each evaluation."""
    return satisfaction.compute_evaluation_effect(
        *scan_sources(spark, input_dir, EVALUATIONS, CSAT_SURVEYS)
    )


def latest_marks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each customer survey to the agent's latest evaluation score as of the survey time."""
    return satisfaction.join_latest_evaluation_scores(
        *scan_sources(spark, input_dir, CSAT_SURVEYS, EVALUATIONS)
    )


def evaluation_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report mail evaluation coverage among agents who wrote mails, per team and month."""
    mails_df, evaluations = scan_sources(spark, input_dir, MAIL_MESSAGES, EVALUATIONS)
    return satisfaction.compute_evaluation_coverage(
        mails_df, evaluations, load_teams(spark, input_dir)
    )


def review_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a uniform, deterministic sample of three cases per agent and month for evaluation."""
    return satisfaction.sample_cases_for_review(
        scan_source(spark, input_dir, MAIL_MESSAGES)
    )
