"""Tests that every job expressible in SQL returns the same result as its reference query."""

import pytest

from tallyboard.analytics import jobs as analytics
from tallyboard.analytics import sql as analytics_sql
from tallyboard.incremental import jobs as incremental
from tallyboard.incremental import sql as incremental_sql
from tallyboard.ingest import exchange
from tallyboard.ingest import sql as ingest_sql
from tallyboard.plans import jobs as plans
from tallyboard.plans import sql as plans_sql
from tallyboard.profiling import jobs as profiling
from tallyboard.profiling import sql as profiling_sql
from tallyboard.quality import jobs as quality
from tallyboard.quality import sql as quality_sql
from tallyboard.steps import cleaning, combining, storage
from tallyboard.steps import sql as steps_sql
from tallyboard.streaming import jobs as streaming
from tallyboard.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql
from tests.sessions import LARGE_INPUT_CONF, run_checks_concurrently, settings

SQL_BY_JOB = {
    plans.run_scorecard: plans_sql.AGENT_SCORECARD,
    plans.stage_agent_roster: plans_sql.AGENT_ROSTER,
    plans.stage_production_hours: plans_sql.PRODUCTION_HOURS,
    plans.stage_backoffice_tallies: plans_sql.BACKOFFICE_TALLIES,
    plans.stage_mail_volume: plans_sql.MAIL_VOLUME,
    plans.stage_csat_scores: plans_sql.CSAT_SCORES,
    plans.stage_quality_evaluations: plans_sql.QUALITY_EVALUATIONS,
    plans.stage_closed_cases: plans_sql.CLOSED_CASES,
    plans.stage_call_activity: plans_sql.CALL_ACTIVITY,
    plans.stage_and_consolidate: plans_sql.WRITTEN_WORK_SCORECARD,
    plans.preview_scorecard: plans_sql.AGENT_SCORECARD,
    plans.list_report_blocks: plans_sql.REPORT_BLOCKS,
    plans.list_report_cells: plans_sql.REPORT_CELLS_LONG,
    exchange.export_customer_surveys: ingest_sql.EXPORTED_CUSTOMER_SURVEYS,
    exchange.inspect_evaluation_export: ingest_sql.EVALUATION_EXPORT_COLUMNS,
    profiling.profile_report: profiling_sql.ATTENDANCE_REPORT,
    profiling.profile_sources: profiling_sql.SOURCE_PROFILES,
    profiling.profile_shape: profiling_sql.SOURCE_SHAPES,
    profiling.profile_columns: profiling_sql.COLUMN_PROFILES,
    profiling.profile_null_counts: profiling_sql.NULL_COUNTS,
    profiling.count_duplicate_rows: profiling_sql.DUPLICATE_ROW_COUNTS,
    profiling.count_duplicate_values: profiling_sql.DUPLICATE_VALUE_COUNTS,
    profiling.incomplete_attendance: profiling_sql.INCOMPLETE_ATTENDANCE,
    profiling.profile_gap_patterns: profiling_sql.NULL_PATTERNS,
    profiling.profile_drift: profiling_sql.MONTHLY_DRIFT,
    profiling.source_previews: profiling_sql.SOURCE_PREVIEWS,
    profiling.profile_describe: profiling_sql.SOURCE_SUMMARY_STATS,
    profiling.describe_numbers: profiling_sql.NUMERIC_SUMMARY_STATS,
    profiling.describe_timestamps: profiling_sql.TIMESTAMP_SUMMARY_STATS,
    profiling.describe_text: profiling_sql.TEXT_SUMMARY_STATS,
    profiling.profile_top_values: profiling_sql.TOP_VALUES,
    profiling.profile_histograms: profiling_sql.HISTOGRAMS,
    profiling.profile_correlations: profiling_sql.CORRELATIONS,
    quality.sheet_dates: quality_sql.SHEET_DATES,
    quality.sheet_date_orders: quality_sql.SHEET_DATE_ORDERS,
    quality.encoding_repair: quality_sql.ENCODING_REPAIRS,
    quality.tally_total_check: quality_sql.TALLY_TOTAL_MISMATCHES,
    quality.duplicate_ticket_rows: quality_sql.DUPLICATE_TICKET_ROWS,
    quality.duplicate_ticket_counts: quality_sql.DUPLICATE_TICKET_COUNTS,
    quality.first_duplicate_tickets: quality_sql.FIRST_DUPLICATE_TICKETS,
    quality.mail_file_ends: quality_sql.MAIL_FILE_HEAD_AND_TAIL,
    quality.call_total_check: quality_sql.CALL_TOTALS,
    quality.lost_outbound_calls: quality_sql.DROPPED_OUTBOUND_CALLS,
    quality.unmatched_identities: quality_sql.UNMATCHED_IDENTITIES,
    quality.roster_conflicts: quality_sql.ROSTER_CONFLICTS,
    quality.identity_clusters: quality_sql.IDENTITY_CLUSTERS,
    quality.row_reconciliation: quality_sql.ROW_OUTCOMES,
    quality.scorecard_lineage: quality_sql.SCORECARD_LINEAGE,
    quality.scorecard_fanout: quality_sql.SCORECARD_FANOUT,
    quality.source_day_coverage: quality_sql.SOURCE_DAY_COVERAGE,
    quality.arrival_delays: quality_sql.ARRIVAL_DELAYS,
    quality.resent_rows: quality_sql.DUPLICATES_PER_FILE,
    analytics.publish_agent_days: analytics_sql.AGENT_DAY_FACTS,
    analytics.attendance_activity_gaps: analytics_sql.ATTENDANCE_ACTIVITY_GAPS,
    analytics.team_rollup: analytics_sql.TEAM_ROLLUP,
    analytics.team_leaderboard: analytics_sql.TEAM_LEADERBOARD,
    analytics.rolling_productivity: analytics_sql.ROLLING_PRODUCTIVITY,
    analytics.attendance_streaks: analytics_sql.ATTENDANCE_STREAKS,
    analytics.team_handling_time: analytics_sql.TEAM_HANDLING_TIME,
    analytics.market_week_trend: analytics_sql.MARKET_WEEK_TREND,
    analytics.mail_day_outliers: analytics_sql.MAIL_DAY_OUTLIERS,
    analytics.mail_hourly_load: analytics_sql.MAIL_HOURLY_LOAD,
    analytics.case_timeline: analytics_sql.CASE_TIMELINE,
    analytics.case_backlog: analytics_sql.CASE_BACKLOG,
    analytics.duplicate_case_roots: analytics_sql.DUPLICATE_CASE_ROOTS,
    analytics.agent_handoffs: analytics_sql.AGENT_HANDOFFS,
    analytics.handoff_rank: analytics_sql.HANDOFF_RANK,
    analytics.agent_month_quality: analytics_sql.AGENT_MONTH_QUALITY,
    analytics.evaluation_effect: analytics_sql.EVALUATION_EFFECT,
    analytics.latest_marks: analytics_sql.LATEST_MARKS,
    analytics.evaluation_coverage: analytics_sql.EVALUATION_COVERAGE,
    incremental.restated_agent_days: incremental_sql.RESTATED_AGENT_DAYS,
    incremental.backfill_scorecard: plans_sql.AGENT_SCORECARD,
    incremental.merge_mail_deliveries: incremental_sql.STORED_MAIL_VOLUME,
    incremental.merge_attendance_corrections: incremental_sql.CURRENT_ATTENDANCE,
    streaming.stream_mail_volume: streaming_sql.ON_TIME_MAIL_VOLUME,
    streaming.stream_mail_dedup: streaming_sql.DISTINCT_MAILS,
    streaming.stream_mail_sessions: streaming_sql.MAIL_SESSIONS,
    streaming.stream_case_status: streaming_sql.CASE_STATUS,
    streaming.stream_closure_surveys: streaming_sql.CLOSURES_WITH_RESPONSES,
    streaming.stream_team_csat: streaming_sql.TEAM_SATISFACTION_WINDOWS,
    streaming.stream_unresolved_alerts: streaming_sql.UNRESOLVED_ALERTS,
    storage.source_inventory: steps_sql.SOURCE_INVENTORY,
    storage.snapshot_closures: plans_sql.CLOSED_CASES,
    storage.inferred_closed_cases: steps_sql.INFERRED_CLOSED_CASES,
    storage.snapshot_source: steps_sql.ALL_MAILS,
    storage.exported_closed_cases: steps_sql.EXPORTED_CLOSED_CASES,
    storage.staged_sizes: steps_sql.STAGED_SIZES,
    cleaning.renamed_roster: steps_sql.RENAMED_ROSTER,
    cleaning.counted_mail_columns: steps_sql.COUNTED_MAIL_COLUMNS,
    cleaning.closures_without_case_numbers: steps_sql.CLOSURES_WITHOUT_CASE_NUMBERS,
    cleaning.evaluations_keys_first: steps_sql.EVALUATIONS_KEYS_FIRST,
    cleaning.mail_answers: steps_sql.MAIL_SURVEY_RESPONSES,
    cleaning.report_agent_rows: steps_sql.REPORT_AGENT_ROWS,
    cleaning.active_tally_rows: steps_sql.ACTIVE_TALLY_ROWS,
    cleaning.zero_filled_tallies: steps_sql.ZERO_FILLED_TALLIES,
    cleaning.zero_filled_hours: steps_sql.ZERO_FILLED_HOURS,
    cleaning.mail_logins: steps_sql.MAIL_LOGINS,
    cleaning.normalized_roster: steps_sql.NORMALIZED_ROSTER,
    cleaning.closing_statuses: steps_sql.CLOSURE_STATUSES,
    cleaning.report_row_labels: steps_sql.REPORT_ROW_LABELS,
    cleaning.repaired_origins: steps_sql.REPAIRED_ORIGINS,
    cleaning.attendance_dates: steps_sql.ATTENDANCE_DATES,
    cleaning.report_day_numbers: steps_sql.REPORT_DAY_NUMBERS,
    cleaning.report_durations: steps_sql.REPORT_DURATIONS,
    cleaning.total_hours: steps_sql.TOTAL_HOURS,
    cleaning.whole_evaluation_counts: plans_sql.QUALITY_EVALUATIONS,
    cleaning.incomplete_evaluations: steps_sql.INCOMPLETE_EVALUATIONS,
    combining.report_rows_by_block: steps_sql.REPORT_ROWS_BY_BLOCK,
    combining.chosen_report_rows: steps_sql.SELECTED_REPORT_ROWS,
    combining.report_rows_below_headers: steps_sql.REPORT_ROWS_BELOW_HEADERS,
    combining.cases_per_status: steps_sql.CASES_PER_STATUS,
    combining.daily_orders: steps_sql.DAILY_ORDERS,
    combining.daily_friendliness: steps_sql.DAILY_FRIENDLINESS,
    combining.marks_per_login: steps_sql.EVALUATION_SCORES_PER_LOGIN,
    combining.statuses_per_file: steps_sql.STATUSES_PER_FILE,
    combining.answers_per_channel: steps_sql.RESPONSES_PER_CHANNEL,
    combining.hours_beside_typed_tallies: steps_sql.HOURS_WITH_MANUAL_TALLIES,
    combining.mail_days_with_outcomes: steps_sql.MAIL_DAYS_WITH_OUTCOMES,
    combining.attendance_logins: steps_sql.ATTENDANCE_LOGINS,
    combining.named_mail_volume: steps_sql.MAIL_VOLUME_WITH_ROSTER,
    combining.sorted_mail_volume: steps_sql.SORTED_MAIL_VOLUME,
    combining.lowest_marks: steps_sql.LOWEST_EVALUATION_SCORES,
    combining.first_mails: steps_sql.FIRST_MAILS,
    combining.last_mails: steps_sql.LAST_MAILS,
    combining.repeated_orders: steps_sql.DUPLICATE_ORDERS,
    combining.repeated_closings: steps_sql.DUPLICATE_CLOSURE_COUNTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def sql_parity_results(request, spark, input_dir):
    return run_checks_concurrently(
        request,
        lambda job: assert_matches_sql(
            job(spark, input_dir), SQL_BY_JOB[job], input_dir
        ),
    )


@pytest.fixture(scope="module")
def on_samples(request, spark, small_dir):
    return sql_parity_results(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with settings(spark, LARGE_INPUT_CONF):
        return sql_parity_results(request, spark, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_sample_exports(on_samples, job):
    on_samples[job].result()


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_input_config(on_awkward_rows, job):
    on_awkward_rows[job].result()
