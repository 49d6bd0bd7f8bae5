"""Control totals which show that all jobs read an operation's typed dates alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyboard.analytics import jobs as analytics
from tallyboard.functions.dates import DAY_FIRST
from tallyboard.functions.numbers import row_total
from tallyboard.incremental.jobs import merge_attendance_corrections
from tallyboard.operators.rows import union_by_name
from tallyboard.plans.config import TALLY_COUNTS, ScorecardConfig
from tallyboard.plans.jobs import run_scorecard
from tallyboard.session import run_concurrently
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sinks.snapshots import RunDate
from tallyboard.sources.catalog import ATTENDANCE, HOUR_COLUMNS, TALLY_BO, Tables

DAY_FIRST_CONFIG = ScorecardConfig(
    date_formats={ATTENDANCE.name: DAY_FIRST, TALLY_BO.name: DAY_FIRST}
)

# The names under which the jobs report their date and each control figure.
_DATE_COLUMNS = ("work_date", "first_date", "week_start")
_METRIC_COLUMNS = {
    "hours": ("hours", *HOUR_COLUMNS),
    "tallies": ("tallies", "bat_bo", *(count.metric for count in TALLY_COUNTS)),
}


def compute_control_totals(results: Tables) -> DataFrame:
    """The rows, hours and tallies of each job's result per date; a missing date is one too."""

    def figures(job: str, df: DataFrame) -> DataFrame:
        date = next(name for name in _DATE_COLUMNS if name in df.columns)
        totals = (
            row_total(
                [lit(0.0), *(name for name in names if name in df.columns)]
            ).alias(figure)
            for figure, names in _METRIC_COLUMNS.items()
        )
        return df.select(
            lit(job).alias("job_name"), col(date).alias("result_date"), *totals
        )

    rows = union_by_name(figures(job, df) for job, df in results.items()).groupBy(
        "job_name", "result_date"
    )
    return rows.agg(
        F.count("*").alias("row_count"),
        *(F.sum(figure).alias(figure) for figure in _METRIC_COLUMNS),
    )


def reconcile_date_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: RunDate | None = None,
    config: ScorecardConfig = DAY_FIRST_CONFIG,
) -> DataFrame:
    """Control totals of five jobs that read typed dates, by default with day-first attendance and BO sheets."""
    output = RunOutput(spark, output_dir, run_date)
    place = (spark, input_dir, output.folder)

    def written(report) -> DataFrame:
        return output.stage(report.__name__, report(spark, input_dir, config))

    jobs = {
        "agent_scorecard": lambda: run_scorecard(*place, output.run_date, config),
        "agent_day_facts": lambda: analytics.publish_agent_days(
            *place, output.run_date, config
        ),
        "attendance_corrections_merge": lambda: merge_attendance_corrections(
            *place, config=config
        ),
        "attendance_streaks": lambda: written(analytics.attendance_streaks),
        "market_week_trend": lambda: written(analytics.market_week_trend),
    }
    return compute_control_totals(
        dict(zip(jobs, run_concurrently(spark, *jobs.values())))
    )
