"""Completeness, latency and duplicate checks for the daily exports.

Rows are aggregated by day before applying window functions, so each window processes one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, percentile, struct, weekday

from tallyboard.functions.dates import truncate_to_day
from tallyboard.operators.aggregate import sum_by_keys
from tallyboard.operators.calendar import fill_calendar
from tallyboard.operators.columns import nans_as_nulls
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.profiling.values import content
from tallyboard.sources.catalog import SOURCES, Tables

LOW_VOLUME_RATIO = 0.5


def _union_dated_rows(tables: Tables) -> DataFrame:
    return union_by_name(
        filter_not_null(df, SOURCES[name].date).select(
            lit(name).alias("source_table"),
            truncate_to_day(SOURCES[name].date).alias("work_date"),
            "received_at",
        )
        for name, df in tables.items()
    )


def build_source_inventory(tables: Tables) -> DataFrame:
    """Return the row count and the first and last arrival times for each source."""
    return union_by_name(
        df.agg(
            lit(name).alias("source_table"),
            count("*").alias("row_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        for name, df in tables.items()
    )


def compute_daily_coverage(tables: Tables) -> DataFrame:
    """Count rows per source and calendar day, flagging days below half the median for that weekday as ``thin``."""
    daily_counts = (
        _union_dated_rows(tables)
        .groupBy("source_table", "work_date")
        .agg(count("*").alias("row_count"))
    )
    weekday_window = Window.partitionBy("source_table", weekday("work_date"))
    return (
        fill_calendar(daily_counts, ["source_table"])
        .withColumn("usual_count", percentile("row_count", 0.5).over(weekday_window))
        .withColumn("thin", col("row_count") < LOW_VOLUME_RATIO * col("usual_count"))
    )


def compute_arrival_delays(tables: Tables) -> DataFrame:
    """Count rows per source and arrival delay in days, with the cumulative share received by that delay."""
    source_window = Window.partitionBy("source_table")
    cumulative_share = F.sum("row_count").over(
        source_window.orderBy("delay_days")
    ) / F.sum("row_count").over(source_window)
    return (
        _union_dated_rows(tables)
        .groupBy(
            "source_table",
            datediff(truncate_to_day("received_at"), "work_date").alias("delay_days"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def count_duplicates_per_file(tables: Tables) -> DataFrame:
    """Count the rows that the scorecard double-counts, for each file that has any.

    ``repeated_in_file`` counts duplicates within the file and ``sent_before`` counts rows seen in an earlier file.
    To avoid a self-join, the latter is computed as the file's distinct rows minus those first seen in that file.
    """

    def build_partial_counts(name: str, df: DataFrame) -> DataFrame:
        content_columns = content(df).columns
        distinct_rows = (
            nans_as_nulls(df)
            .groupBy("src_file", *content_columns)
            .agg(count("*").alias("copies"), F.min("received_at").alias("received_at"))
        )
        first_seen = distinct_rows.groupBy(*content_columns).agg(
            F.min(struct("received_at", "src_file")).alias("first")
        )
        gross_counts = distinct_rows.select(
            "src_file",
            col("copies").alias("row_count"),
            (col("copies") - 1).alias("repeated_in_file"),
            lit(1).alias("sent_before"),
        )
        first_seen_adjustments = first_seen.select(
            "first.src_file", lit(-1).alias("sent_before")
        )
        return union_by_name([gross_counts, first_seen_adjustments]).withColumn(
            "source_table", lit(name)
        )

    file_counts = sum_by_keys(
        union_by_name(build_partial_counts(name, df) for name, df in tables.items()),
        ["source_table", "src_file"],
    )
    return file_counts.filter(col("repeated_in_file") + col("sent_before") > 0)
