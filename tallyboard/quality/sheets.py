"""Checks for manual data entry and text encoding errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tallyboard.functions.dates import DAY_FIRST, MONTH_FIRST, normalize_date
from tallyboard.functions.numbers import all_of, any_nonzero, any_of, or_zero, row_total
from tallyboard.functions.text import is_repairable, normalize_key
from tallyboard.operators.columns import nans_as_nulls, repair_encoding
from tallyboard.operators.ordering import FILE_ORDER
from tallyboard.operators.rows import union_by_name
from tallyboard.sources.catalog import BO_ACTIVITIES, Tables

TOTAL_TOLERANCE = 1e-6


def classify_sheet_dates(sheets: Tables) -> DataFrame:
    """Parse each entered date as both month-first and day-first, and classify its validity in ``verdict``."""
    raw_dates = union_by_name(
        df.select(lit(name).alias("source_table"), *FILE_ORDER, "date_saisie")
        for name, df in sheets.items()
    )
    month_first = col("work_date")
    day_first = col("day_first_date")
    verdict = (
        when(col("date_saisie").isNull(), "missing")
        .when(
            month_first.isNull(),
            when(day_first.isNull(), "unreadable").otherwise("day_first_only"),
        )
        .when(month_first != day_first, "ambiguous")
        .otherwise("ok")
    )
    parsed_dates = {
        "work_date": normalize_date("date_saisie", MONTH_FIRST),
        "day_first_date": normalize_date("date_saisie", DAY_FIRST),
    }
    return (
        raw_dates.withColumns(parsed_dates)
        .withColumn("verdict", verdict)
        .drop("date_saisie")
    )


def infer_sheet_date_orders(sheets: Tables) -> DataFrame:
    """Infer each sheet file's ``date_order`` from its unambiguous dates, and count its ambiguous dates.

    Ambiguous dates in a ``day_first`` or ``mixed`` sheet silently attribute work to the wrong days.
    """
    verdict = col("verdict")
    date_counts = (
        classify_sheet_dates(sheets)
        .groupBy("source_table", "src_file")
        .agg(
            count_if((verdict == "ok") & col("day_first_date").isNull()).alias(
                "month_first_dates"
            ),
            count_if(verdict == "day_first_only").alias("day_first_dates"),
            count_if(verdict == "ambiguous").alias("ambiguous_dates"),
        )
    )
    has_month_first = col("month_first_dates") > 0
    has_day_first = col("day_first_dates") > 0
    date_order = (
        when(has_month_first & has_day_first, "mixed")
        .when(has_month_first, "month_first")
        .when(has_day_first, "day_first")
    )
    return date_counts.withColumn("date_order", date_order.otherwise("unproven"))


def audit_encoding_repairs(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Repair the encoding of ``columns``, flagging whether each row ``changed`` and whether it passes strict mode."""
    repaired = repair_encoding(df.withColumn("_raw", struct(*columns)), columns, strict)
    raw = col("_raw")
    return repaired.select(
        *FILE_ORDER,
        *columns,
        any_of(~raw[name].eqNullSafe(col(name)) for name in columns).alias("changed"),
        all_of(is_repairable(raw[name]) for name in columns).alias("strict_ok"),
    )


def find_tally_total_mismatches(tally_bo: DataFrame) -> DataFrame:
    """Find back-office rows whose entered total differs from their activity sum, flagging those the scorecard uses."""
    totals = nans_as_nulls(tally_bo).select(
        *FILE_ORDER,
        normalize_key("agent").alias("login"),
        "total_saisi",
        row_total(BO_ACTIVITIES).alias("activity_sum"),
        (col("agent").isNotNull() & any_nonzero(BO_ACTIVITIES)).alias("in_tallies"),
    )
    return totals.filter(
        F.abs(or_zero("total_saisi") - col("activity_sum")) > TOTAL_TOLERANCE
    )
