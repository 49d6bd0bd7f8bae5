"""Profiling alerts: inferred semantic types, data quality issues and associations between columns.

Each alert has a ``severity`` between 0 and 1, which is used to rank the alerts within a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    format_string,
    inline,
    length,
    lit,
    log,
    rint,
    row_number,
    struct,
    when,
)

from tallyboard.functions.dates import DAY_FIRST, MONTH_FIRST, normalize_date
from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import or_zero, safe_divide
from tallyboard.functions.text import trim_label, try_repair_text
from tallyboard.operators.rows import union_by_name
from tallyboard.operators.sizing import with_shuffle_partitions
from tallyboard.profiling.associations import compute_associations
from tallyboard.profiling.values import (
    COLUMN_KEYS,
    NUMBERS,
    TEXT,
    TIMES,
    ColumnSet,
    as_number,
)
from tallyboard.scratch import materialize
from tallyboard.session import run_concurrently
from tallyboard.sources.catalog import Tables

MISSING_SHARE_THRESHOLD = 0.05
ZERO_SHARE_THRESHOLD = 0.5
DIRTY_SHARE_THRESHOLD = 0.01
SKEWNESS_THRESHOLD = 2.0
IMBALANCE_THRESHOLD = 0.5
# Minimum share for a value to be flagged as dominant in a high-cardinality (non-categorical) column.
DOMINANT_SHARE_THRESHOLD = 0.05
ASSOCIATION_THRESHOLD = 0.3

# Minimum share of a column's values that must match a semantic type for it to be inferred.
TYPE_INFERENCE_THRESHOLD = 0.9
MAX_CATEGORY_VALUES = 30
MIN_FREE_TEXT_LENGTH = 40

# Patterns for codes such as "C001234", logins such as "adt_amartin", and full names (first and last).
_TEXT_PATTERNS = {
    "codes": r"\A[A-Za-z-]{0,4}[0-9]{4,}\z",
    "logins": r"\A\p{L}++_\S++\z",
    "names": r"\A[\p{L}\p{M}'-]++ [\p{L}\p{M}'-]++\z",
}


def _column_stats(value_counts: DataFrame, **features: Column) -> DataFrame:
    """Compute each column's distribution statistics and the mean of each feature over its non-null values."""
    frequency = col("rows")
    non_null_freq = when(col("value").isNotNull(), frequency)
    non_null_count = F.sum(non_null_freq)
    entropy = (
        log(non_null_count) - F.sum(non_null_freq * log(non_null_freq)) / non_null_count
    )
    return (
        value_counts.withColumns(
            {name: feature.cast("double") for name, feature in features.items()}
        )
        .groupBy("column_id")
        .agg(
            count("value").alias("distinct_values"),
            (1 - or_zero(non_null_count) / F.sum(frequency)).alias("missing"),
            (F.max(non_null_freq) / non_null_count).alias("top_share"),
            (count("value") / non_null_count).alias("uniqueness"),
            (1 - safe_divide(entropy, log(count("value")))).alias("imbalance"),
            *(
                (F.sum(non_null_freq * col(name)) / non_null_count).alias(name)
                for name in features
            ),
        )
    )


def _text_stats(value_counts: DataFrame) -> DataFrame:
    text, stripped = col("value"), col("stripped")
    return _column_stats(
        value_counts.withColumn("stripped", trim_label(text)),
        mean_length=length(text),
        typed_dates=normalize_date(text, MONTH_FIRST + DAY_FIRST).isNotNull(),
        padded=stripped != text,
        garbled=try_repair_text(text) != text,
        **{name: stripped.rlike(pattern) for name, pattern in _TEXT_PATTERNS.items()},
    )


def _numeric_stats(columns: ColumnSet) -> DataFrame:
    value = col("value")
    value_counts = columns.value_counts(as_number)
    stats = _column_stats(
        value_counts, numbers=lit(True), whole=value == rint(value), zeros=value == 0
    )
    skewness = (
        columns.values(as_number)
        .groupBy("column_id")
        .agg(F.skewness(value).alias("skewness"))
    )
    return stats.join(skewness, "column_id")


def _infer_semantic_type() -> Column:
    def meets_threshold(metric: str) -> Column:
        return col(metric) >= TYPE_INFERENCE_THRESHOLD

    distinct_count = or_zero("distinct_values")
    return (
        when(distinct_count == 0, "empty")
        .when(meets_threshold("times"), "event time")
        .when(meets_threshold("typed_dates"), "date typed as text")
        .when(distinct_count == 2, "flag")
        .when(meets_threshold("whole"), "count or rating")
        .when(meets_threshold("numbers"), "measure")
        .when(
            meets_threshold("codes"),
            when(meets_threshold("uniqueness"), "identifier").otherwise("shared code"),
        )
        .when(meets_threshold("logins"), "login")
        .when(col("mean_length") > MIN_FREE_TEXT_LENGTH, "free text")
        .when(distinct_count <= MAX_CATEGORY_VALUES, "category")
        .when(meets_threshold("names"), "person name")
        .otherwise("label")
    )


def _build_alert(
    name: str, condition: Column, severity: Column, detail: Column
) -> Column:
    return when(
        condition,
        struct(
            lit(name).alias("alert"), severity.alias("severity"), detail.alias("detail")
        ),
    )


def _high_share_alert(name: str, metric: str, threshold: float, message: str) -> Column:
    share = col(metric)
    return _build_alert(
        name, share >= threshold, share, format_string(f"%.1f%% {message}", share * 100)
    )


def _column_alerts(stats: DataFrame) -> DataFrame:
    distinct_count = col("distinct_values")
    skewness = F.abs("skewness")
    dominant = _high_share_alert(
        "dominant_value",
        "top_share",
        DOMINANT_SHARE_THRESHOLD,
        "of the values are one value",
    )
    alerts = array(
        _build_alert("meaning", lit(True), lit(0.0), _infer_semantic_type()),
        _build_alert("constant", distinct_count == 1, lit(1.0), lit("only one value")),
        _build_alert(
            "skewed",
            skewness >= SKEWNESS_THRESHOLD,
            skewness / (skewness + 4 * SKEWNESS_THRESHOLD),
            format_string("skewness is %.1f", "skewness"),
        ),
        _high_share_alert(
            "missing", "missing", MISSING_SHARE_THRESHOLD, "of the rows have no value"
        ),
        _high_share_alert(
            "zeros", "zeros", ZERO_SHARE_THRESHOLD, "of the values are 0"
        ),
        _high_share_alert(
            "imbalanced",
            "imbalance",
            IMBALANCE_THRESHOLD,
            "less entropy than an even spread",
        ),
        when(distinct_count > MAX_CATEGORY_VALUES, dominant),
        _high_share_alert(
            "padded",
            "padded",
            DIRTY_SHARE_THRESHOLD,
            "of the values have outer white space",
        ),
        _high_share_alert(
            "garbled",
            "garbled",
            DIRTY_SHARE_THRESHOLD,
            "of the values are UTF-8 read as Latin-1",
        ),
    )
    return stats.select(*COLUMN_KEYS, inline(array_compact(alerts)))


def _association_alerts(associations: DataFrame) -> DataFrame:
    return associations.filter(col("strength") >= ASSOCIATION_THRESHOLD).select(
        "source_table",
        col("column_a").alias("column_name"),
        col("column_b").alias("other_column"),
        lit("associated").alias("alert"),
        col("strength").alias("severity"),
        format_string("Cramér's V is %.2f", "strength").alias("detail"),
    )


def _cast_other_types_to_string(df: DataFrame) -> DataFrame:
    to_cast = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, TEXT + NUMBERS + TIMES)
    ]
    return (
        df.withColumns({name: as_column(name).cast("string") for name in to_cast})
        if to_cast
        else df
    )


def profile_alerts(tables: Tables) -> DataFrame:
    """Return one row per alert, ranked within its table. Each column's semantic type is reported with severity 0."""
    tables = {name: _cast_other_types_to_string(df) for name, df in tables.items()}
    text_counts = ColumnSet.of(tables, TEXT).value_counts()
    time_counts = ColumnSet.of(tables, TIMES).value_counts(
        lambda column: as_column(column.name).cast("timestamp_ntz")
    )
    stats = union_by_name(
        [
            _text_stats(text_counts),
            _numeric_stats(ColumnSet.of(tables, NUMBERS)),
            _column_stats(time_counts, times=lit(True)),
        ]
    )
    columns = ColumnSet.of(tables)
    column_stats, associations = run_concurrently(
        columns.spark,
        lambda: materialize(with_shuffle_partitions(stats, columns.cell_count())),
        lambda: compute_associations(tables),
    )
    alerts = union_by_name(
        [
            _column_alerts(columns.for_every_column(column_stats)),
            _association_alerts(associations),
        ]
    )
    window = Window.partitionBy("source_table").orderBy(
        desc("severity"), "column_name", "alert", "other_column"
    )
    return alerts.withColumn("severity", F.round("severity", 6)).select(
        "source_table",
        row_number().over(window).alias("alert_rank"),
        "column_name",
        "other_column",
        "alert",
        "severity",
        "detail",
    )
