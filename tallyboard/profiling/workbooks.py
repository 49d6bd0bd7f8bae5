"""Full profiling of raw workbooks, before any schema is declared for them.

Workbooks are grouped by file name. Cells stay in long format, keyed by header, so a group may have any number of
different headers and a column may mix text, numbers and dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    asc,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyboard.functions.text import normalize_header
from tallyboard.operators.ordering import top_k_per_group
from tallyboard.operators.quantiles import exact_summary
from tallyboard.operators.rows import fill_zero, filter_not_null
from tallyboard.operators.skew import balanced_join
from tallyboard.profiling.correlations import pair_correlations
from tallyboard.profiling.distributions import NUMERIC_STATS, TOP_VALUES, bin_counts
from tallyboard.scratch import materialize
from tallyboard.sources import xlsx
from tallyboard.sources.uploads import file_name

_COLUMN_KEYS = ["file_name", "header"]


def _headers(records_df: DataFrame) -> DataFrame:
    """Return each file's distinct headers, with the column ``index`` of each header's first occurrence."""
    return (
        records_df.filter(col("src_row").isNull())
        .select("src_file", posexplode("cells").alias("index", "cell"))
        .filter(col("cell.kind") == xlsx.TEXT)
        .groupBy("src_file", normalize_header(col("cell.text")).alias("header"))
        .agg(F.min("index").alias("index"))
    )


def _cell_with_header(column: Column) -> Column:
    cell = get("cells", column["index"])
    is_date = cell["kind"].isin(xlsx.DATE_1900, xlsx.DATE_1904)
    cell_struct = struct(
        column["header"].alias("header"),
        cell["text"].alias("text"),
        when(cell["kind"] == xlsx.NUMBER, cell["number"]).alias("value"),
        when(is_date, cell["text"].try_cast("timestamp_ntz")).alias("moment"),
    )
    return when(cell["filled"], cell_struct)


class WorkbookProfile:
    """Builds the profile sections from ``records_df``, which must be decoded with all columns and materialized."""

    def __init__(self, records_df: DataFrame):
        self._headers = _headers(records_df)
        layout = sort_array(collect_list(struct("header", "index"))).alias("layout")
        layouts_df = self._headers.groupBy("src_file").agg(layout)
        rows_df = balanced_join(
            filter_not_null(records_df, "src_row"), layouts_df, ["src_file"]
        )
        cells = array_compact(transform("layout", _cell_with_header)).alias("cells")
        self._rows = materialize(
            rows_df.select(file_name().alias("file_name"), cells)
        ).filter(size("cells") > 0)
        cells_df = self._rows.select("file_name", inline("cells"))
        self._cells = materialize(
            cells_df.groupBy(cells_df.columns).agg(count("*").alias("rows"))
        )

    def _counts(self, value_column: str) -> DataFrame:
        return (
            filter_not_null(self._cells, value_column)
            .groupBy(*_COLUMN_KEYS, value_column)
            .agg(F.sum("rows").alias("rows"))
        )

    def report(self) -> DataFrame:
        """Return row counts, null count, cardinality, and numeric and date statistics per file name and header."""
        distinct_rows_df = self._rows.groupBy(
            "file_name", "cells.header", "cells.text"
        ).count()
        file_stats_df = distinct_rows_df.groupBy("file_name").agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("duplicate_rows"),
        )
        text_stats_df = (
            self._counts("text")
            .groupBy(*_COLUMN_KEYS)
            .agg(
                F.sum("rows").alias("filled"),
                count("*").alias("distinct_count"),
                F.min(struct((-col("rows")).alias("negated_rows"), "text"))[
                    "text"
                ].alias("top_value"),
            )
        )
        numeric_stats_df = exact_summary(self._counts("value"), _COLUMN_KEYS).select(
            *_COLUMN_KEYS,
            col("n").alias("number_count"),
            *(col(name).alias(f"{name}_value") for name in NUMERIC_STATS),
        )
        date_stats_df = (
            filter_not_null(self._cells, "moment")
            .groupBy(*_COLUMN_KEYS)
            .agg(
                F.sum("rows").alias("date_count"),
                F.min("moment").alias("min_at"),
                F.max("moment").alias("max_at"),
            )
        )
        columns_df = self._headers.select(
            file_name().alias("file_name"), "header"
        ).distinct()
        report_df = columns_df.join(file_stats_df, "file_name", "left")
        for stats_df in (text_stats_df, numeric_stats_df, date_stats_df):
            report_df = report_df.join(stats_df, _COLUMN_KEYS, "left")
        count_columns = [
            "row_count",
            "duplicate_rows",
            "filled",
            "distinct_count",
            "number_count",
            "date_count",
        ]
        null_count = (col("row_count") - col("filled")).alias("null_count")
        return fill_zero(report_df, count_columns).select(
            *(null_count if name == "filled" else name for name in report_df.columns)
        )

    def top_values(self, k: int = TOP_VALUES) -> DataFrame:
        """Return each column's ``k`` most frequent values, as text."""
        top_k_df = top_k_per_group(
            self._counts("text"),
            _COLUMN_KEYS,
            [desc("rows"), asc("text")],
            k,
            "value_rank",
        )
        return top_k_df.toDF(*_COLUMN_KEYS, "value_text", "value_count", "value_rank")

    def histograms(self) -> DataFrame:
        """Compute an equal-width histogram of each column's numeric cells."""
        bins_df = bin_counts(
            self._counts("value").select(
                struct(*_COLUMN_KEYS).alias("column_id"), "value", "rows"
            )
        )
        return bins_df.select("column_id.*", "*").drop("column_id")

    def correlations(self) -> DataFrame:
        """Compute Pearson and Spearman correlations for each column pair with numeric cells in the same rows."""
        numeric_df = self._rows.withColumn(
            "cells", F.filter("cells", lambda cell: cell["value"].isNotNull())
        )
        for header, value in (("header_a", "x"), ("header_b", "y")):
            numeric_df = numeric_df.select(
                "*",
                inline(arrays_zip("cells.header", "cells.value")).alias(header, value),
            )
        pair_id = struct("file_name", "header_a", "header_b").alias("pair_id")
        pair_counts_df = (
            numeric_df.filter("header_a < header_b")
            .groupBy(pair_id, "x", "y")
            .agg(count("*").alias("rows"))
        )
        return pair_correlations(pair_counts_df).select(
            "pair_id.*", "pair_count", "pearson", "spearman"
        )
