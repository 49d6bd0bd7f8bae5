"""Head and tail previews in long format (one row per cell), so that all tables share one output schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyboard.functions.names import as_column
from tallyboard.operators.ordering import FILE_ORDER, top_k_per_group
from tallyboard.operators.rows import union_by_name
from tallyboard.operators.sieve import split_by_bloom_filter
from tallyboard.operators.sizing import with_shuffle_partitions
from tallyboard.profiling.values import (
    NUMBERS,
    TIMES,
    ColumnSet,
    SourceColumn,
    as_stored,
)

PREVIEW_ROWS = 5

_ARRIVAL_ORDER = ("received_at", *FILE_ORDER)
_PAGE_ROWS = 1024


def _cell(column: SourceColumn) -> Column:
    is_numeric = isinstance(column.data_type, NUMBERS)
    is_temporal = isinstance(column.data_type, TIMES)
    fields = (
        ("text_value", "string", not (is_numeric or is_temporal)),
        ("number_value", "double", is_numeric),
        ("time_value", "timestamp_ntz", is_temporal),
    )
    values = (
        (as_stored(column) if matches else lit(None)).cast(dtype).alias(name)
        for name, dtype, matches in fields
    )
    return struct(lit(column.name).alias("column_name"), *values)


def _filter_boundary_pages(
    df: DataFrame, group_key: Column, head: int, tail: int
) -> DataFrame:
    """Keep the rows on each group's first ``head`` and last ``tail`` pages. A page is a row range within one file.

    Pages are never empty, so they contain the group's first ``head`` and last ``tail`` rows. A Bloom filter is used
    because a join could shuffle and sort every row; its false positives may include a few extra pages.
    """
    page_no = floor(col("src_row") / _PAGE_ROWS).alias("page_no")
    paged_df = df.withColumn(
        "_page", struct(group_key.alias("part"), "received_at", "src_file", page_no)
    )
    pages_df = paged_df.select("_page").distinct()
    page_limits = ((asc("_page"), head), (desc("_page"), tail))
    boundary_df = union_by_name(
        top_k_per_group(pages_df, ["_page.part"], [order], limit, "place")
        for order, limit in page_limits
    )
    candidates_df, _ = split_by_bloom_filter(
        paged_df,
        xxhash64("_page"),
        with_shuffle_partitions(
            boundary_df.select(xxhash64("_page").alias("page")), df.count()
        ),
    )
    return candidates_df.drop("_page")


def preview(
    df: DataFrame,
    head: int = PREVIEW_ROWS,
    tail: int = PREVIEW_ROWS,
    split_by: str | None = None,
    tail_overrides: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the cells of the first ``head`` and last ``tail`` rows in arrival order. A row may appear in both.

    With ``split_by``, each value of that column is a ``source_part`` with its own head and tail, and
    ``tail_overrides`` can set the tail size per value. Only rows near the head or tail are sorted.
    """
    cells = array(*map(_cell, ColumnSet.of({"": df}).columns)).alias("cells")
    overrides = tail_overrides or {}
    max_tail = max([tail, *overrides.values()])
    # Without grouping, Spark keeps only a running top-k. With grouping, it sorts its entire input.
    group_key, group_columns = (
        (as_column(split_by), ["source_part"]) if split_by else (lit(""), [])
    )
    candidates_df = (
        _filter_boundary_pages(df, group_key, head, max_tail) if split_by else df
    )
    rows_df = candidates_df.select(
        cells, group_key.alias("source_part"), *_ARRIVAL_ORDER
    )

    tail_size = coalesce(
        *(when(col("source_part") == name, size) for name, size in overrides.items()),
        lit(tail),
    )
    head_df = top_k_per_group(
        rows_df, group_columns, [*map(asc, _ARRIVAL_ORDER)], head, "line_no"
    )
    tail_df = (
        top_k_per_group(
            rows_df, group_columns, [*map(desc, _ARRIVAL_ORDER)], max_tail, "from_end"
        )
        .filter(col("from_end") <= tail_size)
        .withColumn(
            "line_no",
            row_number().over(
                Window.partitionBy("source_part").orderBy(*_ARRIVAL_ORDER)
            ),
        )
    )
    preview_df = union_by_name(
        [
            head_df.withColumn("source_end", lit("head")),
            tail_df.withColumn("source_end", lit("tail")),
        ]
    )
    return preview_df.select("*", inline("cells")).select(
        "source_part",
        "source_end",
        "line_no",
        "column_name",
        *FILE_ORDER,
        "text_value",
        "number_value",
        "time_value",
    )
