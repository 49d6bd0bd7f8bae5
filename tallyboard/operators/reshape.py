"""Splitting and unpivoting sheets that contain several agent-by-day tables separated by blank rows.

A *grid* has one row per sheet row: ``src_file``, ``src_row`` and ``cells``, the cell strings from left to right.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    floor,
    get,
    lag,
    posexplode,
    sequence,
    struct,
    when,
    year,
)

from tallyboard.functions.dates import day_number_to_date
from tallyboard.functions.names import as_column
from tallyboard.functions.text import trim_label
from tallyboard.operators.rows import filter_not_null
from tallyboard.operators.running import SLICE, accumulate_slices

ROWS_PER_PAGE = 8192


def _extract_title(cells_col: str) -> Column:
    return trim_label(get(cells_col, 0))


def _assign_blocks(
    grid: DataFrame, rows_per_page: int, labels_by_col: Mapping[str, str]
) -> DataFrame:
    """Assign non-blank rows to blocks and add, per (column, label), the start row of the file's last matching block."""
    row_number = col("src_row")
    is_block_start = col("_opens")
    row_page = floor(row_number / rows_per_page)
    next_row_page = floor((row_number + 1) / rows_per_page)
    page_window = Window.partitionBy("src_file", SLICE).orderBy("src_row")
    flagged = (
        filter_not_null(grid, "src_file")
        .filter(exists("cells", lambda cell: cell.isNotNull()))
        # Duplicate each page's last row into the next page so lag() can detect block starts across page boundaries.
        .withColumn(SLICE, explode(sequence(row_page, next_row_page)))
        .withColumn(
            "_opens", ~lag(row_number).over(page_window).eqNullSafe(row_number - 1)
        )
        .filter(col(SLICE) == row_page)
    )
    # Include every column of the header row so the page summaries can reuse the same shuffle as the rows.
    header_row = struct(
        row_number, *(as_column(name) for name in grid.columns if name != "src_row")
    )
    blocks = accumulate_slices(
        flagged,
        ["src_file"],
        [row_number],
        sums={"block_no": is_block_start.cast("int")},
        maxima={"_opening": when(is_block_start, header_row)},
        peaks={
            name: when(
                is_block_start & _extract_title("cells").contains(label), row_number
            )
            for name, label in labels_by_col.items()
        },
    )
    return blocks.select(
        *map(as_column, grid.columns),
        col("block_no").cast("int"),
        col("_opening.src_row").alias("first_row"),
        col("_opening.cells").alias("header"),
        _extract_title("_opening.cells").alias("title"),
        *labels_by_col,
    )


def split_stacked_tables(
    grid: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Drop blank rows and tag each remaining row with its block's ``block_no``, ``first_row``, ``header`` and ``title``.

    A block is a run of consecutive row numbers, so either a missing or a blank row ends it. The header is
    the block's first row, and the title is that row's first cell. Files are partitioned into pages, so a
    single large file is still processed in parallel.
    """
    return _assign_blocks(grid, rows_per_page, {})


def select_titled_blocks(
    grid: DataFrame, labels: Sequence[str], rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Split a grid and keep, per file and ``label``, the last block whose title contains the label (case-sensitive).

    Blocks are selected during the split, so no extra shuffle is needed regardless of the number of labels.
    """
    labels_by_col = {
        f"_last_{index}": label for index, label in enumerate(dict.fromkeys(labels))
    }
    matched_labels = array(
        *(
            when(col(start_col) == col("first_row"), label)
            for start_col, label in labels_by_col.items()
        )
    )
    labelled = _assign_blocks(grid, rows_per_page, labels_by_col).withColumn(
        "label", explode(matched_labels)
    )
    return filter_not_null(labelled, "label").drop(*labels_by_col)


def promote_header_row(blocks: DataFrame) -> DataFrame:
    """Keep the rows under each block's header, with their first cell as ``row_label``."""
    return blocks.filter(col("src_row") > col("first_row")).withColumn(
        "row_label", get("cells", 0)
    )


def unpivot_day_cells(df: DataFrame, month: Column) -> DataFrame:
    """Unpivot each block row into one row per header that is a day of ``month``. Empty cells are included.

    Replaces ``header`` and ``cells`` with ``column_no``, ``work_date`` and ``cell_text``.
    """
    cells = df.select(
        "*", posexplode("header").alias("_index", "_heading")
    ).withColumns(
        {
            "column_no": col("_index") + 1,
            "work_date": day_number_to_date("_heading", year(month), F.month(month)),
            "cell_text": get("cells", col("_index")),
        }
    )
    is_day = (col("_index") > 0) & col("work_date").isNotNull()
    return cells.filter(is_day).drop("header", "cells", "_index", "_heading")


def unpivot_days(
    df: DataFrame,
    id_columns: Sequence[str],
    day_columns: Sequence[str],
    value_name: str,
) -> DataFrame:
    """Unpivot a table with one column per day into rows of ``day`` and value. Empty cells are included."""
    return df.unpivot(
        [*map(as_column, id_columns)], [*map(as_column, day_columns)], "day", value_name
    )
