"""The call fact table, parsed from phone system reports made of stacked agent-by-day blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    lit,
    struct,
    when,
)

from tallyboard.functions.dates import duration_to_seconds
from tallyboard.functions.numbers import parse_count
from tallyboard.functions.text import first_token
from tallyboard.operators.reshape import (
    promote_header_row,
    select_titled_blocks,
    split_stacked_tables,
    unpivot_day_cells,
)
from tallyboard.operators.rows import (
    filter_equals,
    filter_prefix,
    filter_not_null,
    union_by_name,
)
from tallyboard.operators.skew import (
    KEY,
    ROWS,
    balanced_join,
    find_hot_keys,
    join_packed,
    pack_keys,
    unpack_keys,
)
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.scratch import materialize

GRID_COLUMNS = ("src_file", "src_row", "report_month", "cells")
CELL_KEY = ("src_file", "login", "work_date")


def report_blocks(grid_df: DataFrame) -> DataFrame:
    """Return the position, row count and title of every report block, including banners."""
    return (
        split_stacked_tables(grid_df.select(*GRID_COLUMNS))
        .groupBy("src_file", "block_no", "first_row", "title")
        .agg(F.count("*").alias("row_count"))
        .select("src_file", "block_no", "first_row", "row_count", "title")
    )


def select_agent_rows(
    blocks_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Select rows that start with a ``login`` from titled blocks, excluding totals and notes."""
    rows_df = promote_header_row(filter_not_null(blocks_df, "title")).withColumn(
        "login", first_token("row_label")
    )
    return filter_prefix(rows_df, "login", config.login_prefix)


def _day_cells(blocks_df: DataFrame, config: ScorecardConfig) -> DataFrame:
    return unpivot_day_cells(select_agent_rows(blocks_df, config), col("report_month"))


def report_cells_long(
    grid_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Unpivot every titled block to one row per agent row and day, keeping the raw cell text."""
    return _day_cells(
        split_stacked_tables(grid_df.select(*GRID_COLUMNS)), config
    ).select(
        "src_file",
        "src_row",
        "column_no",
        "block_no",
        "title",
        "login",
        "work_date",
        "cell_text",
    )


def select_latest_block_cells(
    grid_df: DataFrame, labels: Sequence[str], config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Select the day cells of the last block per file and ``label``; a corrected block supersedes earlier ones."""
    blocks_df = select_titled_blocks(grid_df.select(*GRID_COLUMNS), labels)
    return _day_cells(blocks_df, config).select(
        *CELL_KEY, "src_row", "label", "cell_text"
    )


def call_cells(grid_df: DataFrame, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Extract and materialize the cells of the four blocks used by the call fact table."""
    labels = [
        config.handled_title,
        config.handling_time_title,
        config.talk_time_title,
        config.outgoing_title,
    ]
    return materialize(select_latest_block_cells(grid_df, labels, config))


def call_metric_specs(
    config: ScorecardConfig = DEFAULTS,
) -> dict[str, tuple[str, Column]]:
    """Map each call metric to its block label and the expression that parses its cells."""
    count = parse_count("cell_text")
    seconds = duration_to_seconds("cell_text")
    return {
        "appels_traites": (config.handled_title, count),
        "duree_moy_traitement": (config.handling_time_title, seconds),
        "duree_moy_com": (config.talk_time_title, seconds),
        "appels_sortants": (config.outgoing_title, count),
    }


def _combine_metric_cells(values_df: DataFrame) -> DataFrame:
    """Combine each key's cells for the first metric with its cells for the others in a single aggregation.

    Each cell value is wrapped in a struct so that ``collect_list`` does not drop nulls.
    """
    first_metric, *other_metrics = metrics = values_df.drop(KEY).columns
    combined_df = (
        unpack_keys(values_df)
        .groupBy(*CELL_KEY)
        .agg(*(collect_list(name)[name].alias(name) for name in metrics))
    )
    for name in other_metrics:
        combined_df = combined_df.withColumn(name, explode_outer(name))
    return combined_df.withColumn(first_metric, explode(first_metric))


def call_metrics(cells_df: DataFrame, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Build the call fact table from the output of :func:`call_cells`.

    Duplicate agent rows fan out. Only hot keys, whose fan-out exceeds the per-task limit, use a salted join;
    the rest are combined by aggregation.
    """
    metrics = call_metric_specs(config)
    is_metric = {name: col("label") == label for name, (label, _) in metrics.items()}
    structs = (
        when(is_metric[name], struct(value.alias(name))).alias(name)
        for name, (_, value) in metrics.items()
    )
    packed_df = pack_keys(cells_df, CELL_KEY)
    values_df = packed_df.select(KEY, *structs)
    hot_keys_df = find_hot_keys(
        packed_df.groupBy(KEY).agg(
            array(*map(count_if, is_metric.values())).alias(ROWS)
        )
    )
    if hot_keys_df is None:
        return _combine_metric_cells(values_df).drop("src_file")

    skewed_df = materialize(balanced_join(values_df, hot_keys_df, [KEY], "left_semi"))
    joined_df = join_packed(
        [filter_not_null(skewed_df, name).select(KEY, f"{name}.*") for name in metrics],
        hot_keys_df,
    )
    non_skewed_df = _combine_metric_cells(
        balanced_join(values_df, hot_keys_df, [KEY], "left_anti")
    )
    return non_skewed_df.unionByName(unpack_keys(joined_df)).drop("src_file")


def call_activity(grid_df: DataFrame, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Return handled calls, mean durations in seconds and outgoing calls per agent and day.

    The handled-calls block, including its empty cells, determines each file's agents and days. Rows are not
    deduplicated across files, so duplicate keys are possible.
    """
    return call_metrics(call_cells(grid_df, config), config)


def reports_without_calls(
    grid_df: DataFrame, cells_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Return the files that produce no rows because their handled-calls block is missing or has no agent-day cells."""
    handled_df = filter_equals(cells_df, "label", config.handled_title).select(
        "src_file", "label"
    )
    return (
        union_by_name([grid_df.select("src_file"), handled_df])
        .groupBy("src_file")
        .agg(F.count("label").alias("handled_cells"))
        .filter(col("handled_cells") == 0)
        .select(
            "src_file",
            lit(f"no agent rows in a block titled '{config.handled_title}'").alias(
                "error"
            ),
        )
    )
