"""Internal consistency checks for the call reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, get, when

from tallyboard.functions.numbers import or_zero, parse_count
from tallyboard.operators.reshape import split_stacked_tables, unpivot_day_cells
from tallyboard.plans.calls import (
    CELL_KEY,
    GRID_COLUMNS,
    select_agent_rows,
    select_latest_block_cells,
)
from tallyboard.plans.config import DEFAULTS, ScorecardConfig

TOTAL_HEADER = "Total"


def check_call_totals(grid: DataFrame, config: ScorecardConfig = DEFAULTS) -> DataFrame:
    """Compare each agent row's daily sum with its reported total in all count blocks, including superseded ones."""
    title = col("title")
    count_blocks = split_stacked_tables(grid.select(*GRID_COLUMNS)).filter(
        title.contains(config.handled_title) | title.contains(config.outgoing_title)
    )
    total_cell = get("cells", (array_position("header", TOTAL_HEADER) - 1).cast("int"))
    agent_rows = select_agent_rows(count_blocks, config).withColumn(
        "stated_total", parse_count(total_cell)
    )
    return (
        unpivot_day_cells(agent_rows, col("report_month"))
        .withColumn("calls", parse_count("cell_text"))
        .groupBy("src_file", "src_row", "title", "login")
        .agg(
            or_zero(F.sum("calls")).alias("day_sum"),
            (count("cell_text") - count("calls")).alias("junk_cells"),
            F.max("stated_total").alias("stated_total"),
        )
        .withColumn("agrees", col("stated_total") == col("day_sum"))
    )


def count_dropped_outbound_calls(
    grid: DataFrame, config: ScorecardConfig = DEFAULTS
) -> DataFrame:
    """Count outbound calls per file and login on days with no matching cell in the handled-calls block."""
    label = col("label")
    return (
        select_latest_block_cells(
            grid, [config.handled_title, config.outgoing_title], config
        )
        .groupBy(*CELL_KEY)
        .agg(
            count_if(label == config.handled_title).alias("handled_cells"),
            F.sum(when(label == config.outgoing_title, parse_count("cell_text"))).alias(
                "calls"
            ),
        )
        .filter((col("handled_cells") == 0) & (col("calls") > 0))
        .groupBy("src_file", "login")
        .agg(F.sum("calls").alias("lost_calls"), count("*").alias("lost_days"))
    )
