"""Incrementally maintained fact table of daily mail volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyboard.functions.dates import truncate_to_week
from tallyboard.operators.aggregate import AGENT_DAY
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.facts import mail_volume
from tallyboard.sinks.merge_table import MergeTable
from tallyboard.sources.catalog import Tables


class StoredMailVolume:
    """Mail counts per login and day, with the number of contributing ``batches`` and the latest batch for each key."""

    def __init__(
        self, spark: SparkSession, base_dir: str, config: ScorecardConfig = DEFAULTS
    ):
        self.config = config
        self._additive = [*(count.metric for count in config.mail_counts), "batches"]
        counts_ddl = ", ".join(f"{name} bigint" for name in self._additive)
        self.table = MergeTable(
            spark,
            base_dir,
            f"work_date date, login string, {counts_ddl}, last_batch date",
            truncate_to_week("work_date"),
        )

    def _combine(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self._additive)
        return (
            stored.unionByName(changes)
            .groupBy(*AGENT_DAY)
            .agg(*sum_exprs, F.max("last_batch").alias("last_batch"))
        )

    def merge(self, batch_date: dt.date, sources: Tables) -> None:
        """Add a batch's counts, rewriting only the affected weekly partitions. Already applied batches are skipped."""
        counts_df = mail_volume(sources, self.config).withColumns(
            {"batches": lit(1), "last_batch": lit(batch_date)}
        )
        self.table.upsert(batch_date.isoformat(), counts_df, self._combine)
