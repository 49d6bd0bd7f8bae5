"""Published scorecard, partitioned by work date. A refresh overwrites only the partitions affected by new files."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    dayofmonth,
    explode,
    last_day,
    lit,
    sequence,
    when,
)

from tallyboard import filesystem
from tallyboard.functions.dates import timestamp_ntz_literal, truncate_to_month
from tallyboard.operators.columns import (
    TEMPORAL_TYPES,
    move_keys_first,
    parse_work_date,
)
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.skew import balanced_join
from tallyboard.plans.config import DEFAULTS, ScorecardConfig
from tallyboard.plans.scorecard import agent_scorecard
from tallyboard.scratch import materialize, materialize_with_metrics
from tallyboard.sinks.merge_table import MergeTable
from tallyboard.sources.catalog import CALL_REPORT_ROWS, ROSTER, SOURCES, Tables

log = logging.getLogger(__name__)

# None represents rows with an unparseable date, which are stored in their own partition.
Dates = Collection[dt.date | None]

_FILE_KEY_COLUMNS = ["source_table", "src_file", "received_at"]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_value(date_expr: Column) -> Column:
    return coalesce(date_expr.cast("string"), lit(_NULL_PARTITION))


def _filter_by_dates(df: DataFrame, date_expr: Column, dates: Dates) -> DataFrame:
    """Return rows where ``date_expr`` is in ``dates``. The list may be long, so it is passed as one SQL string."""
    date_literals = ", ".join(f"DATE '{date}'" for date in dates if date) or "NULL"
    return (
        df.withColumn("_day", date_expr)
        .filter(f"IF(_day IS NULL, {None in dates}, _day IN ({date_literals}))")
        .drop("_day")
    )


def _select_file_dates(source_name: str, df: DataFrame) -> DataFrame:
    """Select each row's file key and ``day`` or ``typed_day``. Date strings stay unparsed, since most files are not new."""
    file_key = [lit(source_name).alias("source_table"), "src_file", "received_at"]
    date_column = SOURCES[source_name].date
    if date_column is None:
        return df.select(
            *file_key,
            lit(None).cast("date").alias("day"),
            lit(None).cast("string").alias("typed_day"),
        )
    if isinstance(df.schema[date_column].dataType, TEMPORAL_TYPES):
        return df.select(*file_key, parse_work_date(df, date_column).alias("day"))
    return df.select(*file_key, col(date_column).cast("string").alias("typed_day"))


def get_report_months(reports_df: DataFrame) -> DataFrame:
    """Return the distinct ``src_file`` and ``month`` pairs in the call reports."""
    return reports_df.select(
        "src_file", truncate_to_month("report_month").alias("month")
    ).distinct()


def find_affected_dates(
    new_files_df: DataFrame, months_df: DataFrame, config: ScorecardConfig = DEFAULTS
) -> set[dt.date | None]:
    """Return the work dates affected by new files, given :func:`_select_file_dates` and :func:`get_report_months` output.

    A row normally affects only its own date. A row added to a call report can change any block in that report, so
    it affects every date the report covers.
    """
    source_table = col("source_table")
    parsed_date = parse_work_date(new_files_df, "typed_day")
    for name, formats in config.date_formats.items():
        parsed_date = when(
            source_table == name, parse_work_date(new_files_df, "typed_day", formats)
        ).otherwise(parsed_date)
    dated_files_df = filter_not_null(new_files_df, *_FILE_KEY_COLUMNS).filter(
        source_table.isin([name for name in SOURCES if SOURCES[name].date])
    )
    row_dates_df = dated_files_df.select(
        coalesce("day", parsed_date).alias("work_date")
    )

    new_reports_df = new_files_df.filter(source_table == CALL_REPORT_ROWS.name)
    day_offset = explode(sequence(lit(0), dayofmonth(last_day("month")) - 1))
    report_dates_df = (
        months_df.join(new_reports_df, "src_file", "left_semi")
        .withColumn("offset", day_offset)
        .select(date_add("month", "offset").alias("work_date"))
    )
    return {
        date for (date,) in row_dates_df.union(report_dates_df).distinct().collect()
    }


def filter_sources_for_dates(
    sources: Tables,
    months_df: DataFrame,
    dates: Dates,
    config: ScorecardConfig = DEFAULTS,
) -> Tables:
    """Filter the sources to a subset sufficient to rebuild the scorecard for ``dates``.

    Temporal columns get a simple lower bound so that predicate pushdown can skip older row groups. Call reports
    are filtered by whole file, since a block can only be interpreted in the context of its file.
    """
    min_date = min((date for date in dates if date), default=dt.date.max)

    def filter_source(name: str, df: DataFrame) -> DataFrame:
        if name == CALL_REPORT_ROWS.name:
            candidate_files_df = (
                months_df.filter(col("month") >= lit(min_date.replace(day=1)))
                .select("src_file")
                .distinct()
            )
            return balanced_join(df, candidate_files_df, ["src_file"])
        date_column = SOURCES[name].date
        if date_column is None:
            return df
        if isinstance(df.schema[date_column].dataType, TEMPORAL_TYPES):
            df = df.filter(col(date_column) >= timestamp_ntz_literal(min_date))
        return _filter_by_dates(
            df, parse_work_date(df, date_column, config.formats_of(name)), dates
        )

    return {name: filter_source(name, df) for name, df in sources.items()}


class PublishedScorecard:
    """The scorecard as a Parquet table partitioned by ``work_date``, with a ledger of processed files.

    Files are recorded in the ledger only after their partitions are written, so an interrupted refresh is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, config: ScorecardConfig = DEFAULTS
    ):
        self.spark = spark
        self.config = config
        self.path = filesystem.join(base_dir, "scorecard")
        ledger_schema = (
            "source_table string, src_file string, received_at timestamp_ntz"
        )
        self.ledger = MergeTable(
            spark, filesystem.join(base_dir, "files_taken_in"), ledger_schema
        )

    def read(self) -> DataFrame:
        """Read the published scorecard."""
        scorecard_df = self.spark.read.parquet(self.path)
        return move_keys_first(
            scorecard_df.withColumn("work_date", col("work_date").cast("date")),
            ["work_date"],
        )

    def refresh(self, sources: Tables) -> None:
        """Process the files in ``sources`` that are not yet in the ledger. A new roster file triggers a full rebuild."""
        refresh_count = len(self.ledger.applied_batches())
        file_dates_df = union_by_name(
            _select_file_dates(name, df) for name, df in sources.items()
        )
        # Find the new files and their dates in a single pass. The initial load does not need the dates.
        files_df = (
            file_dates_df if refresh_count else file_dates_df.select(_FILE_KEY_COLUMNS)
        )
        new_files_df, metrics = materialize_with_metrics(
            files_df.distinct().join(
                self.ledger.read(), _FILE_KEY_COLUMNS, "left_anti"
            ),
            sources=collect_set("source_table"),
        )
        if refresh_count and not metrics["sources"]:
            return
        if not refresh_count or ROSTER.name in metrics["sources"]:
            self._replace(
                agent_scorecard(sources, self.config), self._stored_dates() | {None}
            )
        else:
            months_df = materialize(get_report_months(sources[CALL_REPORT_ROWS.name]))
            affected_dates = find_affected_dates(new_files_df, months_df, self.config)
            rebuilt_df = agent_scorecard(
                filter_sources_for_dates(
                    sources, months_df, affected_dates, self.config
                ),
                self.config,
            )
            self._replace(
                _filter_by_dates(rebuilt_df, col("work_date"), affected_dates),
                affected_dates & self._stored_dates(),
            )
        self.ledger.append(
            refresh_count + 1, new_files_df.select(_FILE_KEY_COLUMNS).distinct()
        )

    def _stored_dates(self) -> set[dt.date | None]:
        partition_values = (
            name.removeprefix("work_date=")
            for name in filesystem.list_names(self.spark, self.path)
        )
        return {
            None if value == _NULL_PARTITION else dt.date.fromisoformat(value)
            for value in partition_values
        }

    def _replace(self, df: DataFrame, dates: Dates) -> None:
        """Overwrite the partitions present in ``df`` and truncate those in ``dates`` that have no rows in ``df``."""
        observation = Observation()
        partition_values = collect_set(_partition_value(col("work_date"))).alias(
            "labels"
        )
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        writer = (
            df.hint("rebalance", "work_date")
            .observe(observation, partition_values)
            .write.partitionBy("work_date")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

        written_partitions = set(observation.get["labels"])
        stale_partitions = {
            str(date) if date else _NULL_PARTITION for date in dates
        } - written_partitions
        empty_df = df.drop("work_date").limit(0)
        for partition in stale_partitions:
            empty_df.write.mode("overwrite").parquet(
                filesystem.join(self.path, f"work_date={partition}")
            )
        log.info(
            "Rewrote %d dates and emptied %d in %s",
            len(written_partitions),
            len(stale_partitions),
            self.path,
        )
