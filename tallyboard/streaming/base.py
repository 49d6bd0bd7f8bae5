"""Base classes and feed configuration for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyboard import filesystem
from tallyboard.operators.rows import filter_equals, union_by_name
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize, short_lived_tables
from tallyboard.session import map_concurrently
from tallyboard.sinks.merge_table import BatchId, MergeTable
from tallyboard.sources.catalog import Source
from tallyboard.sources.tables import source_path

# By default Spark ignores files over a week older than the newest one, which can happen after a copy or an unzip.
UNLIMITED_FILE_AGE = "1000000d"

# A stream only ever replays its latest batch.
_RETAINED_BATCHES = 16


@dataclass(frozen=True)
class Feed:
    """An input feed for a job, with its own checkpoint and batch IDs.

    ``batch_bytes`` limits the input size of a batch. ``covered`` lists exports already ingested through another feed.
    """

    name: str = "live"
    batch_bytes: int | None = None
    covered: DataFrame | None = None


class StreamJob(ABC):
    """A streaming query that stores its checkpoints and tables in ``folder``, so it can resume after a restart.

    It reads the Parquet files that appear in ``<inbox>/<source>.parquet/`` for each of its ``sources``, and
    merges each batch into ``table``. Writes are idempotent: tables record batch IDs and skip replayed batches.
    """

    sources: Sequence[Source]
    table: MergeTable
    export_key = ("src_file", "received_at")
    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    def _table(
        self, name: str, schema: str, partition: Column | None = None
    ) -> MergeTable:
        table_path = filesystem.join(self.folder, name)
        return MergeTable(self.spark, table_path, schema, partition, _RETAINED_BATCHES)

    def _open(self, reader: DataStreamReader, source: Source) -> DataFrame:
        return (
            reader.schema(source.schema)
            .parquet(source_path(self.inbox, source))
            .select(source.schema.names)
        )

    def _uncovered(self, df: DataFrame, source: Source, feed: Feed) -> DataFrame:
        if feed.covered is None:
            return df
        return balanced_join(
            df,
            filter_equals(feed.covered, "source", source.name),
            self.export_key,
            "left_anti",
        )

    def _read(self, source: Source, feed: Feed) -> DataFrame:
        rate_limit = (
            {"maxBytesPerTrigger": feed.batch_bytes} if feed.batch_bytes else {}
        )
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, **rate_limit
        )
        return self._uncovered(self._open(reader, source), source, feed)

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the source streams into the input of :meth:`absorb`. The default assumes a single source."""
        return streams[0]

    def _stream(self, feed: Feed) -> DataFrame:
        return self.combine(*(self._read(source, feed) for source in self.sources))

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Merge one micro-batch into the job's tables."""

    def _process(self, batch_df: DataFrame, batch_id: BatchId, feed: Feed) -> None:
        self.absorb(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def deliver(self, *source_dfs: DataFrame, name: str | None = None) -> None:
        """Write rows to the inbox, atomically per source. Skip a delivery whose ``name`` already exists."""
        delivery_dir = f"delivery={name or f'sent-{uuid.uuid4().hex}'}"
        paths = (
            filesystem.join(source_path(self.inbox, source), delivery_dir)
            for source in self.sources
        )
        dfs_by_path = dict(zip(paths, source_dfs, strict=True))
        publish = partial(filesystem.publish_folder, self.spark)
        map_concurrently(
            self.spark,
            lambda path: publish(path, dfs_by_path[path].write.parquet),
            dfs_by_path,
        )

    def delivered(self) -> DataFrame:
        """Return the ``source``, ``src_file`` and ``received_at`` of every export in the inbox."""
        return union_by_name(
            self.spark.read.schema(source.schema)
            .parquet(source_path(self.inbox, source))
            .select(lit(source.name).alias("source"), "src_file", "received_at")
            for source in self.sources
        ).distinct()

    def checkpoint(self, feed: Feed) -> str:
        """Return the feed's checkpoint location, where Spark tracks the files it has read."""
        return filesystem.join(self.folder, "checkpoints", feed.name)

    def start(
        self, trigger_interval: str | None = None, feed: Feed = Feed()
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, it processes all available data and stops."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with short_lived_tables(self.spark):
                self._process(batch_df, f"{feed.name}-{batch_number}", feed)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._stream(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint(feed))


class StatefulJob(StreamJob):
    """A job that keeps per-key state in Spark's state store.

    The store is tied to one feed's checkpoint, so a feed that continues a backfill is seeded with the backfill's final
    state as rows in its first batch.
    """

    output_mode = "update"

    @abstractmethod
    def track(self, df: DataFrame) -> DataFrame:
        """Apply the stateful transformation between :meth:`combine` and :meth:`absorb`."""

    @abstractmethod
    def backfilled_states(self) -> DataFrame:
        """Return a completed backfill's state in the output schema of :meth:`combine`, for :meth:`track` to restore."""

    def _stream(self, feed: Feed) -> DataFrame:
        stream_df = super()._stream(feed)
        if feed.covered is not None:
            state_dir = filesystem.join(self.folder, "initial_states", feed.name)
            filesystem.publish_folder(
                self.spark,
                state_dir,
                lambda staging_dir: self.backfilled_states().write.parquet(staging_dir),
            )
            stream_df = stream_df.unionByName(
                self.spark.readStream.schema(stream_df.schema).parquet(state_dir)
            )
        return self.track(stream_df)

    def _process(self, batch_df: DataFrame, batch_id: BatchId, feed: Feed) -> None:
        """Materialize each batch once, even if the table will skip it, because Spark saves state during evaluation."""
        self.absorb(materialize(batch_df), batch_id)
