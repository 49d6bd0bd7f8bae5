"""A Parquet table with atomic, exactly-once batch merges.

Each batch writes its changed partitions to a new directory, then publishes a small commit file listing the
current directories of every partition and the batches applied so far. Readers see the previous version until
the commit is published, and existing files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from tallyboard import filesystem
from tallyboard.operators.aggregate import sum_by_keys
from tallyboard.operators.literals import literal_table
from tallyboard.scratch import materialize_with_metrics

BatchId = int | str

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class MergeTable:
    """A copy-on-write Parquet table backed by a commit log.

    ``schema`` is a DDL string; ``partition`` is a date expression, or None for a single partition.
    ``max_batch_history`` caps the number of batch IDs retained, which is safe if the writer only replays
    batches within that history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column | None = None,
        max_batch_history: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.label = coalesce(lit(partition).cast("string"), lit(_DEFAULT_PARTITION))
        self._divided = partition is not None
        self._remembered = slice(
            -max_batch_history if max_batch_history else None, None
        )
        self._commits = filesystem.join(folder, "commits")
        self._data = filesystem.join(folder, "data")
        self._last_commit = {"version": 0, "batches": [], "partitions": {}}

    def _commit_path(self, version: int) -> str:
        return filesystem.join(self._commits, f"{version:08d}.json")

    def _state(self) -> dict:
        """Return the latest commit. The growing commit log is listed only if another writer has appended to it."""
        if filesystem.exists(
            self.spark, self._commit_path(self._last_commit["version"] + 1)
        ):
            latest_commit_file = filesystem.list_names(self.spark, self._commits)[-1]
            self._last_commit = filesystem.read_json(
                self.spark, filesystem.join(self._commits, latest_commit_file)
            )
        return self._last_commit

    def applied_batches(self) -> list[BatchId]:
        """Return the IDs of the applied batches in commit order."""
        return self._state()["batches"]

    def partitions(self) -> list[str]:
        """Return the sorted partition values of all non-empty partitions."""
        return sorted(self._state()["partitions"])

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``; the result size is bounded by the number of dates."""
        return {
            partition for (partition,) in df.select(self.label).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed version, optionally pruned to the given partitions."""
        paths = [
            filesystem.join(self._data, data_dir, f"{_PARTITION_COLUMN}={partition}")
            for partition, data_dirs in self._state()["partitions"].items()
            if partitions is None or partition in partitions
            for data_dir in data_dirs
        ]
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit. They may be purged while no writer is running."""
        referenced_dirs = {
            data_dir
            for data_dirs in self._state()["partitions"].values()
            for data_dir in data_dirs
        }
        all_dirs = filesystem.list_names(self.spark, self._data)
        return [
            filesystem.join(self._data, data_dir)
            for data_dir in all_dirs
            if data_dir not in referenced_dirs
        ]

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )

    def replace(
        self, batch_id: BatchId, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Drop the given partitions and append ``df``, unless the batch has already been applied."""
        state = self._state()
        if batch_id in state["batches"]:
            return
        version = state["version"] + 1
        data_dir = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        path = filesystem.join(self._data, data_dir)
        batch_df = self._typed(df).withColumn(_PARTITION_COLUMN, self.label)
        # Rebalance to avoid small files; otherwise every task could write a file into every partition.
        output_df = (
            batch_df.hint("rebalance", _PARTITION_COLUMN) if self._divided else batch_df
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)

        manifest = {
            partition: dirs
            for partition, dirs in state["partitions"].items()
            if partition not in partitions
        }
        for name in filesystem.list_names(self.spark, path):
            partition = name.removeprefix(f"{_PARTITION_COLUMN}=")
            manifest[partition] = [*manifest.get(partition, []), data_dir]
        commit = {
            "version": version,
            "batches": [*state["batches"], batch_id][self._remembered],
            "partitions": manifest,
        }
        filesystem.write_json_atomic(self.spark, self._commit_path(version), commit)
        self._last_commit = commit

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append ``df`` without reading or rewriting existing data."""
        self.replace(batch_id, df, ())

    def overwrite(self, batch_id: BatchId, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(batch_id, df, self.partitions())

    def stage(self, changes_df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize a batch and collect its affected partitions in one pass. Skipped if the table is empty."""
        if not self.partitions():
            return changes_df, set()
        staged_df, metrics = materialize_with_metrics(
            changes_df, labels=collect_set(self.label)
        )
        return staged_df, set(metrics["labels"])

    def upsert(
        self,
        batch_id: BatchId,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``changes_df`` with ``merge_fn(target_df, changes_df)``.

        A row's partition must be determined by its key.
        """
        if batch_id not in self.applied_batches():
            changes_df, affected_partitions = self.stage(changes_df)
            self.replace(
                batch_id,
                merge_fn(self.read(affected_partitions), changes_df),
                affected_partitions,
            )

    def add(self, batch_id: BatchId, counts_df: DataFrame, keys: Sequence[str]) -> None:
        """Run an additive :meth:`upsert` that inserts new keys and increments the values of existing ones."""
        self.upsert(
            batch_id,
            counts_df,
            lambda target_df, changes_df: sum_by_keys(
                target_df.unionByName(changes_df), keys
            ),
        )
