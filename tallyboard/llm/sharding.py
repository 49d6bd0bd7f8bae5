"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving.

Rows are ordered by a seeded hash and ranked within their source. The r-th of a source's n rows gets the fractional
rank (r - 1/2) / n, so a global sort by that fraction spreads each source evenly. Any contiguous range of the sorted
rows then has the corpus's source proportions, and shards are equal-sized ranges.

Both rankings run on narrow keys in bounded-size slices, so a dominant source does not cause skew. The remaining
columns are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, pmod, struct, xxhash64

from tallyboard.functions.names import as_column
from tallyboard.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns_with_row_id,
    unpack_columns,
)
from tallyboard.operators.running import SLICE, accumulate_slices
from tallyboard.scratch import materialize

ROWS_PER_SLICE = 2**18
_MIN_SLICES = 256


def _assign_shuffle_keys(keys: DataFrame) -> DataFrame:
    """Assign each row a pseudorandom sort key, ``draw``.

    Duplicates are numbered before hashing so that copies of a document do not sort next to each other.
    """
    sliced = keys.withColumn(
        SLICE, struct("row.file", floor(col("row.index") / ROWS_PER_SLICE))
    )
    numbered = accumulate_slices(sliced, ["identity"], ["row"], sums={"repeat": lit(1)})
    return materialize(
        numbered.select("row", "stratum", xxhash64("identity", "repeat").alias("draw"))
    )


def _fractional_ranks(shuffle_keys: DataFrame, num_slices: int) -> DataFrame:
    sliced = shuffle_keys.withColumn(SLICE, pmod("draw", lit(num_slices)))
    ranked = accumulate_slices(
        sliced,
        ["stratum"],
        ["draw", "row"],
        sums={"rank": lit(1)},
        totals={"rows": lit(1)},
    )
    return materialize(
        ranked.select(
            "row", "stratum", ((col("rank") - 0.5) / col("rows")).alias("fraction")
        )
    )


def _assign_positions(fractional_ranks: DataFrame, num_slices: int) -> DataFrame:
    sliced = fractional_ranks.withColumns(
        {"corpus": lit(0), SLICE: floor(col("fraction") * num_slices)}
    )
    ranked = accumulate_slices(
        sliced, ["corpus"], ["fraction", "stratum"], sums={"rank": lit(1)}
    )
    return ranked.select("row", (col("rank") - 1).alias("position"))


def assign_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its zero-based, consecutive ``slot`` within that shard.

    Shard sizes differ by at most one row. The order is determined by ``seed`` and the ``source`` and ``identity``
    columns, regardless of partitioning. These columns are nullable, and null is treated as its own source. Duplicate
    rows get distinct positions, and identical texts are not co-located. With fewer rows than shards, some shards are
    empty. Only the input columns in ``keep`` are passed through.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    identity_hash = xxhash64(lit(seed), *map(as_column, [source, *identity]))
    stratum = struct(as_column(source).alias("source"))
    keys, packed_rows = pack_columns_with_row_id(
        documents, keep, stratum=stratum, identity=identity_hash
    )
    total_rows = max(keys.count(), 1)
    num_slices = max(_MIN_SLICES, total_rows // ROWS_PER_SLICE)

    assignments = (
        _assign_positions(
            _fractional_ranks(_assign_shuffle_keys(keys), num_slices), num_slices
        )
        .withColumn("shard", expr(f"position * {shards} div {total_rows}"))
        .withColumn(
            "slot",
            expr(f"position - (shard * {total_rows} + {shards - 1}) div {shards}"),
        )
    )
    sharded = packed_rows.select("row", PASSTHROUGH_COLUMN).join(assignments, "row")
    return unpack_columns(sharded, shard=col("shard").cast("int"), slot=col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order.

    Large shards are written by multiple tasks. Materialise ``sharded`` first if it is expensive to compute, since
    the sort runs an extra sampling pass over it.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
