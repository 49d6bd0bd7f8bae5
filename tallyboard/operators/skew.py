"""Skew handling for joins in which a few hot keys dominate the input or the output.

Adaptive query execution (AQE) splits skewed keys based on shuffle size, which is enough for lookup joins;
:func:`balanced_join` ensures that it applies. AQE does not detect fan-out, where a few hundred rows on each side of
several joins become millions, and never splits the nullable side of an outer join. :func:`salted_joins` handles both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
)

from tallyboard.functions.names import as_column, quoted
from tallyboard.operators.rows import filter_not_null, union_by_name
from tallyboard.operators.sizing import task_count_for_input
from tallyboard.scratch import materialize_with_metrics, stored
from tallyboard.session import map_concurrently

# Maximum number of output rows for one key before it is salted across tasks.
HOT_KEY_ROWS_SETTING = "spark.tallyboard.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

KEY, ROWS = "_key", "_rows"

# Cells (salt values) are hash-partitioned, so it takes this many per task to distribute a key evenly.
_CELLS_PER_TASK = 16
_STORED_BYTES_PER_CACHED_PARTITION = 32 * 2**20
_FENCE = "_fence"
_PARTS = "_parts"
_CELL = "_cell"
_MATCHED = "_matched"


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed keys based on their measured shuffle size.

    Spark only splits a skewed join if both sides come directly from a shuffle and nothing downstream relies on its
    partitioning. A dummy join key, always 0 but opaque to the optimizer, ensures both. A small enough side is still
    broadcast. The nullable side of an outer join is never split, so it should have few rows per key.
    """
    dummy_key = F.hash(as_column(keys[0])).bitwiseAND(0)
    return (
        left.withColumn(_FENCE, dummy_key)
        .join(right.withColumn(_FENCE, dummy_key), [*keys, _FENCE], how)
        .drop(_FENCE)
    )


def pack_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the key columns into a single ``KEY`` struct, which makes both grouping and joining null-safe."""
    return df.withColumn(KEY, struct(*map(quoted, keys))).drop(*keys)


def unpack_keys(df: DataFrame) -> DataFrame:
    """Expand the struct created by :func:`pack_keys`, placing the key columns first."""
    return df.select(f"{KEY}.*", "*").drop(KEY)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _product(factors: Column, initial: Column) -> Column:
    return aggregate(factors, initial, lambda product, factor: product * factor)


def count_rows_per_key(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return each packed key with a ``ROWS`` array of its row count in each DataFrame."""
    tagged_df = union_by_name(
        df.select(KEY, lit(index).alias("table")) for index, df in enumerate(dfs)
    )
    counts = (count_if(col("table") == index) for index in range(len(dfs)))
    return tagged_df.groupBy(KEY).agg(array(*counts).alias(ROWS))


def find_hot_keys(counts_df: DataFrame) -> DataFrame | None:
    """Materialize the keys whose join output exceeds the per-task limit, or return None if there are none.

    ``counts_df`` is the output of :func:`count_rows_per_key`. For each hot key, the result holds the number of salt
    buckets per input; each combination of buckets is one cell (salt value) of the join.
    """
    limit = int(
        counts_df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    row_counts = transform(ROWS, lambda count: greatest(count, lit(1)))
    join_size = _product(row_counts, lit(1.0))
    num_cells = least(
        join_size,
        _CELLS_PER_TASK
        * least(
            join_size / limit, lit(_get_shuffle_partitions(counts_df.sparkSession))
        ),
    )
    bucket_counts = transform(
        row_counts,
        lambda count: F.round(F.pow(count, log(num_cells) / log(join_size))).cast(
            "long"
        ),
    )
    hot_keys_df, metrics = materialize_with_metrics(
        counts_df.filter(join_size > limit).select(KEY, bucket_counts.alias(_PARTS)),
        keys=F.count("*"),
    )
    return hot_keys_df if metrics["keys"] else None


def _salt_hot_keys(df: DataFrame, index: int, hot_keys_df: DataFrame) -> DataFrame:
    """Assign each hot-key row to one of this input's salt buckets and replicate it to all cells using that bucket.

    Buckets are assigned by row position in the stored table, which also spreads exact duplicates and is
    deterministic across task retries.
    """
    one = lit(1).cast("long")
    num_buckets = coalesce(get(_PARTS, index), one)
    stride, num_cells = (
        coalesce(_product(counts, one), one)
        for counts in (F.slice(_PARTS, 1, index), col(_PARTS))
    )
    numbered_df = df.withColumn(
        "_place", monotonically_increasing_id() + F.hash(spark_partition_id())
    )
    replicated_df = balanced_join(numbered_df, hot_keys_df, [KEY], "left").withColumn(
        "_copy", explode(sequence(one - 1, floor(num_cells / num_buckets) - 1))
    )
    replica_id = col("_copy")
    salt = (
        floor(replica_id / stride) * num_buckets + pmod("_place", num_buckets)
    ) * stride + replica_id % stride
    return replicated_df.withColumn(_CELL, salt).drop("_place", "_copy")


def join_packed(
    dfs: Sequence[DataFrame], hot_keys_df: DataFrame | None, how: str = "left"
) -> DataFrame:
    """Join DataFrames in order on their packed key, salting hot keys. The join shuffles each input once.

    An input with multiple rows per hot key must be :func:`~tallyboard.scratch.stored`.
    """
    if hot_keys_df is None:
        return reduce(lambda acc, df: acc.join(df, KEY, how), dfs)
    # An explicit partition count prevents AQE from coalescing partitions with small inputs.
    num_partitions = _get_shuffle_partitions(hot_keys_df.sparkSession)
    joined_df, *other_dfs = (
        _salt_hot_keys(df, index, hot_keys_df).repartition(num_partitions, KEY, _CELL)
        for index, df in enumerate(dfs)
    )
    for index, other_df in enumerate(other_dfs, start=1):
        right_df = other_df.drop(_PARTS).withColumn(_MATCHED, lit(True))
        # A key split into several buckets always has matches, so drop rows left unmatched only by an empty bucket.
        is_valid = col(_PARTS).isNull() | (get(_PARTS, index) == 1) | col(_MATCHED)
        joined_df = (
            joined_df.join(right_df, [KEY, _CELL], how).filter(is_valid).drop(_MATCHED)
        )
    return joined_df.drop(_PARTS, _CELL)


def salted_joins(
    base_df: DataFrame,
    other_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run salted inner or left equi-joins that return the same rows as plain joins. Any input may have duplicate keys.

    Each input is computed once and stored. Rows per key are then counted exactly, regardless of input size.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join: {how!r}")
    input_dfs = [base_df, *(filter_not_null(df, *keys) for df in other_dfs)]
    packed_dfs = [
        pack_keys(df, keys)
        for df in map_concurrently(base_df.sparkSession, stored, input_dfs)
    ]
    return unpack_keys(
        join_packed(packed_dfs, find_hot_keys(count_rows_per_key(packed_dfs)), how)
    )


@contextmanager
def repeated_join(
    heavy: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, shuffle and cache ``heavy`` once, and yield a function that inner-joins a DataFrame with unique keys to it.

    The join is null-safe.
    """
    heavy = pack_keys(stored(heavy), keys)
    hot_keys_df = find_hot_keys(count_rows_per_key([heavy]))
    join_keys = [KEY] if hot_keys_df is None else [KEY, _CELL]
    salted_df = heavy if hot_keys_df is None else _salt_hot_keys(heavy, 0, hot_keys_df)
    # AQE does not resize cached partitions, so derive the partition count from the input size.
    num_partitions = task_count_for_input(heavy, _STORED_BYTES_PER_CACHED_PARTITION)
    cached_df = (
        salted_df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(other_df: DataFrame) -> DataFrame:
        right_df = (
            pack_keys(other_df, keys)
            if hot_keys_df is None
            else _salt_hot_keys(pack_keys(other_df, keys), 1, hot_keys_df)
        )
        return unpack_keys(cached_df.join(right_df, join_keys).drop(_PARTS, _CELL))

    try:
        yield join
    finally:
        cached_df.unpersist()
