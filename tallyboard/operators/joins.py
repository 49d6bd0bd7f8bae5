"""Joining daily fact tables and mapping between logins and agent names.

The roster grows with headcount, so no join here forces a broadcast: Spark broadcasts it while its measured
size is under the threshold and uses a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, count, lit

from tallyboard.functions.names import quoted
from tallyboard.operators.columns import drop_columns, move_keys_first, require_distinct
from tallyboard.operators.rows import union_by_name
from tallyboard.operators.skew import (
    KEY,
    ROWS,
    balanced_join,
    find_hot_keys,
    join_packed,
    count_rows_per_key,
    pack_keys,
    salted_joins,
    unpack_keys,
)
from tallyboard.scratch import stored
from tallyboard.session import map_concurrently


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left lookup join, splitting hot keys on the left side across tasks."""
    return unpack_keys(
        balanced_join(pack_keys(left, keys), pack_keys(right, keys), [KEY], how)
    )


def _join_lookup(
    df: DataFrame, lookup: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    if lookup is None:
        return df
    return pack_keys(
        balanced_join(
            unpack_keys(df), lookup, [key for key in keys if key in lookup.columns]
        ),
        keys,
    )


def _find_join_hot_keys(
    non_unique_dfs: Sequence[DataFrame], lookup: DataFrame | None, keys: Sequence[str]
) -> DataFrame | None:
    """Find the hot keys for joining one row per key, or its matches in ``lookup``, with ``non_unique_dfs``."""
    counts = count_rows_per_key(non_unique_dfs)
    if lookup is None:
        return find_hot_keys(
            counts.withColumn(ROWS, array_prepend(ROWS, lit(1).cast("long")))
        )
    lookup_keys = (quoted(key) for key in keys if key in lookup.columns)
    match_counts = lookup.groupBy(*lookup_keys).agg(count("*").alias("_matches"))
    return find_hot_keys(
        _join_lookup(counts, match_counts, keys).withColumn(
            ROWS, array_prepend(ROWS, col("_matches"))
        )
    )


def join_outer_many(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    unique_keys: bool | Sequence[bool] = False,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe full outer join of any number of tables. Duplicate keys fan out.

    ``unique_keys`` declares, for all tables or per table, that the keys are unique. Those tables are aligned in a
    single aggregation that also lists every key. The others are left-joined to it on the same partitioning,
    whereas a chain of full joins would reshuffle the growing result at every step.

    The result is inner-joined with ``lookup``, if given, on the join keys it contains. Hot keys are split across
    tasks based on their combined fan-out over all these joins.
    """
    if not dfs:
        raise ValueError("There are no tables to join")
    unique_flags = (
        [unique_keys] * len(dfs) if isinstance(unique_keys, bool) else unique_keys
    )
    metric_cols = [name for df in dfs for name in _value_columns(df, keys)]
    require_distinct(metric_cols)

    non_unique_dfs = [
        df for df, is_unique in zip(dfs, unique_flags, strict=True) if not is_unique
    ]
    packed_non_unique = [
        pack_keys(df, keys)
        for df in map_concurrently(dfs[0].sparkSession, stored, non_unique_dfs)
    ]
    packed_unique = [
        pack_keys(df, keys) for df, is_unique in zip(dfs, unique_flags) if is_unique
    ]
    unioned = union_by_name(
        [*packed_unique, *(table.select(KEY) for table in packed_non_unique)]
    )
    agg_exprs = [
        F.max(quoted(name)).alias(name) for name in _value_columns(unioned, [KEY])
    ]
    aligned = unioned.groupBy(KEY).agg(*agg_exprs) if agg_exprs else unioned.distinct()

    hot_keys = (
        _find_join_hot_keys(packed_non_unique, lookup, keys)
        if packed_non_unique
        else None
    )
    if hot_keys is None or lookup is None:
        joined = _join_lookup(
            join_packed([aligned, *packed_non_unique], hot_keys), lookup, keys
        )
    else:
        joined = join_packed(
            [stored(_join_lookup(aligned, lookup, keys)), *packed_non_unique], hot_keys
        )
    return move_keys_first(unpack_keys(joined), [*keys, *metric_cols])


def join_channels(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two channels' aggregates; a channel's columns are null for keys it does not have."""
    return join_outer_many([left, right], keys, unique_keys=True)


def join_left_many(
    base: DataFrame, dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join several tables to ``base``. Keys not in ``base`` are dropped and multiple matches fan out."""
    return salted_joins(base, dfs, keys, "left")


def resolve_identity(fact: DataFrame, roster: DataFrame) -> DataFrame:
    """Replace the attendance name ``agent`` with each matching roster ``login``; unmatched names are dropped."""
    return drop_columns(
        balanced_join(fact, roster.select("agent", "login"), ["agent"]), ["agent"]
    )


def enrich_with_roster(fact: DataFrame, roster: DataFrame) -> DataFrame:
    """Replace ``login`` with the name and team of each matching roster row; unmatched logins are dropped."""
    return drop_columns(
        balanced_join(fact, roster.select("login", "agent", "equipe"), ["login"]),
        ["login"],
    )
