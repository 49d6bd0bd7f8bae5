"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

from tallyboard.operators.ordering import top_k_per_group
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize

_HASH_RANGE = 2**52


def sample_per_label(
    df: DataFrame, label_column: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows per non-null label, selected by a hash of their values.

    Rows are prefiltered map-side to about twice the limit, so only the sample is shuffled. The sampling rate is based
    on the distinct row count, so duplicates do not affect the result.
    """
    hashed = df.withColumn("_draw", pmod(xxhash64(lit(seed), *df.columns), _HASH_RANGE))
    distinct_counts = materialize(
        hashed.groupBy(label_column).agg(
            approx_count_distinct("_draw").alias("_distinct")
        )
    )
    candidates = balanced_join(hashed, distinct_counts, [label_column]).filter(
        col("_draw") / _HASH_RANGE * col("_distinct") < 2 * max_rows
    )
    return top_k_per_group(
        candidates.distinct(), [label_column], [col("_draw")], max_rows, "_place"
    ).select(*df.columns)
