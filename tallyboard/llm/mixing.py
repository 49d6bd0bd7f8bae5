"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source that would be repeated more than
``max_epochs`` times is capped, and its excess is redistributed until no source exceeds its cap. Each source then
meets its target with full epochs over its documents plus a seeded sample for the final partial epoch.

Word counts are computed once. Only document sizes are materialised and shuffled, and per-source tables are never
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyboard.functions.names import ColumnOrName, as_column
from tallyboard.functions.numbers import or_zero
from tallyboard.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns_with_row_id,
    unpack_columns,
)
from tallyboard.operators.running import accumulate
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize, materialize_with_metrics

# Sampling order within a source. The row ID only breaks ties between duplicates, so a cutoff can fall between them.
_SAMPLE_ORDER_COLUMNS = ("draw", "row")


@dataclass(frozen=True)
class MixtureConfig:
    """Source mixing settings.

    The budget is ``budget_ratio`` times the corpus word count. Each source is capped at ``max_epochs`` times its size.
    """

    budget_ratio: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self) -> None:
        if self.budget_ratio < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget_ratio must not be negative, and max_epochs must be positive"
            )


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return or_zero(regexp_count(as_column(text), lit(r"\S+"))).cast("long")


def _stratum_key(source: ColumnOrName) -> Column:
    """Wrap the source in a struct to make a null-safe grouping and join key."""
    return struct(as_column(source).alias("source"))


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``weight_cycle`` over sources in code point order, null last."""
    sources = materialize(
        documents.select(as_column(source).alias("source")).distinct()
    )
    numbered = accumulate(
        sources, [], [asc_nulls_last("source")], sums={"number": lit(1)}
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source", weights[(col("number") - 1) % len(weight_cycle)].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    The water level is the number of words per unit of weight. Each iteration clamps the sources that have reached
    their cap and raises the level for the rest. If the caps sum to less than the budget, every weighted source gets
    its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's ``target``, split into full epochs (``passes``) and remaining words (``rest``)."""
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_stratum_key("source").alias("stratum")).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        source_sizes.join(source_weights, "stratum", "left").withColumn(
            "weight", or_zero("weight")
        ),
        words=F.sum("source_size"),
    )
    targets = water_fill(
        sources, config.budget_ratio * (metrics["words"] or 0), config.max_epochs
    )
    full_epochs = or_zero(floor(try_divide("target", "source_size")))
    return targets.withColumns(
        {
            "passes": full_epochs,
            "rest": col("target") - full_epochs * col("source_size"),
        }
    )


def _with_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``last_turn``, the cutoff key that brings each source's partial epoch closest to ``rest`` words."""
    running_totals = accumulate(
        doc_sizes, ["stratum"], _SAMPLE_ORDER_COLUMNS, sums={"so_far": col("size")}
    )
    within_quota = balanced_join(running_totals, quotas, ["stratum"]).filter(
        col("so_far") - col("size") / 2 < col("rest")
    )
    return quotas.join(
        within_quota.groupBy("stratum").agg(
            F.max(struct(*_SAMPLE_ORDER_COLUMNS)).alias("last_turn")
        ),
        "stratum",
        "left",
    )


def _with_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    config: MixtureConfig,
    keep: Sequence[str] | None,
) -> DataFrame:
    sample_hash = xxhash64(
        lit(config.seed), as_column(config.id_column), as_column(config.text)
    )
    sampling_columns = {
        "stratum": _stratum_key(config.source),
        "size": word_count(config.text),
        "draw": sample_hash,
    }
    doc_sizes, packed_rows = pack_columns_with_row_id(
        documents, keep, **sampling_columns
    )
    cutoffs = materialize(
        _with_sampling_cutoffs(doc_sizes, _compute_quotas(doc_sizes, weights, config))
    )
    copy_count = col("passes") + when(
        struct(*_SAMPLE_ORDER_COLUMNS) <= col("last_turn"), 1
    ).otherwise(0)
    return balanced_join(packed_rows, cutoffs, ["stratum"]).withColumn(
        "copies", copy_count
    )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's copy count in the mixture, given ``weights`` with columns (``source``, ``weight``).

    The new columns are ``size`` (word count of the full text), ``source_size``, ``target``, ``copies`` and ``taken``
    (size times copies). Each source's total is within half a document of its target. The result is deterministic for
    a given config, regardless of partitioning. Only the input columns in ``keep`` are passed through.

    Null and blank texts have size 0. Null is treated as its own source. Duplicate rows count as separate documents.
    A source without a positive, finite weight gets no copies; multiple weights for one source are summed. Empty
    input gives an empty plan.
    """
    plan = _with_copy_counts(documents, weights, config, keep)
    return unpack_columns(
        plan,
        "size",
        "source_size",
        "target",
        "copies",
        taken=col("size") * col("copies"),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each document, unchanged, as many times as :func:`plan_mixture` specifies."""
    selected = (
        _with_copy_counts(documents, weights, config, None)
        .filter(col("copies") > 0)
        .select("copies", PASSTHROUGH_COLUMN)
    )
    return unpack_columns(
        selected.withColumn("epoch", explode(sequence(lit(1), "copies")))
    )
