"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees on lexical features.

MLlib fits the trees on a bounded sample. They are then compiled to ``CASE`` expressions, so classifying a crawl
takes a single scan using SQL functions, plus a join with the suffix statistics table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    log2,
    regexp_count,
    replace,
    transform,
    try_divide,
    when,
)

from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import or_zero
from tallyboard.llm.columns import pack_columns, unpack_columns
from tallyboard.llm.sampling import sample_per_label
from tallyboard.llm.urls import host_name, host_suffix, url_host, url_path, url_query
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

FEATURES = (
    "url_length",
    "host_length",
    "longest_label",
    "host_depth",
    "path_depth",
    "digit_ratio",
    "host_digit_ratio",
    "host_hyphens",
    "url_entropy",
    "host_entropy",
    "parameters",
    "suffix_length",
    "suffix_share",
    "suffix_block_rate",
)

# Pseudo-count, in URLs, for smoothing each suffix's block rate toward the global rate.
_SUFFIX_SMOOTHING = 20
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, probability: Column) -> Column:
        return acc - or_zero(probability * log2(probability))

    characters = array_distinct(F.split(text, ""))
    probabilities = transform(
        characters, lambda c: 1 - try_divide(length(replace(text, c)), length(text))
    )
    return aggregate(probabilities, lit(0.0), add_entropy_term)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    parsed_df = df.withColumns(
        {
            "url": url,
            "host": url_host(url),
            "path": url_path(url),
            "query": url_query(url),
        }
    )
    return parsed_df.withColumn("suffix", host_suffix(host_name(col("host"))))


@dataclass(frozen=True)
class SuffixStatistics:
    """Counts of labelled URLs (``urls``) and blocked URLs (``blocked``), per ``suffix`` and overall."""

    table: DataFrame
    urls: int
    blocked: int

    @property
    def block_rate(self) -> float:
        return self.blocked / max(self.urls, 1)


def _with_features(parsed_df: DataFrame, suffix_stats: SuffixStatistics) -> DataFrame:
    url, host = col("url"), col("host")
    n_urls = or_zero("urls")
    n_blocked = or_zero("blocked")
    features = {
        "url_length": length(url),
        "host_length": length(host),
        "longest_label": array_max(
            transform(F.split(host, r"\."), lambda label: length(label))
        ),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count(col("path"), "[^/]+"),
        "digit_ratio": try_divide(_count(url, "[0-9]"), length(url)),
        "host_digit_ratio": try_divide(_count(host, "[0-9]"), length(host)),
        "host_hyphens": _count(host, "-"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(col("query"), "[^&;]+"),
        "suffix_length": length("suffix"),
        "suffix_share": n_urls / max(suffix_stats.urls, 1),
        "suffix_block_rate": (n_blocked + _SUFFIX_SMOOTHING * suffix_stats.block_rate)
        / (n_urls + _SUFFIX_SMOOTHING),
    }
    joined_df = balanced_join(parsed_df, suffix_stats.table, ["suffix"], "left")
    return joined_df.withColumns(
        {name: or_zero(features[name]).cast("double") for name in FEATURES}
    )


@dataclass(frozen=True)
class UrlModel:
    """Fitted URL classifier. ``block_probability`` is a SQL expression over :data:`FEATURES`."""

    suffixes: SuffixStatistics
    block_probability: str


def _tree_sql(lines: Iterator[str]) -> str:
    """Consume one subtree of an MLlib debug string (split, left branch, ``Else``, right branch) and return its SQL."""
    line = next(lines)
    if not (split := _SPLIT_PATTERN.search(line)):
        return f"{float(line.split()[-1])}D"
    left = _tree_sql(lines)
    _ = next(lines)
    right = _tree_sql(lines)
    return f"CASE WHEN {FEATURES[int(split[1])]} <= {float(split[2])}D THEN {left} ELSE {right} END"


def fit_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "blocked",
    rows_per_label: int = 20_000,
    trees: int = 12,
    max_depth: int = 4,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> UrlModel:
    """Fit a classifier on URLs with a boolean ``label``, where true means blocked. Null labels are ignored.

    Suffix statistics use all labelled rows. The trees are trained on at most ``rows_per_label`` distinct URLs per
    class, reweighted to the original class sizes. With a single class the model always predicts that class, and with
    no labelled rows it allows every URL.
    """
    examples = labelled_df.select(
        as_column(url).alias("url"), as_column(label).cast("boolean").alias("label")
    )
    examples = examples.filter(col("label").isNotNull())
    count_exprs = {"urls": count("*"), "blocked": count_if("label")}
    counts = (
        _with_url_parts(examples)
        .groupBy("suffix")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    suffix_df, totals = materialize_with_metrics(
        counts, urls=or_zero(F.sum("urls")), blocked=or_zero(F.sum("blocked"))
    )
    suffix_stats = SuffixStatistics(suffix_df, **totals)

    features = _with_features(
        _with_url_parts(sample_per_label(examples, "label", rows_per_label, seed)),
        suffix_stats,
    )
    sample, sample_counts = materialize_with_metrics(
        features.select("label", *FEATURES), **count_exprs
    )
    if sample_counts["blocked"] in (0, sample_counts["urls"]):
        return UrlModel(suffix_stats, f"{suffix_stats.block_rate}D")

    allowed_weight = (suffix_stats.urls - suffix_stats.blocked) / (
        sample_counts["urls"] - sample_counts["blocked"]
    )
    training_df = sample.select(
        col("label").cast("double"),
        when(col("label"), suffix_stats.blocked / sample_counts["blocked"])
        .otherwise(allowed_weight)
        .alias("weight"),
        array_to_vector(array(*FEATURES)).alias("features"),
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        weightCol="weight",
        seed=seed,
    )
    gbt_model = gbt.setMinInfoGain(1e-9).fit(training_df)
    margin = " + ".join(
        f"{weight}D * {_tree_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )
    return UrlModel(suffix_stats, f"1 / (1 + exp(-2 * ({margin})))")


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """Return the longest matching rule, or null if none matches. Ties are broken by the longer host.

    A rule such as ``example.org/news/`` matches that host and its subdomains when the path starts with ``/news/``.
    """

    def matches_rule(rule: str) -> Column:
        rule_host, slash, path_prefix = rule.partition("/")
        return concat(lit("."), host).endswith(
            f".{rule_host.lower()}"
        ) & path.startswith(slash + path_prefix)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    return coalesce(
        *(when(matches_rule(rule), rule) for rule in sorted_rules),
        lit(None).cast("string"),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``verdict`` and predicted ``block_probability``.

    ``rules`` maps each rule to ``allow`` or ``block`` and overrides the model, which blocks above ``threshold``. URLs
    that are null, empty or missing ``://`` have an empty host and path, match no rule and fall back to the model.
    URLs are never truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}")
    scored_df = _with_features(
        _with_url_parts(pack_columns(pages, url=as_column(url))), model.suffixes
    ).withColumns(
        {
            "rule": matching_rule(col("host"), col("path"), list(rules)),
            "block_probability": F.expr(model.block_probability),
        }
    )
    blocked_by_rule = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = when(
        col("rule").isNull(), col("block_probability") > threshold
    ).otherwise(blocked_by_rule)
    classified_df = scored_df.withColumn(
        "verdict", when(is_blocked, BLOCK).otherwise(ALLOW)
    )
    return unpack_columns(
        classified_df, "host", "path", "rule", "verdict", "block_probability"
    )
