"""Small DataFrames and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyboard.operators.literals import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "carried fields id node row draw place stratum votes items digest _slice _fence _metadata a.b".split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return literal_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def compute_component_ids(ids: list, has_edge) -> list:
    """Return the smallest non-null id in each position's connected component, with edges given by ``has_edge(i, j)``."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labelled_ids = [(label, key) for label, key in zip(labels, ids) if key is not None]
    return [
        min((key for label, key in labelled_ids if label == component), default=None)
        for component in labels
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
