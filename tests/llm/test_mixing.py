import random
from collections import Counter

import pytest

from tallyboard.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
    water_fill,
)
from tallyboard.operators.literals import literal_table
from tallyboard.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_random_text,
    collect_records,
    with_conflicting_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0, [0, 0, 0]),
        (16, [10, 4, 2]),
        (50, [20, 20, 10]),
        (200, [20, 100, 80]),
        (10_000, [20, 100, 2000]),
    ],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, budget, targets):
    rows = [(10, 5.0), (50, 2.0), (1000, 1.0), (0, 9.0), (7, 0.0)]
    targets_df = water_fill(
        literal_table(spark, rows, "source_size long, weight double"), budget, 2
    )
    assert [row["target"] for row in collect_records(targets_df)] == pytest.approx(
        [*targets, 0, 0]
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = create_documents_df(
        spark, [(1, "", None, source) for source in (None, "é", "s2", "s10", "Z", "s2")]
    )
    assert_rows_equal(
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        [("Z", 5.0), ("s10", 2.0), ("s2", 1.0), ("é", 5.0), (None, 2.0)],
    )


def test_each_source_is_sampled_within_half_a_document_of_target(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            generate_random_text(rng, rng.randint(1, 20)),
            None,
            rng.choice(["a", "b", "b", "b", None]),
        )
        for doc_id in range(300)
    ]
    rows += [(None, "one two two\x0bthree", None, "copies")] * 1000
    rows += [
        (301, None, None, "blank"),
        (302, " ", None, "a"),
        (303, "x " * 300, None, "unweighted"),
    ]
    weight_rows = [
        ("a", 9.0),
        ("b", 1.0),
        ("b", 1.0),
        (None, 0.5),
        ("copies", 2.0),
        ("blank", 1.0),
        ("unweighted", None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "copies"
    )
    weights_df = literal_table(spark, weight_rows, WEIGHTS_SCHEMA)
    config, reseeded_config = (
        MixtureConfig(budget_ratio=1.5, max_epochs=2, seed=seed) for seed in (3, 4)
    )
    plan = collect_records(plan_mixture(docs_df, weights_df, config))
    assert_columns_preserved(plan)

    source_stats = {row["source"]: (row["source_size"], row["target"]) for row in plan}
    assert len(plan) == len(rows) and source_stats["copies"][0] == 3000
    assert sum(target for _, target in source_stats.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan)
    )
    assert (
        source_stats["a"][1] == 2 * source_stats["a"][0]
        and source_stats["blank"][1] == source_stats["unweighted"][1] == 0
    )
    assert source_stats["b"][1] == pytest.approx(4 * source_stats[None][1])
    for source, (_, target) in source_stats.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert max(row["copies"] for row in source_rows) <= min(
            2, min(row["copies"] for row in source_rows) + 1
        )

    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    mixed_df = mix_sources(materialize(docs_df.repartition(3)), weights_df, config)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_records(mixed_df)) == planned_counts
    assert (
        Counter(
            row["doc_id"]
            for row in collect_records(
                mix_sources(docs_df, weights_df, reseeded_config)
            )
        )
        != planned_counts
    )


def test_plan_counts_all_words_in_long_text_and_handles_empty_input(spark):
    long_text_df = create_documents_df(spark, [(1, "word " * 200_000)])
    empty_df = create_documents_df(spark, [])
    assert_rows_equal(
        plan_mixture(long_text_df, assign_cyclic_weights(long_text_df, [1])).select(
            "size", "taken"
        ),
        [(200_000, 200_000)],
    )
    assert plan_mixture(empty_df, assign_cyclic_weights(empty_df, [1])).count() == 0
