"""Tests that check the generic operators against brute-force results on small datasets."""

import itertools
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from statistics import mean, quantiles

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from tallyboard.operators import (
    columns,
    graphs,
    joins,
    ordering,
    reshape,
    rows,
    running,
    skew,
)
from tallyboard.operators.literals import literal_table
from tallyboard.operators.quantiles import exact_summary, exact_time_summary
from tallyboard.operators.similarity import candidate_pairs, edit_distance_join
from tallyboard.plans.sql import BLOCK_ROWS
from tallyboard.scratch import materialize
from tallyboard.sources.catalog import CALL_REPORT_ROWS
from tallyboard.sources.tables import scan_source
from tallyboard.steps.sql import SELECTED_REPORT_ROWS
from tests.brute_force import levenshtein
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.sessions import settings


def collect_hot_keys(df):
    return {
        row.key
        for row in skew.unpack_keys(
            skew.find_hot_keys(skew.count_rows_per_key([skew.pack_keys(df, ["key"])]))
        ).collect()
    }


def test_clean_headers_normalizes_whitespace_and_rejects_duplicates(spark):
    df = spark.range(1).select(
        lit(1).alias(" N°\xa0requête\t"), lit(2).alias("Owner.LastName")
    )
    assert columns.clean_headers(df).columns == ["N° requête", "Owner.LastName"]
    with pytest.raises(ValueError, match="Agent"):
        columns.clean_headers(df.toDF("Agent", "Agent\xa0"))


def test_rename_is_simultaneous_and_select_rejects_missing_columns(spark):
    df = literal_table(spark, [(1, 2, 3)], "a int, b int, `c.d` int")
    assert columns.rename_columns(df, {"a": "b", "b": "a", "unknown": "x"}).columns == [
        "b",
        "a",
        "c.d",
    ]
    assert_rows_equal(columns.move_keys_first(df, ["c.d"]), [(3, 1, 2)])
    assert columns.drop_columns(df, ["c.d"]).columns == ["a", "b"]
    with pytest.raises(columns.MissingColumnsError, match="unknown"):
        columns.select_columns(df, ["a", "unknown"])


def test_unpivot_days_keeps_nulls_and_excludes_totals(spark):
    df = literal_table(
        spark,
        [("a", 4, None, 4, 9)],
        "agent string, `1` int, `02` int, Total int, `²` int",
    )
    days_df = columns.select_day_columns(df, ["agent"])
    assert_rows_equal(
        reshape.unpivot_days(days_df, ["agent"], columns.day_columns(days_df), "calls"),
        [("a", "1", 4), ("a", "02", None)],
    )


def test_filter_prefix_treats_wildcards_as_literals(spark):
    logins_df = literal_table(
        spark, [("adt_a",), ("adtxa",), ("ADT_A",), (None,)], "login string"
    )
    assert_rows_equal(rows.filter_prefix(logins_df, "login", "adt_"), [("adt_a",)])


def test_sort_puts_nulls_last_and_tail_preserves_order(spark):
    df = literal_table(spark, [("b",), (None,), ("é",), ("Z",)], "agent string")
    assert [row.agent for row in ordering.sort_rows(df, ["agent"]).collect()] == [
        "Z",
        "b",
        "é",
        None,
    ]
    assert [row.agent for row in ordering.tail_rows(df, ["agent"], 2).collect()] == [
        "é",
        None,
    ]


def test_outer_join_strategies_agree_on_unique_keys(spark):
    left_df = literal_table(
        spark,
        [(None, "a", 1), (1, "a", None), (2, None, 3)],
        "day int, who string, x int",
    )
    right_df = literal_table(
        spark, [("a", None, 4), ("b", 1, 5)], "who string, day int, y int"
    )
    expected = [
        (None, "a", 1, 4),
        (1, "a", None, None),
        (2, None, 3, None),
        (1, "b", None, 5),
    ]
    for unique in (True, False, [True, False]):
        assert_rows_equal(
            joins.join_outer_many([left_df, right_df], ["day", "who"], unique), expected
        )
    with pytest.raises(ValueError, match="x"):
        joins.join_outer_many([left_df, left_df], ["day", "who"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("heavy", ["left", "right"])
def test_salted_join_matches_plain_join(spark, how, heavy):
    skewed_rows = (
        [("hot", n % 4) for n in range(40)]
        + [(None, n) for n in range(9)]
        + [("copies", 0)] * 9
        + [("cold", 1), ("alone", 1)]
    )
    skewed_df = materialize(literal_table(spark, skewed_rows, "key string, x int"))
    small_df = literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("copies", 3), ("cold", 4), (None, 5), ("other", 6)],
        "key string, y int",
    )
    left_df, right_df = (
        (skewed_df, small_df) if heavy == "left" else (small_df, skewed_df)
    )
    assert collect_hot_keys(skewed_df) == {"hot", "copies", None}
    expected = collect_sorted_rows(left_df.join(right_df, "key", how))
    assert_rows_equal(skew.salted_joins(left_df, [right_df], ["key"], how), expected)
    assert_rows_equal(skew.balanced_join(left_df, right_df, ["key"], how), expected)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = materialize(spark.range(300).withColumn("key", lit("hot")))
    joined_df = skew.salted_joins(
        skewed_df, [literal_table(spark, [("hot", 1)], "key string, y int")], ["key"]
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 100
    )


def test_balanced_join_to_aggregate_splits_skewed_partition_unlike_plain_join(spark):
    skewed_df = materialize(
        spark.range(0, 80_000, 1, 8).selectExpr(
            "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS load"
        )
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }

    def get_max_hot_rows_per_task(joined_df):
        task_rows = joined_df.withColumn("task", spark_partition_id()).collect()
        return max(Counter(row.task for row in task_rows if row.key == 0).values())

    with settings(spark, skew_join_conf):
        counts_df = skewed_df.groupBy("key").count()
        assert get_max_hot_rows_per_task(skewed_df.join(counts_df, "key")) == 40_000
        assert (
            get_max_hot_rows_per_task(skew.balanced_join(skewed_df, counts_df, ["key"]))
            <= 10_000
        )


@pytest.mark.parametrize("third_is_a_lookup", [False, True])
def test_outer_join_balances_partitions_by_key_fan_out(spark, third_is_a_lookup):
    dfs = [
        spark.range(1200).selectExpr("greatest(id, 199) AS key", f"1 AS {name}")
        for name in "xyz"
    ]
    lookup_df = dfs.pop() if third_is_a_lookup else None
    joined_df = joins.join_outer_many(dfs, ["key"], lookup=lookup_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200**3 + 1000
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * mean(
        partition_sizes
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_in_one_table_stays_distributed_through_later_joins(spark):
    skewed_df = materialize(spark.range(300).withColumn("key", lit("hot")))
    small_df = literal_table(spark, [("hot", 1)], "key string, y int")
    joined_df = joins.join_outer_many([skewed_df, small_df], ["key"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 100
    )


@pytest.mark.usefixtures("as_if_large")
def test_chained_joins_match_plain_joins_with_skew_on_both_sides(spark):
    def create_skewed_df(value_column, **rows_per_key):
        keys = [key for key, count in rows_per_key.items() for _ in range(count)] + [
            None
        ] * 5
        return materialize(
            literal_table(
                spark,
                [(key, n % 5) for n, key in enumerate(keys)],
                f"key string, {value_column} int",
            )
        )

    base_df = create_skewed_df("x", everywhere=8, only_base=9, in_first=1, in_last=2)
    first_df = create_skewed_df("y", everywhere=7, in_first=9, stray=9)
    last_df = create_skewed_df("z", everywhere=6, in_first=1, in_last=9)
    expected = collect_sorted_rows(
        base_df.join(first_df, "key", "left").join(last_df, "key", "left")
    )
    assert_rows_equal(
        joins.join_left_many(base_df, [first_df, last_df], ["key"]), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_partitioning_is_deterministic_after_shuffle_file_loss(spark):
    skewed_df = materialize(spark.range(300).withColumn("key", lit("hot"))).repartition(
        col("id") % 7
    )
    joined_df = skew.salted_joins(
        skewed_df, [literal_table(spark, [("hot", 1)], "key string, y int")], ["key"]
    )
    assignments_df = joined_df.withColumn("task", spark_partition_id())
    expected = sorted(assignments_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(assignments_df.collect()) == expected


def test_hot_keys_are_detected_in_highly_compressible_data(spark):
    assert collect_hot_keys(
        materialize(spark.range(600_000).select(lit("hot").alias("key")))
    ) == {"hot"}


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_detection_does_not_limit_key_count(spark):
    assert collect_hot_keys(spark.range(10_000).selectExpr("id % 2500 AS key")) == set(
        range(2500)
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_carry_across_slices(spark):
    rng = random.Random(1)
    data = [
        (rng.choice("hhhab"), n, rng.choice([None, *range(-5, 50)])) for n in range(200)
    ]
    value_columns = {"x": col("value")}
    result_df = running.accumulate(
        literal_table(spark, data, "key string, n int, value int"),
        ["key"],
        ["n"],
        sums=value_columns,
        maxima={"top": value_columns["x"]},
        totals={"all": value_columns["x"]},
    )

    def compute_expected(key, n):
        non_null_rows = [(m, v) for k, m, v in data if k == key and v is not None]
        window_values = [v for m, v in non_null_rows if m <= n]
        return (
            sum(window_values),
            max(window_values, default=None),
            sum(v for _, v in non_null_rows),
        )

    assert_rows_equal(result_df, [(*row, *compute_expected(*row[:2])) for row in data])


@pytest.mark.parametrize("slice_size", [1, 2, 5, 100])
def test_with_previous_computes_lag_across_slices(spark, slice_size):
    positions = [0, 1, 2, 3, 4, 7, 20, 21, 22, 40]
    df = literal_table(
        spark, [("a", n) for n in positions] + [("b", 3)], "key string, n int"
    )
    result_df = running.with_previous(
        df, ["key"], ["n"], floor(col("n") / slice_size), col("n"), "previous"
    )
    assert_rows_equal(
        result_df,
        [("a", n, previous) for n, previous in zip(positions, [None, *positions])]
        + [("b", 3, None)],
    )


@pytest.mark.parametrize("rows_per_page", [1, 2, 5])
def test_blocks_do_not_depend_on_page_size(spark, awkward_dir, rows_per_page):
    blocks_df = reshape.split_stacked_tables(
        scan_source(spark, awkward_dir, CALL_REPORT_ROWS), rows_per_page
    )
    column_names = ["src_file", "src_row", "block_no", "first_row", "title"]
    assert_matches_sql(
        blocks_df.select(column_names),
        f"SELECT {', '.join(column_names)} FROM ({BLOCK_ROWS})",
        awkward_dir,
    )


def test_last_titled_block_is_selected_across_pages(spark, awkward_dir):
    report_df = scan_source(spark, awkward_dir, CALL_REPORT_ROWS)
    selected_df = reshape.select_titled_blocks(
        report_df, ["Traités", "Sortants effectués"], rows_per_page=2
    )
    column_names = ["src_file", "src_row", "block_no", "first_row", "title", "label"]
    assert_matches_sql(
        selected_df.select(column_names), SELECTED_REPORT_ROWS, awkward_dir
    )


def test_time_quartiles_are_exact_across_second_hour_and_epoch_boundaries(spark):
    rng = random.Random(5)
    epoch_seconds = [-3601, -1, 0, 1, 3599, 3600, 90_000, 253_402_300_798]
    fractions = ["0", "0.000001", "0.5", "0.999999"]
    samples = {
        key: [
            rng.choice(epoch_seconds[: 1 + key % 8]) + Decimal(rng.choice(fractions))
            for _ in range(2 + key % 11)
        ]
        for key in range(88)
    }

    def compute_stats(times):
        exact = list(map(Fraction, times))
        return map(
            math.floor,
            [
                mean(exact),
                min(exact),
                *quantiles(exact, method="inclusive"),
                max(exact),
            ],
        )

    data = [(key, time) for key, values in samples.items() for time in values]
    summary_df = exact_time_summary(
        literal_table(spark, data, "key int, value decimal(18,6)"), ["key"]
    )
    assert_rows_equal(
        summary_df,
        [(key, len(values), *compute_stats(values)) for key, values in samples.items()],
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_summary_interpolates_like_numpy(spark):
    rng = random.Random(2)
    samples = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "far": [1e9 + rng.randrange(30) / 4 for _ in range(201)],
    }
    counts = [
        (key, value, values.count(value))
        for key, values in samples.items()
        for value in set(values)
    ]
    summary_df = exact_summary(
        literal_table(
            spark, [*counts, ("one", 5.0, 1)], "key string, value double, rows long"
        ),
        ["key"],
    )
    expected = [
        (
            key,
            len(v),
            sum(v),
            float(np.mean(v)),
            float(np.std(v, ddof=1)),
            *np.percentile(v, [0, 25, 50, 75, 100]).tolist(),
        )
        for key, v in samples.items()
    ]
    assert_rows_equal(summary_df, [*expected, ("one", 1, 5.0, 5.0, None, *[5.0] * 5)])


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 250), 150)
    edges = [
        *itertools.pairwise(chain),
        *((399, n) for n in range(300, 340)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        *((n, 100) for n in range(101, 250)),
        *((n, 300) for n in [*range(301, 340), 399]),
        (2, 1),
        (3, 1),
    ]
    assert_rows_equal(
        graphs.connected_components(literal_table(spark, edges, "a int, b int")),
        expected,
    )


def test_find_chain_roots_resolves_long_chain_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cyclic_edges = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 103),
        (200, 200),
    ]
    roots_df = graphs.find_chain_roots(
        literal_table(spark, chain + cyclic_edges, "node int, parent int")
    )
    assert_rows_equal(
        roots_df,
        [(n, parent, 70, 70 - n) for n, parent in chain]
        + [(*edge, None, None) for edge in cyclic_edges],
    )


def test_page_rank_handles_dangling_node(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (3, 0, 1)]
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0.25] * 4, [1, 0, 0, 0]]
    )
    scores = np.full(4, 0.25)
    for _ in range(5):
        scores = 0.15 / 4 + 0.85 * scores @ transition_matrix
    ranks_df = graphs.page_rank(
        literal_table(spark, edges, "source int, target int, weight int"), iterations=5
    )
    assert_rows_equal(
        ranks_df, zip(range(4), scores.tolist(), [1, 3, 3, 0], [4, 2, 0, 1])
    )


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(4)
    alphabet = "abé 😀"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    lengths = [*range(14), *range(45, 53), 150]
    originals = {
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(2)
    }
    variants = {
        variant
        for text in originals
        for variant in (text[2:], f"ab{text}", *(add_typos(text) for _ in range(5)))
    }
    candidates = (
        (a, b, levenshtein(a, b))
        for a in variants
        for b in originals
        if abs(len(a) - len(b)) <= 2
    )
    left_df, right_df = (
        literal_table(spark, zip(texts), f"{name} string")
        for name, texts in (("typed", variants), ("known", originals))
    )
    assert_rows_equal(
        edit_distance_join(left_df, right_df, 2),
        [pair for pair in candidates if pair[2] <= 2],
    )


def test_candidate_pairs_with_long_common_prefix_span_multiple_partitions(spark):
    left_df, right_df = (
        spark.range(800).selectExpr(f"repeat('a', 80) || md5(id || '{side}') AS {side}")
        for side in "lr"
    )
    partition_sizes = [
        row["count"]
        for row in candidate_pairs(left_df, right_df, 2)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
