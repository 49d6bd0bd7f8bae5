import numpy as np
import pytest

from tallyboard.llm import embedding_dedup
from tallyboard.llm.cross_polytope import CrossPolytopeHash, apply_hadamard_transform
from tallyboard.llm.embedding_dedup import group_similar_vectors
from tallyboard.operators.literals import literal_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_records,
    compute_component_ids,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    values = np.eye(16)
    apply_hadamard_transform(values)
    assert values.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]


@pytest.mark.parametrize(("dimension", "rows"), [(3, 100), (64, 10**4), (300, 10**7)])
def test_tuned_lsh_reaches_target_recall_at_threshold(dimension, rows):
    rng = np.random.default_rng(1)
    hash_family = CrossPolytopeHash.tuned(rows, 0.93, 0.99, 3, 7)
    vectors = normalize_vectors(rng.normal(size=(1000, dimension)))
    pairs = zip(
        hash_family.codes(vectors),
        hash_family.codes(rotate_vectors(rng, vectors, 0.93)),
    )
    assert np.mean([np.intersect1d(*codes).size > 0 for codes in pairs]) > 0.97


@pytest.mark.parametrize("block_rows", [1024, 16, 4])
def test_link_counts_and_components_match_brute_force_for_any_block_size(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(120, 64)))
    cluster = rotate_vectors(rng, np.tile(base[0], (90, 1)), 0.965)
    chain = rotate_vectors(rng, base[:60], 0.94)
    near_duplicates = rotate_vectors(
        rng, np.repeat([base[0], cluster[0], base[1]], 50, axis=0), 0.998
    )
    parts = [
        base,
        cluster,
        chain,
        rotate_vectors(rng, chain, 0.94),
        rotate_vectors(rng, base[60:], 0.925),
        cluster[:10],
        3 * base[:5],
    ]
    parts += [near_duplicates, near_duplicates[::7]]
    vectors = np.concatenate(parts).astype(np.float32)
    labels = rng.choice(2, len(vectors), p=[0.85, 0.15])

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    ids = list(range(len(vectors)))
    component_ids = compute_component_ids(ids, lambda i, j: adjacency[i, j])
    df = literal_table(
        spark, zip(ids, vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    result_df = group_similar_vectors(df, recall=0.999999, block_rows=block_rows)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [
            (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
            for i in ids
        ],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centre = normalize_vectors(rng.normal(size=(1, 64)))
    vectors = np.concatenate(
        [
            rotate_vectors(rng, np.tile(centre, (5000, 1)), 0.9999),
            rotate_vectors(rng, centre, 0.95),
        ]
    )
    df = literal_table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    original_tile_members = embedding_dedup._tile_members
    shuffled_dfs = []

    def spy_tile_members(routed_df):
        shuffled_dfs.append(original_tile_members(routed_df))
        return shuffled_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_tile_members", spy_tile_members)
    assert_rows_equal(
        group_similar_vectors(df, block_rows=16)
        .select("n_links", "component_id")
        .distinct(),
        [(5000, 0)],
    )
    assert shuffled_dfs[0].count() < 25 * len(vectors)


def test_isolated_pairs_with_mixed_dimensions_are_counted_once(spark):
    rng = np.random.default_rng(4)
    originals = [
        normalize_vectors(rng.normal(size=(50, dimension)))
        for dimension in (24, 64, 100)
    ]
    pairs = [
        pair
        for vectors in originals
        for pair in zip(vectors.tolist(), rotate_vectors(rng, vectors, 0.98).tolist())
    ]
    rows = [
        (2 * index + side, pair[side], 0)
        for index, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    result_df = group_similar_vectors(literal_table(spark, rows, EMBEDDING_SCHEMA))
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(vec_id, 1, vec_id - vec_id % 2, vec_id % 2 == 0) for vec_id, _, _ in rows],
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, [1, 2], None), (21, [1, 2], None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1, 2], 0), (30, [1, 2], 0), (31, [1e30, 2e30], 0), (None, [1, 2], 0)]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    rows += [(32, [1, 2, 0], 0), (33, [-1, -2], 0)]
    expected += [(32, 0, 32, True), (33, 0, 33, True)]
    result_df = group_similar_vectors(
        with_conflicting_columns(
            literal_table(spark, rows, EMBEDDING_SCHEMA), "vector", "kept"
        )
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)
    assert_columns_preserved(collect_records(result_df))


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_vectors(literal_table(spark, [], EMBEDDING_SCHEMA)).count() == 0
    )
