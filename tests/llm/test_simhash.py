import random
import re

import pytest
import xxhash

from tallyboard.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    group_near_duplicates,
)
from tallyboard.operators.literals import literal_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_random_text,
    collect_records,
    compute_component_ids,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def generate_edge_case_documents():
    rng = random.Random(1)
    long_text = generate_random_text(rng, 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "É é\u00a0x y",
        "a b a b a b",
        long_text,
        long_text + " more",
        long_text.upper(),
    ]
    for _ in range(15):
        text = generate_random_text(rng, 300)
        texts += [text, text + " x", "y z " + text, generate_random_text(rng, 100)]
    return [
        *enumerate(texts),
        (7, long_text),
        (3, long_text),
        (None, long_text),
        (None, "no id"),
        (None, "no id"),
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = generate_edge_case_documents()
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    component_ids = compute_component_ids(
        [doc_id for doc_id, _ in rows],
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3,
    )
    result_df = group_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint", "COMPONENT_ID"
        )
    )
    expected = zip(
        [doc_id for doc_id, _ in rows], map(signed, fingerprints), component_ids
    )
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    assert_columns_preserved(collect_records(result_df))
    assert len(set(component_ids)) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_components_match_brute_force_at_each_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    for num_bit_flips in [1, 2, 3, 4, 5] * 25:
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.choice([1, 1, 5])):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), num_bit_flips))
            )
    fingerprints += [fingerprints[3] ^ rng.getrandbits(14) << 20 for _ in range(150)]

    component_ids = compute_component_ids(
        list(range(len(fingerprints))),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance,
    )
    fingerprints_df = literal_table(
        spark, enumerate(map(signed, fingerprints)), "id long, fingerprint long"
    )
    assert_rows_equal(
        fingerprint_components(fingerprints_df, distance),
        set(zip(map(signed, fingerprints), component_ids)),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    base_text = generate_random_text(random.Random(1), 2000)
    unrelated_text = generate_random_text(random.Random(2), 50)
    rows = [
        (5, base_text, "fr"),
        (5, base_text, "de"),
        (6, base_text + " x"),
        (None, base_text),
        (5, unrelated_text),
    ]
    rows += [(8, None), (7, ""), (None, "b"), (None, "B")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, base_text, "de"),
        (5, unrelated_text, None),
        (7, "", None),
        (None, "b", None),
    ]
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "lower(text)", "lang"), expected
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0
