import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from tallyboard.llm.suffix_array import Patterns, SuffixArray
from tallyboard.operators.literals import literal_table
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_random_text,
    collect_records,
    with_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def common_prefix_length(left, right):
    return next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def compute_expected_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    longest = 0
    for item_id, item in items:
        item_words = tokenize_words(item)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
                window = words[start : start + len(item_words)]
                longest = max(
                    longest,
                    *(
                        common_prefix_length(window, item_words[offset:])
                        for offset in range(len(item_words))
                    ),
                )
    return len(words), sorted(matched_positions), sorted(matched_item_ids), longest


def generate_contaminated_corpus():
    rng = random.Random(3)
    long_text = generate_random_text(rng, 40)
    shared_text = generate_random_text(rng, 12)
    items = [
        (2, long_text),
        (10, f"{shared_text} x"),
        (9, f"y {shared_text}"),
        (9, f"y {shared_text}"),
        (3, "Été, au-lit!"),
        (4, None),
    ]
    items += [(5, "?!"), (6, "ha " * 30), (7, generate_random_text(rng, 25, 2))]
    nine_gram = " ".join(long_text.split()[5:14])
    ten_gram = "\n--".join(long_text.split()[5:15]).upper()
    texts = [
        None,
        "",
        "...",
        long_text,
        nine_gram,
        ten_gram,
        f"{shared_text} q {long_text}",
        "x Été AU lit",
        "été au lit",
        "Été au",
        "lit",
    ]
    texts += [
        "ha " * 5000,
        "ha " * 9,
        f"{generate_random_text(rng, 20_000)} {long_text}",
        *(generate_random_text(rng, 200, 2) for _ in range(10)),
    ]
    return [*enumerate(texts), (3, long_text), (None, long_text)], items


@pytest.mark.parametrize("spacing", [1, 2**17, 2**28])
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.integers(1, 3), min_size=1, max_size=8),
)
@settings(deadline=None, max_examples=300)
def test_suffix_array_matches_linear_scan_for_any_vocab_size(
    spacing, sequence, pattern
):
    index = SuffixArray.build(spacing * np.array([*sequence, 0]))
    patterns = Patterns(
        spacing * np.array([*pattern, 0]), np.array([0]), np.array([len(pattern)])
    )
    lengths = [
        common_prefix_length(sequence[start:], pattern)
        for start in range(len(sequence) + 1)
    ]
    (longest,), (position,) = index.longest_matches(patterns)
    assert longest == max(lengths) == lengths[position]
    (low,), (high,) = index.occurrences(patterns)
    assert sorted(index.order[low:high]) == [
        start for start, length in enumerate(lengths) if length == len(pattern)
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 250}])
def test_contamination_matches_brute_force_for_any_shard_and_block_size(spark, sizes):
    rows, items = generate_contaminated_corpus()
    df = with_conflicting_columns(
        create_documents_df(spark, rows).coalesce(2), "spans", "n_words"
    )
    results = collect_records(
        mark_contamination(
            df, literal_table(spark, items, BENCHMARK_ITEM_SCHEMA), **sizes
        )
    )
    assert len(results) == len(rows)
    assert_columns_preserved(results)
    for row in results:
        positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["stop"])
        ]
        assert (
            row["n_words"],
            positions,
            row["item_ids"],
            row["longest_match"],
        ) == compute_expected_contamination(row["text"], items)
        assert (row["n_hit"], row["contaminated"]) == (len(positions), bool(positions))


def test_drops_only_contaminated_documents_in_single_pass(spark):
    rows, items = generate_contaminated_corpus()
    clean_df = drop_contaminated(
        create_documents_df(spark, rows),
        literal_table(spark, items, BENCHMARK_ITEM_SCHEMA),
    )
    assert get_executed_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(clean_df)
    expected = [
        doc_id
        for doc_id, text in rows
        if not compute_expected_contamination(text, items)[1]
    ]
    assert [row["doc_id"] for row in collect_records(clean_df)] == expected


def test_finds_longest_match_and_position_for_each_benchmark_suffix(spark):
    rng = random.Random(4)
    texts = [generate_random_text(rng, 80, 3) for _ in range(12)]
    items = [generate_random_text(rng, 15, 4) for _ in range(3)]
    df = create_documents_df(spark, [*enumerate(texts), (99, None)])
    matches = collect_records(
        longest_matches(
            df,
            literal_table(spark, enumerate(items), BENCHMARK_ITEM_SCHEMA),
            shard_bytes=300,
        )
    )
    suffixes = [text.split()[start:] for text in texts for start in range(80)]
    assert len(matches) == sum(word != "w3" for item in items for word in item.split())
    for row in matches:
        item_suffix = items[int(row["item_id"])].split()[row["item_word"] :]
        assert row["match_words"] == max(
            common_prefix_length(suffix, item_suffix) for suffix in suffixes
        )
        assert row["match_words"] == common_prefix_length(
            texts[row["doc_id"]].split()[row["doc_word"] :], item_suffix
        )


def test_handles_empty_corpus_or_benchmark(spark):
    (row,) = collect_records(
        mark_contamination(
            create_documents_df(spark, [(1, "a b")]),
            literal_table(spark, [], BENCHMARK_ITEM_SCHEMA),
        )
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )
    assert (
        mark_contamination(
            create_documents_df(spark, []),
            literal_table(spark, [(1, "a")], BENCHMARK_ITEM_SCHEMA),
        ).count()
        == 0
    )


def test_match_stops_at_token_id_above_shard_maximum():
    index = SuffixArray.build(np.array([1, 2, 3, 1, 3, 0]))
    patterns = Patterns(
        np.array([1, 2, 1003, 1, 3, 0]), np.arange(5), np.arange(5, 0, -1)
    )
    assert index.longest_matches(patterns)[0].tolist() == [2, 1, 0, 2, 1]
