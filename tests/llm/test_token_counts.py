import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyboard.llm.segment_tree import SegmentTree
from tallyboard.llm.token_counts import (
    DEFAULT_VOCABULARY,
    PRE_TOKEN_PATTERN,
    TokenCounter,
    apply_edits,
    attach_edits,
    index_tokens,
)
from tallyboard.operators.literals import literal_table
from tallyboard.scratch import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_random_text,
    collect_records,
    with_conflicting_columns,
)

EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no int, start long, length long, replacement string"
)
TEXT_FRAGMENTS = [*" \n\t\u00a0\x1c'sé\u0301字。7.!🙂", "  ", "re", "ll", "the", "42"]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
whitespace_strategy = st.text(
    " \n\t\x85\xa0\N{IDEOGRAPHIC SPACE}", min_size=1, max_size=3
)


def make_reference_token_counter():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def plain_count():
    return make_reference_token_counter()


@pytest.fixture(scope="module")
def fine_counter(spark):
    return TokenCounter(spark, leaf_chars=1)


@given(
    texts, st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9), texts), max_size=6)
)
@settings(deadline=None, max_examples=1000)
def test_segment_tree_matches_full_tokenization_after_each_edit(
    fine_counter, plain_count, text, edits
):
    tree = SegmentTree.build(fine_counter.leaves(text))
    assert tree.tokens[1] == plain_count(text)
    for position, length, replacement in edits:
        start = position % (len(text) + 1)
        expected = text[:start] + replacement + text[start + length :]
        text, _ = fine_counter.edit(
            text, tree, start, min(start + length, len(text)), replacement
        )
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            plain_count(expected),
        )


@given(st.lists(st.tuples(texts, whitespace_strategy, st.integers(998, 1003))), texts)
@settings(deadline=None)
def test_counts_match_full_tokenization_for_long_whitespace_runs(
    fine_counter, plain_count, runs, suffix
):
    text = (
        "".join(
            prefix + (whitespace * length)[:length]
            for prefix, whitespace, length in runs
        )
        + suffix
    )
    assert sum(
        token_count for _, token_count in fine_counter.leaves(text)
    ) == plain_count(text)


def test_edit_log_updates_materialized_trees_incrementally(spark, plain_count):
    counter = TokenCounter(spark)
    long_text = generate_random_text(random.Random(1), 50_000)
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "it s"),
        (4, "it s"),
        (None, "<|endoftext|>"),
        (5, "abc"),
    ]
    indexed_df = materialize(
        index_tokens(
            with_conflicting_columns(
                create_documents_df(spark, rows), "n_tokens", "edits"
            ),
            counter,
        )
    )
    assert all(
        row["n_tokens"] == plain_count(row["text"])
        for row in collect_records(indexed_df)
    )

    edit_log = [(1, 2, 0, 0, "A "), (1, 1, 100_003, 20, "[NAME]"), (4, 1, 2, 1, "'")]
    edit_log += [(2, 1, 0, 0, "x"), (3, 1, 9, None, "new")]
    edit_log += [
        (None, 1, 0, 1, ""),
        (5, 1, -4, 99, None),
        (5, 2, None, 1, "x"),
        (6, 1, 0, 0, "x"),
    ]
    edited_rows = collect_records(
        apply_edits(
            attach_edits(indexed_df, literal_table(spark, edit_log, EDIT_LOG_SCHEMA)),
            counter,
        )
    )
    expected = dict(rows) | {
        1: f"A {long_text[:100_003]}[NAME]{long_text[100_023:]}",
        3: "new",
        4: "it's",
        5: "",
    }
    assert len(edited_rows) == len(rows)
    assert_columns_preserved(edited_rows)
    for row in edited_rows:
        assert row["text"] == expected[row["doc_id"]]
        assert (
            row["n_tokens"]
            == row["token_tree"]["tokens"][1]
            == plain_count(row["text"])
        )
        assert row["reencoded_chars"] < 1200


def test_stale_segment_tree_is_rebuilt(spark, fine_counter, plain_count):
    stale_df = index_tokens(
        create_documents_df(spark, [(1, "short")]), fine_counter
    ).withColumn("text", lit("a longer text"))
    (row,) = collect_records(
        apply_edits(
            attach_edits(stale_df, literal_table(spark, [], EDIT_LOG_SCHEMA)),
            fine_counter,
        )
    )
    assert (row["n_tokens"], row["reencoded_chars"]) == (
        plain_count("a longer text"),
        13,
    )


def test_index_tokens_handles_empty_input(spark, fine_counter):
    assert index_tokens(create_documents_df(spark, []), fine_counter).count() == 0
