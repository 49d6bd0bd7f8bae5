"""Stress tests on very long, repetitive synthetic texts that can cause regex stack overflows or quadratic runtime."""

import pytest
from pyspark.sql.functions import array_join, col, concat, lit, repeat

from tallyboard.llm.decontamination import mark_contamination
from tallyboard.llm.language import identify_page_language
from tallyboard.llm.licenses import scan_licenses
from tallyboard.llm.mixing import word_count
from tallyboard.llm.simhash import simhash
from tallyboard.llm.token_counts import TokenCounter, index_tokens
from tallyboard.llm.trigrams import fit_trigram_model
from tallyboard.llm.url_filter import fit_url_model, classify_urls
from tallyboard.operators.literals import literal_table
from tallyboard.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import create_documents_df, collect_records

TEXT_LENGTH = 1_200_000
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "a",
    "a ",
    ".",
    ". ",
    "<",
    "&",
    "7",
    ":",
    "/",
    "字",
    "<html ",
    "<script ",
    "license ",
]


@pytest.fixture(scope="module")
def extremes(spark):
    fragments_df = literal_table(
        spark,
        [(fragment, TEXT_LENGTH // len(fragment)) for fragment in TEXT_FRAGMENTS],
        "piece string, times int",
    )
    return materialize(
        fragments_df.repartition(len(TEXT_FRAGMENTS)).withColumn(
            "text", repeat("piece", col("times"))
        )
    )


def test_counts_tokens_without_truncation(spark, extremes):
    results = collect_records(
        index_tokens(extremes, TokenCounter(spark)).select("piece", "n_tokens")
    )
    token_counts = {row["piece"]: row["n_tokens"] for row in results}
    assert (token_counts[" "], token_counts["\n"], token_counts["a "]) == (
        TEXT_LENGTH,
        TEXT_LENGTH // 2,
        TEXT_LENGTH // 2 + 1,
    )
    assert len(token_counts) == len(TEXT_FRAGMENTS) and all(token_counts.values())


def test_detects_license_at_end_of_text(extremes):
    licensed_df = extremes.withColumn(
        "text", concat("text", lit("\n\nReleased under the MIT license."))
    )
    result_df = scan_licenses(licensed_df).select("piece", array_join("licenses", ","))
    assert_rows_equal(result_df, [(fragment, "MIT") for fragment in TEXT_FRAGMENTS])


def test_detects_contamination_at_end_of_text(spark, extremes):
    benchmark_df = literal_table(
        spark, [(1, "the last words"), (2, "a " * 40)], "item_id long, text string"
    )
    result_df = mark_contamination(
        extremes.withColumn("text", concat("text", lit(" the last words"))),
        benchmark_df,
    )
    assert_rows_equal(
        result_df.select("piece", "n_hit"),
        [
            (fragment, 3 + (fragment == "a ") * TEXT_LENGTH // 2)
            for fragment in TEXT_FRAGMENTS
        ],
    )


def test_word_count_and_simhash_handle_single_repeated_word(extremes):
    repeated_words_df = extremes.filter(col("piece").rlike(r"\S $"))
    short_fingerprint = simhash(repeat("piece", 3))
    checks_df = repeated_words_df.select(
        word_count("text") == col("times"), simhash("text") == short_fingerprint
    )
    assert_rows_equal(checks_df.distinct(), [(True, True)])


def test_assigns_language_to_every_page(spark, extremes):
    model = fit_trigram_model(create_documents_df(spark, [(1, "license", "en")]))
    pages_df = extremes.select(
        "piece", col("text").alias("html"), concat(lit("http://"), "text").alias("url")
    )
    languages = {
        row["piece"]: row["language"]
        for row in collect_records(
            identify_page_language(pages_df, model, keep=["piece"])
        )
    }
    assert languages == {
        fragment: "en" if fragment == "license " else "und"
        for fragment in TEXT_FRAGMENTS
    }


def test_url_rule_matches_suffix_of_long_host(spark, extremes):
    model = fit_url_model(literal_table(spark, [], "url string, blocked boolean"))
    pages_df = extremes.select(
        "piece", concat(lit("http://"), "text", lit(".org/")).alias("url")
    )
    verdicts_df = classify_urls(pages_df, model, {"org/": "block"}).select(
        "piece", "verdict"
    )
    assert_rows_equal(
        verdicts_df,
        [
            (fragment, "allow" if fragment == "/" else "block")
            for fragment in TEXT_FRAGMENTS
        ],
    )
