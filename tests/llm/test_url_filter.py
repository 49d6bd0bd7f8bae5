import random
import string

import pytest

from tallyboard.llm.url_filter import UrlModel, fit_url_model, classify_urls
from tallyboard.operators.literals import literal_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    get_executed_plan,
    collect_records,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_synthetic_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random host, a suspicious TLD or a deep path with many parameters."""
    rng = random.Random(seed)
    for _ in range(count):
        url_type = rng.choice(
            ["plain", "plain", "deep", "tagged", "random", "suffix", "trap"]
        )
        site_name = rng.choice(["news", "recipes", "library"])
        host = (
            "".join(rng.choices(string.hexdigits, k=14))
            if url_type == "random"
            else site_name
        )
        suffix = rng.choice(
            ["zip", "top"] if url_type == "suffix" else ["org", "com", "net"]
        )
        path = (
            "/section" * (5 if url_type in ("deep", "trap") else 1)
            + f"/{rng.randrange(10_000)}"
        )
        query = "?a=1&b=2&c=3&d=4" if url_type in ("tagged", "trap") else ""
        yield f"https://{host}.example.{suffix}{path}{query}", url_type in (
            "random",
            "suffix",
            "trap",
        )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(literal_table(spark, [], LABELLED_URL_SCHEMA))


def test_model_classifies_held_out_urls_without_udfs(spark):
    training_df = literal_table(
        spark,
        [*generate_synthetic_urls(1, 1500), (None, True), ("", False), ("x", None)],
        LABELLED_URL_SCHEMA,
    )
    model = fit_url_model(training_df, rows_per_label=400, trees=4)
    classified_df = classify_urls(
        literal_table(spark, generate_synthetic_urls(2, 500), LABELLED_URL_SCHEMA),
        model,
    )
    assert "Python" not in get_executed_plan(
        classified_df
    ) and "UDF" not in get_executed_plan(classified_df)
    assert (
        sum(
            row["blocked"] == (row["verdict"] == "block")
            for row in collect_records(classified_df)
        )
        >= 495
    )


def test_longest_matching_rule_overrides_model(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/es/ok": "allow"}
    long_path = "/" + "é" * 50_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?x=/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/es/okay",
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (f"x://É.org{long_path}", "É.org", long_path, "org/", "allow"),
        ("http://a.org?u=http://b.org/", "a.org", "", None, "block"),
        ("http://a.borg/\n#", "a.borg", "/\n", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        *[(None, "", "", None, "block")] * 2,
    ]
    block_all_model = fit_url_model(
        literal_table(spark, [("http://a.b/", True)], LABELLED_URL_SCHEMA)
    )
    urls_df = with_conflicting_columns(
        literal_table(spark, [row[:1] for row in expected], "url string"),
        "host",
        "blocked",
    )
    classified_df = classify_urls(urls_df, block_all_model, rules)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_columns_preserved(collect_records(classified_df))


def test_url_features_match_hand_computed_values(spark, untrained):
    features_expr = "array(url_length, host_depth, path_depth, digit_ratio, host_entropy, parameters, suffix_length)"
    urls_df = literal_table(spark, [("ab://aa.b/1/2?x&y#&z",)], "url string")
    weighted_sum_model = UrlModel(
        untrained.suffixes, f"aggregate({features_expr}, 0D, (a, b) -> a * 10 + b)"
    )
    (row,) = collect_records(classify_urls(urls_df, weighted_sum_model))
    assert row["block_probability"] == pytest.approx(
        20e6 + 2e5 + 2e4 + 0.1e3 + 1.5e2 + 2e1 + 1
    )


def test_untrained_model_allows_all_urls(spark, untrained):
    classified_df = classify_urls(
        literal_table(spark, [("http://a.b/",)], "url string"), untrained
    )
    assert_rows_equal(classified_df.select("verdict"), [("allow",)])
    assert classify_urls(literal_table(spark, [], "url string"), untrained).count() == 0
