import pytest
from pyspark.sql.functions import col

from tallyboard.llm.jobs import read_table
from tallyboard.llm.language import (
    identify_language,
    identify_page_language,
    filter_by_language,
)
from tallyboard.llm.trigrams import fit_trigram_model
from tallyboard.operators.literals import literal_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    collect_records,
    with_conflicting_columns,
)

# Synthetic texts of equal length. Only "hotel" appears in both, so its language is ambiguous on its own.
ENGLISH = "the quick fox hotel"
GERMAN = "ein gelbe kuh hotel"
AMBIGUOUS = "Hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en-GB"),
        (2, GERMAN, "DE"),
        (3, None, "fr"),
        (4, "unlabelled", None),
        (5, "123", "es"),
    ]
    return fit_trigram_model(create_documents_df(spark, rows))


def test_held_out_documents_are_identified_and_accepted(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    is_held_out = col("doc_id") % 3 == 0
    model = fit_trigram_model(docs_df.filter(~is_held_out), rows_per_language=40)
    predictions = collect_records(
        identify_language(
            docs_df.filter(is_held_out), model, host="source", keep=["lang"]
        )
    )
    assert sum(
        row["accepted"] and row["language"] == row["lang"] for row in predictions
    ) >= 0.99 * len(predictions)


def test_language_hints_resolve_ambiguous_pages_without_overriding_clear_text(
    spark, model
):
    context_pages = [
        ("http://a.de-site.com/", GERMAN),
        ("http://a.en-site.com/", ENGLISH),
    ] * 60
    context_pages += [
        ("http://en.de-site.com/", ENGLISH),
        ("http://de.en-site.com/", GERMAN),
    ] * 20
    expected = [
        (
            "http://new.com/",
            f"<html class=x LANG='de-AT'><script>{ENGLISH}</script>{AMBIGUOUS}",
            "de",
        ),
        (
            "http://other.com/",
            f'<meta content="en" http-equiv="Content-Language">{AMBIGUOUS}',
            "en",
        ),
        ("http://new.at:8080/", AMBIGUOUS, "de"),
        ("http://new.co.uk/", AMBIGUOUS, "en"),
        ("http://new.de-site.com/1", AMBIGUOUS, "de"),
        ("http://new.en-site.com/1", AMBIGUOUS, "en"),
        ("http://en.de-site.com/1", AMBIGUOUS, "en"),
        ("http://de.en-site.com/1", AMBIGUOUS, "de"),
        ("http://wrong.de/", f'<html lang="de">{ENGLISH}', "en"),
        (None, None, "und"),
    ]
    rows = [*((*row, None) for row in context_pages), *expected]
    pages_df = literal_table(spark, rows, "url string, html string, truth string")
    predictions_df = identify_page_language(pages_df, model).filter("truth IS NOT NULL")
    assert_rows_equal(predictions_df.select("url", "html", "language"), expected)


def test_prior_uses_hierarchical_smoothing_and_excludes_current_row(spark, model):
    rows = [
        (1, GERMAN * 9, None, "a.x.org"),
        (2, GERMAN * 9, None, "b.x.org"),
        (3, AMBIGUOUS * 9, None, "a.x.org"),
    ]
    german_prior = english_prior = 1 / 3
    for votes in (2, 2, 2, 1):
        german_prior = (votes + 10 * german_prior) / (votes + 10)
        english_prior = 10 * english_prior / (votes + 10)
    (row,) = collect_records(
        identify_language(
            create_documents_df(spark, rows), model, host="source"
        ).filter("doc_id = 3")
    )
    assert (row["language"], row["accepted"]) == ("de", False)
    assert row["confidence"] == pytest.approx(
        german_prior / (german_prior + english_prior), abs=1e-5
    )


def test_edge_cases_get_predictions_and_filter_keeps_only_accepted_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (4, "совсем другой язык"),
        (5, f"{GERMAN} " * 20_000, "en"),
    ]
    rows += [(None, ENGLISH)] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "language", "host", "prior"
    )
    predictions_df = identify_language(docs_df, model)
    expected = [
        *((doc_id, "und", False) for doc_id in (1, 2, 3, 4)),
        (5, "de", True),
        *[(None, "en", True)] * 2,
    ]
    assert_rows_equal(predictions_df.select("doc_id", "language", "accepted"), expected)
    assert_columns_preserved(collect_records(predictions_df))

    filtered_df = filter_by_language(docs_df, model, wanted=["de"])
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "lang", "language"), [(5, "de", "language")]
    )


def test_tie_resolves_to_last_language_and_is_not_accepted(spark, model):
    (row,) = collect_records(
        identify_language(create_documents_df(spark, [(1, AMBIGUOUS)]), model)
    )
    assert (row["language"], round(row["confidence"], 3), row["accepted"]) == (
        "en",
        0.5,
        False,
    )


def test_handles_empty_input_and_empty_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_trigram_model(empty_df)
    assert identify_language(empty_df, model).count() == 0
    assert_rows_equal(
        identify_language(create_documents_df(spark, [(1, "a")]), model).select(
            "language", "accepted"
        ),
        [("und", False)],
    )
