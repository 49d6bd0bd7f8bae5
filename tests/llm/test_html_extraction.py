import itertools
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyboard.llm.dom import parse_html
from tallyboard.llm.html_extraction import extract_main_text, fit_content_model
from tallyboard.llm.layout_features import Layout
from tallyboard.llm.tree_crf import Forest, sum_product
from tallyboard.operators.literals import literal_table
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_random_text,
    collect_records,
    with_conflicting_columns,
)

LABELLED_PAGE_SCHEMA = "html string, main_text string"
TAGS = "p div li td tr h1 h2 a b span script title template svg button body br article main header nav form".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FRAGMENTS += [
    "<p hidden>",
    "<",
    "<!--",
    "<![",
    "&",
    "&#0;",
    "x ",
    '<i class="ad">',
    '<div id="post">',
]


def generate_synthetic_page(rng):
    title, *paragraphs = blocks = [
        generate_random_text(rng, rng.choice([1, 8, 60]))
        for _ in range(rng.randint(2, 6))
    ]
    menu = "".join(
        f'<li><a href="/">{generate_random_text(rng, 1)}</a>' for _ in range(4)
    )
    comments = "".join(
        f"<div><p>{generate_random_text(rng, 90)}</p></div>"
        for _ in range(rng.randint(0, 4))
    )
    article = (
        f'<h1>{title}</h1><div class="ad">{generate_random_text(rng, 20)}</div>'
        + "".join(f"<p>{text}" for text in paragraphs)
    )
    article = rng.choice(
        ["<article>{}</article>", '<div id="postBody">{}</div>', "<div>{}</div>"]
    ).format(article)
    page = f'<ul>{menu}</ul>{article}<section class="comments">{comments}</section><footer>{generate_random_text(rng, 15)}</footer>'
    return page, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    pages = [
        *(generate_synthetic_page(rng) for _ in range(150)),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    return fit_content_model(
        literal_table(spark, pages, LABELLED_PAGE_SCHEMA), max_pages=100
    )


def test_sum_product_matches_brute_force_enumeration():
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    nodes = np.arange(len(parent))
    potentials = np.random.default_rng(1).normal(size=(2, 2, len(parent))) * 2
    expected, total = np.zeros_like(potentials), 0
    for labels in map(np.array, itertools.product((0, 1), repeat=len(parent))):
        edges = np.where(parent == nodes, 1, labels[parent]), labels, nodes
        expected[edges] += np.exp(potentials[edges].sum())
        total += np.exp(potentials[edges].sum())
    marginals, log_partition = sum_product(Forest(parent, depth), potentials)
    assert marginals == pytest.approx(expected / total)
    assert log_partition == pytest.approx(np.log(total))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e &amp;lt; &#233;&nbsp;f", ["a bc d", "e &lt; é f"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<div>a<br>b<br> <br>c<p>d</p>e</div></div></i>f",
            ["a b", "c", "d", "e", "f"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c<span>d</span>e</span>f<button>g</button>',
            ["bf"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><h1>d</h2>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<span class="ad">a</span>b<pre><span class="comment">c</span> d</pre>',
            ["a", "b", "c d"],
        ),
        (
            "<?xml?><![if x]><!-->1 < 2<svg/> <A title='>'>b</a> <a href=\"cut short",
            ["1 < 2 b"],
        ),
        *(
            pytest.param("a" + fragment * 100_000, ["a"], id=fragment)
            for fragment in ("<a ", "<!-- ", '<a b="', "<title ")
        ),
    ],
)
def test_parses_visible_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=3,
    )
)
@example(["", ""])
@settings(deadline=None, max_examples=300)
def test_features_are_finite_and_independent_of_batching(pages):
    batch_features = Layout(pages).features()
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features, np.concatenate([Layout([page]).features() for page in pages])
    )


def test_held_out_pages_are_extracted_exactly(spark, model):
    rng = random.Random(2)
    results = collect_records(
        extract_main_text(
            literal_table(
                spark,
                [generate_synthetic_page(rng) for _ in range(100)],
                LABELLED_PAGE_SCHEMA,
            ),
            model,
        )
    )
    assert [row["text"] for row in results] == [row["main_text"] for row in results]


def test_handles_edge_case_pages(spark, model):
    paragraphs = [
        generate_random_text(random.Random(seed), 20) for seed in range(12_000)
    ]
    pages = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    df = with_conflicting_columns(
        literal_table(
            spark, [*pages, ("<div>" * 3000 + "deep", None)], LABELLED_PAGE_SCHEMA
        ),
        "text",
    )
    results = collect_records(extract_main_text(df, model))
    assert [(row["html"], row["text"]) for row in results[:-1]] == pages
    assert results[0]["confidence"] is None and results[-1]["text"] in ("", "deep")
    assert_columns_preserved(results)


def test_empty_input_extracts_no_rows_and_fails_training(spark, model):
    empty_df = literal_table(spark, [], LABELLED_PAGE_SCHEMA)
    assert extract_main_text(empty_df, model).count() == 0
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(empty_df)


def test_invalid_utf8_decodes_to_replacement_character(spark, model):
    # The invalid byte is synthetic test data.
    page_df = spark.sql("SELECT '<article><p>a' || string(x'ff') || ' b c' AS html")
    assert (
        extract_main_text(page_df, model, threshold=0).select("text").first().text
        == "a\N{REPLACEMENT CHARACTER} b c"
    )


def test_training_sample_excludes_pages_over_max_page_bytes(spark):
    short_page, long_page = (
        (f"<nav>Home</nav><p>{text}", text)
        for text in ("A few words.", "Many words. " * 100)
    )
    size_limited_model = fit_content_model(
        literal_table(spark, [short_page, long_page], LABELLED_PAGE_SCHEMA),
        max_page_bytes=1000,
    )
    assert np.array_equal(
        size_limited_model.weights,
        fit_content_model(
            literal_table(spark, [short_page], LABELLED_PAGE_SCHEMA)
        ).weights,
    )
