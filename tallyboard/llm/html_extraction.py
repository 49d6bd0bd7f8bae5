"""Main text extraction from web pages using a tree-structured conditional random field (CRF).

Each node in a page's block tree has a hidden label indicating whether it contains main text. Edge potentials connect
each node to its parent. Sum-product belief propagation passes messages from paragraphs up to their containers and back
down, so a one-word paragraph inside an article is kept while a long comment inside a thread is dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, octet_length

from tallyboard.functions.names import as_column
from tallyboard.llm.batches import make_text_udf
from tallyboard.llm.columns import with_struct_fields
from tallyboard.llm.layout_features import Layout
from tallyboard.llm.sampling import sample_per_label
from tallyboard.llm.tree_crf import edge_potentials, fit_weights, sum_product
from tallyboard.operators.columns import select_columns
from tallyboard.operators.rows import filter_not_null

BLOCK_SEPARATOR = "\n\n"

_EXTRACTION_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("confidence", pa.float64())]
)


@dataclass(frozen=True, eq=False)
class ContentModel:
    """Weights of the parent-child potentials: a few hundred parameters, regardless of training set size."""

    weights: np.ndarray

    def marginals(self, layout: Layout) -> np.ndarray:
        """Return the probability that each node contains main text."""
        edge_marginals, _ = sum_product(
            layout.forest, edge_potentials(layout.features(), self.weights)
        )
        return edge_marginals[:, 1].sum(axis=0)


def _text_nodes_by_page(layout: Layout) -> list[np.ndarray]:
    text_nodes = np.flatnonzero(layout.is_text)
    return np.split(text_nodes, np.searchsorted(text_nodes, layout.starts[1:]))


def _label_content_nodes(layout: Layout, main_texts: list[str]) -> np.ndarray:
    """Return a mask of the text nodes that align with their page's main text blocks, plus all their ancestors."""
    labels = np.zeros(len(layout.texts), np.int64)
    for text_nodes, main_text in zip(_text_nodes_by_page(layout), main_texts):
        target_blocks = [
            " ".join(block.split()) for block in re.split(r"\n\s*\n", main_text)
        ]
        alignment = SequenceMatcher(
            None,
            [layout.texts[node] for node in text_nodes],
            target_blocks,
            autojunk=False,
        )
        for start, _, size in alignment.get_matching_blocks():
            labels[text_nodes[start : start + size]] = 1
    return layout.forest.gather(labels) > 0


def fit_content_model(
    labelled_pages: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = 1000,
    penalty: float = 1.0,
    steps: int = 120,
    max_page_bytes: int = 2**18,
) -> ContentModel:
    """Fit on at most ``max_pages`` distinct pages labelled with ``main_text`` (blocks separated by blank lines).

    Training runs on the driver, so rows larger than ``max_page_bytes`` are excluded from the sample. Rows with a null
    in either column are also excluded. Raises ``ValueError`` if no rows remain.
    """
    examples = filter_not_null(
        select_columns(labelled_pages, [html, main_text]).toDF("html", "main"),
        "html",
        "main",
    )
    examples = examples.filter(
        octet_length("html") + octet_length("main") <= max_page_bytes
    )
    sample = (
        sample_per_label(examples.withColumn("any", lit(True)), "any", max_pages)
        .toArrow()
        .sort_by("html")
    )
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from")
    layout = Layout(sample["html"].to_pylist())
    labels = _label_content_nodes(layout, sample["main"].to_pylist())
    return ContentModel(
        fit_weights(layout.forest, layout.features(), labels, penalty, steps)
    )


def _extract_batch(pages: pa.Array, model: ContentModel, threshold: float) -> pa.Array:
    layout = Layout(pages.to_pylist())
    marginals = model.marginals(layout)
    results = []
    for text_nodes in _text_nodes_by_page(layout):
        content_nodes = text_nodes[marginals[text_nodes] > threshold]
        confidence = (
            round(
                np.average(
                    marginals[content_nodes], weights=layout.chars[content_nodes]
                ),
                4,
            )
            if len(content_nodes)
            else None
        )
        results.append(
            (
                BLOCK_SEPARATOR.join(layout.texts[node] for node in content_nodes),
                confidence,
            )
        )
    return pa.array(results, _EXTRACTION_RESULT_TYPE)


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its ``confidence``, the length-weighted mean marginal of the extracted blocks.

    Blocks whose marginal exceeds ``threshold`` are joined with blank lines in document order, with character references
    decoded and whitespace collapsed. Malformed markup and invalid UTF-8 are repaired, and there is no size or depth
    limit. A null or empty page, or one without main text, yields an empty string and a null confidence. Duplicate rows
    are processed independently, and empty input produces empty output. No shuffle is required.
    """
    extract_udf = make_text_udf(
        partial(_extract_batch, model=model, threshold=threshold),
        _EXTRACTION_RESULT_TYPE,
    )
    return with_struct_fields(pages, extract_udf(make_valid_utf8(as_column(html))))
