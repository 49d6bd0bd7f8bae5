"""Per-node features for the content model: markup, text statistics, and position relative to the likely article."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from tallyboard.llm.dom import HINT_KEYWORDS, TAGS_BY_KIND, parse_html
from tallyboard.llm.tree_crf import Forest

# Phrases that typically indicate boilerplate when they appear in a short block.
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|privacy|all rights reserved|subscribe|newsletter|sign up|log in|advertisement|sponsored|comments|reply"
)
_SHORT_BLOCK_CHARS = 200
_CONTAINER_KINDS = ("page", "article", "main", "division", "cell")


class Layout:
    """A batch of parsed pages stored as a single forest, with one array entry per node."""

    def __init__(self, pages: Sequence[str | None]):
        trees = [parse_html(html or "") for html in pages]
        sizes = np.array(list(map(len, trees)))
        self.starts = np.cumsum(sizes) - sizes
        self.root = np.repeat(self.starts, sizes)
        parent, depth, kind, hints, signatures, self.texts, link_chars = zip(
            *(node for nodes in trees for node in nodes)
        )
        self.forest = Forest(np.maximum(parent, 0) + self.root, np.array(depth))
        self.chars = np.fromiter(map(len, self.texts), np.float64)
        self.is_text = self.chars > 0
        self._number = np.arange(len(self.root))
        self._kind, self._hints, self._plain = (
            np.array(kind),
            np.array(hints),
            self.chars - link_chars,
        )
        self._look = np.array(signatures, object)
        self._is_styled = self._look != "div"
        sibling_keys = list(zip(self.forest.parent.tolist(), signatures))
        self._lookalikes = np.fromiter(
            map(Counter(sibling_keys).get, sibling_keys), np.float64
        )

    def _is(self, *kinds: str) -> np.ndarray:
        return (
            np.isin(self._kind, [list(TAGS_BY_KIND).index(kind) for kind in kinds])
            & ~self.is_text
        )

    def _hinted(self, hint: str) -> np.ndarray:
        return self._hints >> list(HINT_KEYWORDS).index(hint) & 1 == 1

    def _holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.gather(mask.astype(np.int64)) > 0

    def _best_of_page(self, score: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first highest-scoring node, provided its score is positive."""
        best = np.flatnonzero(
            (score > 0) & (score == self.forest.gather(score, np.maximum)[self.root])
        )
        return np.isin(
            self._number, best[np.unique(self.root[best], return_index=True)[1]]
        )

    def _regions(self) -> list[np.ndarray]:
        """Return masks for the boilerplate, comment and header regions, ignoring wrappers around the whole article."""
        plain_chars = self.forest.gather(self._plain)
        has_title = self._holds(self._is("title"))
        has_most_text = plain_chars > plain_chars[self.root] / 2
        has_landmark = self._holds(self._is("main")) | has_title & self._holds(
            self._is("article")
        )
        # Class names are less reliable than tags: "has-sidebar" may wrap the whole page, as may a form.
        is_content_wrapper = has_most_text & (
            has_title | self._holds(self._hinted("content"))
        )
        region_masks = (
            self._is("furniture")
            | (self._is("form") | self._hinted("furniture")) & ~is_content_wrapper,
            self._hinted("comments") & ~(has_most_text & has_title),
            self._is("header") | self._hinted("header"),
        )
        return [self.forest.inherit(mask & ~has_landmark) for mask in region_masks]

    def _text_features(self) -> list[np.ndarray]:
        gather = self.forest.gather
        parent = self.forest.parent
        chars = gather(self.chars)
        plain_chars = gather(self._plain)
        block_counts = np.maximum(gather(self.is_text * 1.0), 1)
        ends_sentence = np.fromiter(
            (text.endswith((".", "!", "?", "。")) for text in self.texts), np.float64
        )
        is_boilerplate = (
            0 < len(text) < _SHORT_BLOCK_CHARS
            and bool(_BOILERPLATE_PATTERN.search(text.lower()))
            for text in self.texts
        )
        link_density = (chars - plain_chars) / np.maximum(chars, 1)
        return [
            chars == 0,
            np.log1p(plain_chars) / 5,
            np.log1p(chars / block_counts) / 5,
            plain_chars / np.maximum(plain_chars[self.root], 1),
            link_density,
            link_density > 0.7,
            link_density[parent],
            gather(ends_sentence) / block_counts,
            gather(np.fromiter(is_boilerplate, np.float64)) / block_counts,
        ]

    def _place_features(self) -> list[np.ndarray]:
        inherit = self.forest.inherit
        parent = self.forest.parent
        num_nodes = len(self.root)
        in_boilerplate, in_comments, in_header = regions = self._regions()
        eligible = ~in_boilerplate & ~in_comments
        in_article, in_main = (
            inherit(self._is(kind) & eligible) for kind in ("article", "main")
        )
        container = inherit(self._number * self._is(*_CONTAINER_KINDS))

        # Score containers by their own non-link text to find the top article candidate and its most likely headline.
        text_score = np.bincount(
            container, self._plain * (eligible & ~in_header), num_nodes
        )
        text_score = (
            text_score
            + np.bincount(
                container[parent], text_score * (parent != self._number), num_nodes
            )
            / 2
        )
        in_landmark = in_article | in_main
        is_site_name = in_header & ~in_landmark & (container[parent] == self.root)
        title_score = (
            (1 + text_score[container]) * (1 + 3 * in_landmark) * (1 + 3 * ~in_header)
        )
        is_headline = self._best_of_page(
            (self._is("title") & eligible & ~is_site_name) * title_score
        )
        is_headline_container = np.isin(
            self._number,
            inherit(self._number * (self._is(*_CONTAINER_KINDS) & ~in_header))[
                is_headline
            ],
        )
        is_top_candidate = self._best_of_page(
            text_score
            * (1 + 3 * is_headline_container)
            * (1 + 3 * in_landmark)
            * (1 + self._hinted("content"))
        )

        features = [
            *regions,
            inherit(is_headline),
            in_header & in_landmark,
            inherit(self._hinted("margin")),
        ]
        for in_region in (
            in_article,
            in_main,
            *map(
                inherit,
                (
                    self._hinted("content") & eligible,
                    is_headline_container,
                    is_top_candidate,
                ),
            ),
        ):
            has_region = self._holds(in_region)
            features += [
                in_region & eligible,
                has_region & ~in_region,
                has_region[self.root] & ~has_region,
            ]
        headline_index, top_candidate_index = (
            self.forest.gather(self._number * mask)[self.root]
            for mask in (is_headline, is_top_candidate)
        )
        has_top_candidate = self._holds(is_top_candidate)[self.root]
        is_similar_sibling = (
            has_top_candidate
            & (parent == parent[top_candidate_index])
            & (self._look == self._look[top_candidate_index])
        )
        return [
            *features,
            is_headline_container[container] & eligible,
            is_top_candidate[container] & eligible,
            inherit(is_similar_sibling & self._is_styled) & eligible,
            (container > headline_index) & (headline_index > 0),
            self.forest.gather(self._number, np.maximum) < headline_index,
            text_score[container]
            / np.maximum(self.forest.gather(text_score, np.maximum)[self.root], 1),
            inherit(np.log(self._lookalikes) * self._is("division", "article")) / 2,
            inherit(self._is("article") & in_article[parent]),
        ]

    def features(self) -> np.ndarray:
        """Return one feature row per node. Elements use the first half of the columns and text nodes the second."""
        markup_features = [
            *(self._kind == kind for kind in range(len(TAGS_BY_KIND))),
            *map(self._hinted, HINT_KEYWORDS),
        ]
        columns = [
            np.ones(len(self.root)),
            *markup_features,
            *self._text_features(),
            *self._place_features(),
        ]
        base_features = np.array(columns, np.float32)
        return np.concatenate(
            [base_features * ~self.is_text, base_features * self.is_text]
        ).T
