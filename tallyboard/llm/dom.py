"""Parse HTML into a simplified DOM: a tree of block elements whose leaves are visible text nodes."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block-level tags, grouped by layout role.
TAGS_BY_KIND = {
    "page": "",
    "article": "article",
    "main": "main",
    "division": "center details div section",
    "cell": "td th",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "quote": "blockquote pre",
    "figure": "caption figcaption figure",
    "header": "header hgroup",
    "form": "fieldset form",
    "furniture": "address aside dialog footer menu nav",
}

# Keywords in class names, IDs and roles that hint at an element's purpose.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "header": "head header masthead",
    "margin": "bar bottom extra links more rail top",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "furniture": (
        "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
        "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr legal login "
        "logo menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
        "search share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar widget"
    ),
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_BLOCK_CONTAINER_TAGS = frozenset(("", "article", "div", "main", "section", "td"))
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(("tr", "tbody", "tfoot"), ("td", "th", "tr")),
    **dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS),
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_HINT_BIT_BY_KEYWORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_AD_OR_COMMENT_MASK = _HINT_BIT_BY_KEYWORD["advert"] | _HINT_BIT_BY_KEYWORD["comment"]
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")

# Unterminated markup extends to the end of the page, as in a browser. The standard library's parser instead rescans
# from each "<", which takes quadratic time and treats the markup of a truncated page as text.
_TAG_BODY_PATTERN = r"""(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+"""
_TOKEN_PATTERN = re.compile(
    r"<!(?=--).*?(?:-->|\Z)"
    rf"|<(script|style|textarea|title)(?=[\s>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</\1[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?"
    r"|<[!?/][^>]*+>?"
    r"|(.[^<]*+)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)


class Node(NamedTuple):
    """An element or text node. Text nodes inherit their parent's ``kind``. Parents precede their children."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    look: str = ""
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    node: int
    hidden: bool
    linked: bool


def _hints(attributes: dict[str, str]) -> int:
    words = _ATTRIBUTE_WORD_PATTERN.findall(
        " ".join(attributes.get(name, "") for name in _HINT_ATTRIBUTES)
    )
    return sum({_HINT_BIT_BY_KEYWORD.get(word.lower(), 0) for word in words})


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _DomBuilder:
    """Non-recursive DOM builder that handles missing and unmatched end tags much as a browser does."""

    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, 0)]
        self._stack = [_OpenElement("", "", 0, False, False)]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        self._has_text = False
        self._after_break = False

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            parent = self._stack[-1].node
            element = self.nodes[parent]
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    parent,
                    element.depth + 1,
                    element.kind,
                    text=text,
                    link_chars=link_chars,
                )
            )
        self._run, self._link_chars, self._has_text = [], 0, False

    def _close(self, tag: str) -> None:
        while True:
            top = self._stack[-1]
            if top.node != self._stack[-2].node:
                self.end_run()
            self._open_tags[self._stack.pop().tag] -= 1
            if top.tag == tag:
                return

    def _line_break(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace; start a new block on consecutive breaks or ``<hr>``."""
        if tag == "hr" or self._after_break:
            self.end_run()
        self._run.append(" ")
        self._after_break = True

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].hidden:
            self._line_break(tag)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        kind = _KIND_BY_TAG.get(tag)
        # Ignore hints on headings: their IDs are slugs of their text (e.g. "related-work"), not layout roles.
        hints = _hints(attributes) if attributes and tag not in _HEADING_TAGS else 0
        # Treat an inline element between blocks as a block if it has boilerplate or comment hints.
        if (
            not kind
            and hints & _AD_OR_COMMENT_MASK
            and self._stack[-1].block_tag in _BLOCK_CONTAINER_TAGS
            and not self._has_text
        ):
            kind = _KIND_BY_TAG["div"]
        while (
            kind
            and not self._open_tags["template"]
            and self._stack[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            self._close(self._stack[-1].block_tag)

        top = self._stack[-1]
        hidden = (
            top.hidden
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        node = top.node
        if kind and not hidden:
            self.end_run()
            node = len(self.nodes)
            style_key = tag + attributes.get("class", "")
            self.nodes.append(
                Node(top.node, self.nodes[top.node].depth + 1, kind, hints, style_key)
            )
        in_link = top.linked or "href" in attributes or tag == "label"
        self._stack.append(
            _OpenElement(tag, tag if kind else top.block_tag, node, hidden, in_link)
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._stack[-1].block_tag in _HEADING_TAGS:
            tag = self._stack[-1].block_tag
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p" and not self._stack[-1].hidden:
            self.end_run()

    def text(self, data: str) -> None:
        top = self._stack[-1]
        if not top.hidden:
            self._run.append(data)
            if visible_chars := len(data.strip()):
                self._link_chars += visible_chars * top.linked
                self._has_text, self._after_break = True, False


def parse_html(html: str) -> list[Node]:
    """Parse a page into nodes in document order, decoding character references and collapsing whitespace."""
    builder = _DomBuilder()
    for _, closing, tag, tag_body, text in _TOKEN_PATTERN.findall(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    ):
        if text:
            builder.text(unescape(text))
        if tag and not closing:
            builder.start(
                tag.lower(),
                {
                    name.lower(): value
                    for name, value in _ATTRIBUTE_PATTERN.findall(tag_body)
                },
            )
        if closing or tag_body.endswith("/") and tag.lower() in _IGNORED_TAGS:
            builder.end(tag.lower())
    builder.end_run()
    return builder.nodes
