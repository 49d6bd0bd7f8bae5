"""Exact token counts, updated incrementally as documents are edited.

Byte-pair encoding never merges across pre-tokens, so counts are additive over chunks split at pre-token boundaries.
Each document tracks its chunks as the leaves of a segment tree, in a regular column that can be stored with it. An
edit re-encodes only the affected leaves and updates their ancestors' sums. Redacting a name in a book therefore
re-encodes only a few hundred characters.
"""

from __future__ import annotations

import base64
import os
import re
import string
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, make_valid_utf8, sort_array, struct

from tallyboard.functions.names import as_column
from tallyboard.llm.batches import make_text_udf
from tallyboard.llm.columns import pack_columns, unpack_columns, with_struct_fields
from tallyboard.llm.segment_tree import Leaf, SegmentTree
from tallyboard.operators.skew import balanced_join

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenizer regex for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Split leaves only where the two adjacent characters guarantee a pre-token boundary: before whitespace, and between
# a letter or digit and punctuation. These character classes are stable across Unicode versions.
_LETTERS = "0-9A-Za-zぁ-ん一-龥"
_PUNCTUATION = re.escape(string.punctuation + "、。，")
_SAFE_SPLIT_PATTERN = re.compile(
    rf"(?<=\S)(?=[ \t\r\n])|(?<=[{_LETTERS}])(?=[{_PUNCTUATION}])|\Z"
)

# Matches a long whitespace run as one pre-token, excluding its last character if other text follows. The encoder's
# own lookahead overflows the stack on such runs. Unlike Python, the encoder treats \x1c to \x1f as non-whitespace.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{1000,}})(?={_WHITESPACE}|\Z)"
)

_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_INDEXED_TYPE = pa.struct([("n_tokens", pa.int64()), ("token_tree", _TREE_TYPE)])
_EDITED_TYPE = pa.struct(
    [("text", pa.string()), *_INDEXED_TYPE, ("reencoded_chars", pa.int64())]
)


class TokenCounter:
    """Token counter for a byte-level BPE vocabulary. Special tokens are encoded as ordinary text.

    ``path`` is a tiktoken rank file on the driver, by default under ``TOKENIZER_DIR``. The ranks are broadcast, so
    executors do not need the file. ``leaf_chars`` trades off tree size against the cost of an edit.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, leaf_chars: int = 256
    ):
        if leaf_chars < 1:
            raise ValueError("A leaf needs at least one character")
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._leaf_chars = leaf_chars

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_leaf_chars": self._leaf_chars}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "counter",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def _blank_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "blanks",
            pat_str=r"\s+",
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    def _count(self, text: str) -> int:
        n_tokens = 0
        for i, chunk in enumerate(_LONG_WHITESPACE_PATTERN.split(text)):
            n_tokens += len(
                (self._blank_encoding if i % 2 else self._encoding).encode_ordinary(
                    chunk
                )
            )
        return n_tokens

    def leaves(self, text: str) -> list[Leaf]:
        """Split ``text`` into leaves and return their character and token counts.

        The last leaf may be twice the target length, so small edits rarely add a leaf.
        """
        leaves, start = [], 0
        while start < len(text):
            is_last = len(text) - start < 2 * self._leaf_chars
            stop = (
                len(text)
                if is_last
                else _SAFE_SPLIT_PATTERN.search(text, start + self._leaf_chars).start()
            )
            leaves.append((stop - start, self._count(text[start:stop])))
            start = stop
        return leaves

    def edit(
        self, text: str, tree: SegmentTree, start: int, stop: int, replacement: str
    ) -> tuple[str, int]:
        """Replace ``text[start:stop]``, update ``tree``, and return the new text and re-encoded character count.

        The affected region includes one character of context on each side, so its ends remain pre-token boundaries.
        """
        first_leaf, region_start = tree.locate(start - 1)
        last_leaf, last_leaf_start = tree.locate(min(stop, len(text) - 1))
        region = (
            text[region_start:start]
            + replacement
            + text[stop : last_leaf_start + tree.chars[last_leaf]]
        )
        tree.splice(first_leaf, last_leaf, self.leaves(region))
        return text[:start] + replacement + text[stop:], len(region)


def _index_texts(texts: pa.Array, counter: TokenCounter) -> pa.Array:
    trees = (
        SegmentTree.build(counter.leaves(text or "")) for text in texts.to_pylist()
    )
    return pa.array(
        [(tree.tokens[1], (tree.chars, tree.tokens)) for tree in trees], _INDEXED_TYPE
    )


def _edit_document(
    text: str | None,
    stored_tree: dict | None,
    edits: list | None,
    counter: TokenCounter,
) -> tuple:
    current_text = text or ""
    if stored_tree and stored_tree["chars"][1] == len(current_text):
        tree = SegmentTree(**stored_tree)
        reencoded_chars = 0
    else:
        tree = SegmentTree.build(counter.leaves(current_text))
        reencoded_chars = len(current_text)
    for edit in edits or ():
        if text is not None and edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(current_text))
            stop = min(start + max(edit["length"] or 0, 0), len(current_text))
            current_text, region_chars = counter.edit(
                current_text, tree, start, stop, edit["replacement"] or ""
            )
            reencoded_chars += region_chars
    return (
        None if text is None else current_text,
        tree.tokens[1],
        (tree.chars, tree.tokens),
        reencoded_chars,
    )


def _edit_texts(*columns: pa.Array, counter: TokenCounter) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array([_edit_document(*row, counter) for row in rows], _EDITED_TYPE)


def index_tokens(
    documents: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add each document's ``n_tokens`` and the ``token_tree`` required by :func:`apply_edits`, without a shuffle.

    Null and empty texts have 0 tokens. Texts are not truncated, and words and whitespace runs may be any length.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    index_udf = make_text_udf(partial(_index_texts, counter=counter), _INDEXED_TYPE)
    return with_struct_fields(documents, index_udf(make_valid_utf8(as_column(text))))


def attach_edits(
    documents: DataFrame, edit_log: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add the ``edits`` column from a log of (id, ``edit_no``, ``start``, ``length``, ``replacement``).

    Each document's edits are collected into one array, sorted by ``edit_no`` and then by the remaining fields, and
    joined to every row with that id. Edits with a null or unmatched id are ignored.
    """
    sorted_edits = sort_array(
        collect_list(struct("edit_no", "start", "length", "replacement"))
    )
    edits_by_id = edit_log.groupBy(as_column(id_column).alias("id")).agg(
        sorted_edits.alias("edits")
    )
    return unpack_columns(
        balanced_join(
            pack_columns(documents, id=as_column(id_column)),
            edits_by_id,
            ["id"],
            "left",
        ),
        "edits",
    )


def apply_edits(
    indexed_df: DataFrame,
    counter: TokenCounter,
    text: str = "text",
    edits: str = "edits",
) -> DataFrame:
    """Apply each row's ``edits``, update its text, ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    An edit replaces ``length`` code points at ``start`` with ``replacement``. Offsets are zero-based and refer to the
    text after earlier edits; ranges are clamped to its bounds. A null length or replacement is treated as empty.
    Null edits, edits with a null start and edits to a null text are skipped. Trees must have been built with the
    same vocabulary. A tree is rebuilt if it is null or its character count does not match the text.
    """
    packed_df = pack_columns(
        indexed_df,
        text=as_column(text),
        token_tree=col("token_tree"),
        edits=as_column(edits),
    )
    edit_udf = make_text_udf(partial(_edit_texts, counter=counter), _EDITED_TYPE)
    edited_df = with_struct_fields(
        packed_df, edit_udf(make_valid_utf8("text"), "token_tree", "edits")
    )
    return unpack_columns(
        edited_df, "n_tokens", "token_tree", "reencoded_chars", **{text: col("text")}
    )
