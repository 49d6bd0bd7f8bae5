"""Detect benchmark contamination in a training corpus with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches it for
every suffix of every benchmark item. This gives each suffix's longest exact match. For matches that meet the minimum
length, the same array lists all occurrences. Documents never span shards, so the corpus is read once with no shuffle.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Words are
compared exactly, not by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyboard.functions.names import as_column
from tallyboard.llm.batches import (
    expand_ranges,
    concat_utf8,
    make_text_udf,
    iter_text_slices,
)
from tallyboard.llm.columns import pack_columns, unpack_columns, with_struct_fields
from tallyboard.llm.suffix_array import SEPARATOR, Patterns, SuffixArray, run_lengths
from tallyboard.operators.rows import union_by_name
from tallyboard.scratch import materialize

WINDOW_WORDS = 10

# Bytes of text per suffix array. Building the array takes about 15 times as much memory.
SHARD_BYTES = 4 * 2**20

# Bytes of benchmark text per broadcast. Larger benchmarks are split into blocks, with one corpus pass per block.
BLOCK_BYTES = 16 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD_BYTE_MASK = bytes(code not in _SEPARATORS for code in range(256))
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "longest": pa.int64(),
    }
)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of words and the n + 1 offsets that delimit each text."""
    data, text_offsets = concat_utf8(texts)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(_WORD_BYTE_MASK), bool), prepend=False)
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    word_bytes = data.translate(None, _SEPARATORS).lower()
    buffers = [
        None,
        pa.py_buffer(np.r_[0, np.cumsum(stops - starts)]),
        pa.py_buffer(word_bytes),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, text_offsets)


def _encode_words(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as token IDs with a separator after each text, and return them with the updated offsets.

    Out-of-vocabulary words cannot match any benchmark item, so they are also encoded as separators.
    """
    token_ids = pc.index_in(words, vocabulary).fill_null(SEPARATOR - 1).to_numpy() + 1
    return np.insert(token_ids, offsets[1:], SEPARATOR), offsets + np.arange(
        len(offsets)
    )


def _locate_positions(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each token position to its text index and its word offset within that text."""
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    return text_idx, positions - offsets[text_idx]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Compute the benchmark's size, then broadcast its suffixes in blocks of about ``block_bytes`` of text."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        table = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        words, offsets = _split_words(table["text"].combine_chunks())
        vocabulary = words.unique()
        tokens, offsets = _encode_words(words, offsets, vocabulary)
        index = SuffixArray.build(tokens)
        # Searching in sorted order improves memory locality in each shard's suffix array.
        starts = index.order
        item_idx, word_offsets = _locate_positions(starts, offsets)
        yield benchmark.sparkSession.sparkContext.broadcast(
            {
                "vocabulary": vocabulary,
                "item_ids": table["item_id"].combine_chunks().cast(pa.string()),
                "suffixes": (tokens, starts, run_lengths(tokens)[starts]),
                "index": tuple(index),
                "item": item_idx,
                "item_word": word_offsets,
            }
        )


def _index_shard(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[SuffixArray, np.ndarray]:
    tokens, offsets = _encode_words(*_split_words(texts), vocabulary)
    return SuffixArray.build(tokens), offsets


def _lists(parent_indices: np.ndarray, num_lists: int, values: pa.Array) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists. The values must be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, earlier_spans: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Merge the shard's position ranges with ``earlier_spans`` into disjoint word spans for each text."""
    base = offsets[pc.list_parent_indices(earlier_spans).to_numpy()]
    flat_spans = earlier_spans.flatten()
    start_counts = np.bincount(
        np.r_[starts, base + flat_spans.field("start").to_numpy()],
        minlength=offsets[-1],
    )
    stop_counts = np.bincount(
        np.r_[stops, base + flat_spans.field("stop").to_numpy()], minlength=offsets[-1]
    )
    text_idx, bounds = _locate_positions(
        np.flatnonzero(
            np.diff(np.cumsum(start_counts - stop_counts) > 0, prepend=False)
        ),
        offsets,
    )
    return _lists(
        text_idx[::2],
        len(earlier_spans),
        pa.StructArray.from_arrays(
            [bounds[::2], bounds[1::2]], fields=list(_SPAN_TYPE)
        ),
    )


def _longest_match_per_text(
    shard: SuffixArray, match_starts: np.ndarray, offsets: np.ndarray, benchmark: dict
) -> np.ndarray:
    """Return the word count of each text's longest exact match with a single item, starting at ``match_starts``."""
    suffixes = Patterns(
        shard.tokens, match_starts, run_lengths(shard.tokens)[match_starts]
    )
    lengths, _ = SuffixArray(*benchmark["index"]).longest_matches(suffixes)
    max_lengths = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_lengths, _locate_positions(match_starts, offsets)[0], lengths)
    return max_lengths


def _search_shard(
    texts: pa.Array, earlier_spans: pa.Array, block: Broadcast, window_words: int
) -> pa.Array:
    benchmark = block.value
    suffixes = Patterns(*benchmark["suffixes"])
    index, offsets = _index_shard(texts, benchmark["vocabulary"])
    match_lengths, _ = index.longest_matches(suffixes)
    min_lengths = np.where(
        benchmark["item_word"] == 0,
        np.minimum(suffixes.lengths, window_words),
        window_words,
    )
    matched = np.flatnonzero(match_lengths >= min_lengths)

    # Identical windows share a suffix array range. Deduplicate the ranges to avoid redundant work on repetitive text.
    ranges = index.occurrences(
        Patterns(suffixes.tokens, suffixes.starts[matched], min_lengths[matched])
    )
    windows, suffix_to_window = np.unique(
        np.column_stack([*ranges, min_lengths[matched]]), axis=0, return_inverse=True
    )
    window_idx, suffix_ranks = expand_ranges(windows[:, 0], windows[:, 1])
    positions = index.order[suffix_ranks]
    spans = _merge_spans(
        positions, positions + windows[window_idx, 2], earlier_spans, offsets
    )

    text_idx, window_idx = _distinct_pairs(
        _locate_positions(positions, offsets)[0], window_idx
    )
    item_windows, item_idx = _distinct_pairs(
        suffix_to_window.ravel(), benchmark["item"][matched]
    )
    text_rows, item_rows = expand_ranges(
        np.searchsorted(item_windows, window_idx),
        np.searchsorted(item_windows, window_idx, "right"),
    )
    text_idx, item_idx = _distinct_pairs(text_idx[text_rows], item_idx[item_rows])
    item_ids = _lists(text_idx, len(texts), benchmark["item_ids"].take(item_idx))
    result_arrays = [
        np.diff(offsets) - 1,
        spans,
        item_ids,
        _longest_match_per_text(index, positions, offsets, benchmark),
    ]
    return pa.StructArray.from_arrays(result_arrays, fields=list(_MATCH_RESULT_TYPE))


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``,
    ``spans`` (zero-based, half-open word ranges covered by matching windows), ``n_hit`` (number of words in those
    spans), ``longest_match`` (most consecutive words matching a single item, or 0), ``item_ids`` (distinct IDs as
    sorted strings) and ``contaminated``. Shard and block sizes do not affect the result.

    Null and empty texts have no words in either input, and an empty benchmark flags no documents. Long texts are not
    truncated, and duplicate documents each get a result. Items with the same ID count as one, as do those with a
    null ID.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    empty_spans = array().cast("array<struct<start:long,stop:long>>")
    empty_items = array().cast("array<string>")
    marked_df = pack_columns(
        documents,
        text=as_column(text),
        spans=empty_spans,
        items=empty_items,
        longest_match=lit(0),
    )
    for block_idx, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        search_udf = make_text_udf(
            partial(_search_shard, block=block, window_words=window_words),
            _MATCH_RESULT_TYPE,
            shard_bytes,
        )
        marked_df = with_struct_fields(
            materialize(marked_df) if block_idx else marked_df,
            search_udf("text", "spans"),
        ).withColumns(
            {
                "items": array_union("items", "item_ids"),
                "longest_match": greatest("longest_match", "longest"),
            }
        )
    summary_columns = {
        "n_hit": aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ),
        "item_ids": array_sort("items"),
        "contaminated": size("spans") > 0,
    }
    return unpack_columns(
        marked_df, "n_words", "spans", "longest_match", **summary_columns
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`mark_contamination`, preserving the input columns."""
    marked_df = mark_contamination(
        pack_columns(documents, text=as_column(text)), benchmark, window_words
    )
    return unpack_columns(marked_df.filter(~col("contaminated")))


def _find_longest_matches_in_partition(
    batches: Iterator[pa.RecordBatch], block: Broadcast, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row whenever a suffix has a longer match in a shard than in the partition's earlier shards."""
    benchmark = block.value
    suffixes = Patterns(*benchmark["suffixes"])
    max_lengths = np.zeros(len(suffixes.starts), np.int64)
    for shard in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], shard_bytes)
    ):
        index, offsets = _index_shard(shard["text"], benchmark["vocabulary"])
        match_lengths, positions = index.longest_matches(suffixes)
        improved = np.flatnonzero(match_lengths > max_lengths)
        max_lengths[improved] = match_lengths[improved]
        text_idx, word_offsets = _locate_positions(positions[improved], offsets)
        yield pa.record_batch(
            {
                "item_id": benchmark["item_ids"].take(benchmark["item"][improved]),
                "item_word": benchmark["item_word"][improved],
                "match_words": match_lengths[improved],
                "doc_word": word_offsets,
                "doc_id": shard["doc_id"].take(text_idx),
            }
        )


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact match in the corpus for each suffix of each benchmark item.

    A suffix starts at word ``item_word`` of ``item_id``. Its first ``match_words`` words occur at word ``doc_word``
    of ``doc_id``; ties are broken arbitrarily. Suffixes whose first word is not in the corpus are omitted.
    """
    corpus_df = documents.select(
        as_column(id_column).alias("doc_id"), as_column(text).alias("text")
    )
    schema = StructType.fromDDL(
        "item_id string, item_word long, match_words long, doc_word long"
    )
    schema.add("doc_id", corpus_df.schema["doc_id"].dataType)
    matches_df = union_by_name(
        corpus_df.mapInArrow(
            partial(
                _find_longest_matches_in_partition, block=block, shard_bytes=shard_bytes
            ),
            schema,
        )
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    best_match = F.max(struct("match_words", "doc_id", "doc_word")).alias("best")
    return (
        matches_df.groupBy("item_id", "item_word")
        .agg(best_match)
        .select("item_id", "item_word", "best.*")
    )
