"""Language identification using naive Bayes over the byte trigrams of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from tallyboard.functions.names import ColumnOrName, as_column
from tallyboard.llm.batches import (
    MAX_SLICE_BYTES,
    concat_utf8,
    make_text_udf,
    iter_text_slices,
)
from tallyboard.llm.sampling import sample_per_label

UNDETERMINED = "und"

# Together these limits cap the model size at 64 MB, since it is sent to every executor.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS = bytes(
    code if code > 127 else ord(chr(code).lower()) * chr(code).isalpha()
    for code in range(256)
)

# Probability mass reserved for out-of-language trigrams, such as those in names, code and quotations.
_SMOOTHING_WEIGHT = 0.1


def language_code(tag: ColumnOrName) -> Column:
    """Extract the lowercase primary language subtag, such as ``pt`` for ``pt-BR``, or null if the tag is blank."""
    return nullif(lower(regexp_extract(as_column(tag), r"[^\s_,;-]+", 0)), lit(""))


def _hash_trigrams(
    texts: pa.Array, slice_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the trigrams centered on each letter, and the n + 1 offsets delimiting the texts.

    Processes ``slice_bytes`` of text at a time, since hashing a whole document takes 25 times its size in memory.
    """
    data, offsets = concat_utf8(texts)
    padded = np.frombuffer(b"\0" + data.translate(_LETTERS), np.uint8)
    for start in range(0, len(data), slice_bytes):
        letters = padded[start : start + slice_bytes + 2].astype(np.uint32)
        center_indices = np.flatnonzero(letters[1:-1])
        trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[
            center_indices
        ]
        buckets = (trigrams * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)).astype(
            np.intp
        )
        yield buckets, np.searchsorted(center_indices, offsets - start)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        labels = batch_slice["language"].dictionary_encode()
        for buckets, offsets in _hash_trigrams(batch_slice["text"]):
            counts = np.bincount(
                np.repeat(labels.indices.to_numpy(), np.diff(offsets)) * _BUCKETS
                + buckets
            )
            keys = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": labels.dictionary.take(keys // _BUCKETS),
                    "bucket": keys % _BUCKETS,
                    "count": counts[keys],
                }
            )


def _score(
    texts: pa.Array, weights: np.ndarray, slice_bytes: int = MAX_SLICE_BYTES
) -> pa.Array:
    scores = np.zeros((len(texts), len(weights) + 1))
    has_letters = np.zeros(len(texts), bool)
    for buckets, offsets in _hash_trigrams(texts, slice_bytes):
        in_slice = np.diff(offsets) > 0
        has_letters |= in_slice
        for language, log_ratios in enumerate(weights):
            scores[in_slice, language] += np.add.reduceat(
                log_ratios[buckets], offsets[:-1][in_slice], dtype=np.float64
            )
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    probabilities = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * probabilities.shape[1]
    return pa.ListArray.from_arrays(
        row_offsets, probabilities.ravel(), mask=pa.array(~has_letters)
    )


@dataclass(frozen=True, eq=False)
class TrigramModel:
    """Naive Bayes language classifier over hashed byte trigrams.

    ``languages`` ends with ``und``, the baseline with a uniform trigram distribution. ``weights`` has one row for
    each other language, holding each bucket's log-likelihood ratio against ``und``.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def likelihoods(self, text: ColumnOrName) -> Column:
        """Return the full text's likelihood per language, normalized to sum to 1; null if it is null or has no letters."""
        return make_text_udf(
            partial(_score, weights=self.weights), pa.list_(pa.float64())
        )(as_column(text))


def fit_trigram_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 2000,
) -> TrigramModel:
    """Fit a model on at most ``rows_per_language`` distinct texts per language, counting trigrams on the executors.

    Rows with a missing text or label are ignored. Empty input produces a model containing only ``und``.
    """
    examples = labelled_df.select(
        language_code(label).alias("language"), as_column(text).alias("text")
    )
    sample = sample_per_label(
        examples.filter(col("language") != UNDETERMINED), "language", rows_per_language
    )
    partial_counts = sample.mapInArrow(
        _count_trigrams, "language string, bucket long, count long"
    )
    total_counts = partial_counts.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )
    profiles = total_counts.groupBy("language").agg(
        collect_list(struct("bucket", "count")).alias("seen")
    )
    table = profiles.orderBy("language").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} names more than {MAX_LANGUAGES} languages")

    frequencies = np.zeros((len(table), _BUCKETS), np.float32)
    for language_frequencies, bucket_counts in zip(frequencies, table["seen"]):
        buckets, counts = (field.to_numpy() for field in bucket_counts.values.flatten())
        language_frequencies[buckets] = counts / counts.sum()
    # Each letter appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
    weights = (
        np.log((1 - _SMOOTHING_WEIGHT) * frequencies * _BUCKETS + _SMOOTHING_WEIGHT) / 3
    )
    return TrigramModel((*table["language"].to_pylist(), UNDETERMINED), weights)
