"""Long texts are processed in slices; verify that results do not depend on the slice size."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.llm.simhash import _compute_fingerprint
from tallyboard.llm.trigrams import _score

WEIGHTS = np.random.default_rng(1).normal(size=(3, 2**16)).astype(np.float32)
texts = st.text("aB é字.\n\t\x1c", max_size=40)


@given(texts, st.integers(1, 4), st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_fingerprint_is_independent_of_slice_size(text, shingle_words, slice_bytes):
    assert _compute_fingerprint(
        text.encode(), shingle_words, slice_bytes
    ) == _compute_fingerprint(text.encode(), shingle_words)


@given(st.lists(st.none() | texts, min_size=1, max_size=4), st.integers(1, 9))
@settings(deadline=None, max_examples=200)
def test_trigram_scores_are_independent_of_slice_size(batch, slice_bytes):
    text_array = pa.array(batch, pa.string())
    expected = [
        scores and pytest.approx(scores)
        for scores in _score(text_array, WEIGHTS).to_pylist()
    ]
    assert _score(text_array, WEIGHTS, slice_bytes).to_pylist() == expected
