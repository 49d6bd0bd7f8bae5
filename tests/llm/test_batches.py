from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.llm.batches import align_batches_to_groups


@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 8))
@settings(deadline=None)
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in align_batches_to_groups(iter(batches), ["key"])
        for start, stop in pairwise(offsets)
    ]
    assert groups == [list(group) for _, group in groupby(keys)]
