"""Working on Arrow batches inside tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tallyboard.functions.names import as_column

MAX_SLICE_BYTES = 2**20


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of at most ``max_bytes``; a longer text is a run of its own."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def make_text_udf(
    compute: Callable[..., pa.Array],
    result: pa.DataType,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Callable[..., Column]:
    """A column function of a text and any further columns that hands ``compute`` one slice of rows at a time."""

    def by_slices(*columns: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[rows] for column in columns))
            for rows in iter_text_slices(columns[0], max_bytes)
        ]
        return pa.chunked_array(parts, result).combine_chunks()

    function = arrow_udf(by_slices, from_arrow_type(result))
    return lambda text, *others: function(as_column(text).cast("string"), *others)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 of all texts, each followed by a space, and the n + 1 offsets that delimit them. Null is empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    spaced = pc.binary_join_element_wise(
        binary, pa.scalar(b"", binary.type), pa.scalar(b" ", binary.type)
    )
    offsets = np.r_[0, np.cumsum(pc.binary_length(spaced).to_numpy())]
    return spaced.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in the half-open ranges: the index of its range, and the number."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (stops - np.cumsum(sizes))[owner]


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut only between runs of equal integer ``keys``, each with the n + 1 offsets that delimit its runs."""
    unfinished = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = np.r_[0, np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1]
        if starts[-1]:
            yield batch.slice(0, starts[-1]), starts
        unfinished = [batch.slice(starts[-1])]
    for batch in unfinished:
        yield batch, np.array([0, len(batch)])
