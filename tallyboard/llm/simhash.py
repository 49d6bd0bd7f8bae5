"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``d`` share a variant halfway between them. Each distinct fingerprint
therefore emits all variants within ``ceil(d / 2)`` bits, and the shuffle co-locates equal variants.

At distance 3 that is 2,081 variants per fingerprint, more bytes than the text itself, so they are shuffled in packed
form. A variant's shuffle key is its *cell*, a hash bucket computed by XOR-folding it into a few bits. XOR is linear,
so a whole ball maps to a few dozen cells, and one (cell, fingerprint) row represents all variants of that fingerprint
in that cell. The task that processes the cell unpacks them. Every bit affects the cell, which limits skew even for a
large cluster of similar fingerprints.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyboard.functions.names import ColumnOrName, as_column, quoted
from tallyboard.llm.batches import MAX_SLICE_BYTES, make_text_udf
from tallyboard.llm.columns import PASSTHROUGH_COLUMN, pack_columns, unpack_columns
from tallyboard.llm.components import find_local_component_roots, with_component_ids
from tallyboard.operators.ordering import top_k_per_group
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 6

# The number of cells scales with the corpus so that each cell unpacks to about this many variants.
VARIANTS_PER_CELL = 8_000_000
_MIN_CELL_BITS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_END = re.compile(rb"\s|\Z")


def _compute_fingerprint(
    text: bytes, shingle_words: int, slice_bytes: int = MAX_SLICE_BYTES
) -> int:
    """Compute the SimHash of a text, accumulating bit counts slice by slice.

    Slicing bounds memory use: the words and hash bits of an entire book would take 40 times its size.
    """
    bit_counts, num_shingles, words, start = 0, 0, [], 0
    while start < len(text):
        stop = _WORD_END.search(text, start + slice_bytes).start()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:stop].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles = num_shingles + len(hashes)
        start = stop
    if not num_shingles:
        return _compute_fingerprint(b" ".join(words), len(words)) if words else 0
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. Text shorter than a shingle counts as one shingle.
    Null, empty or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )(as_column(text))


class _HammingBall:
    """The bit-flip masks within a Hamming radius, grouped by the XOR offset they apply to a fingerprint's cell."""

    def __init__(self, radius: int, cell_bits: int):
        bit_combinations = (
            bits
            for distance in range(radius + 1)
            for bits in combinations(range(BITS), distance)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self.shifts = range(0, BITS, cell_bits)
        self.mask = (1 << cell_bits) - 1
        cell_offsets = self._cell_of(flip_masks)
        self.flips = {
            int(offset): flip_masks[cell_offsets == offset]
            for offset in np.unique(cell_offsets)
        }

    def _cell_of(self, values: np.ndarray) -> np.ndarray:
        return reduce(
            np.bitwise_xor, (values >> np.uint64(shift) for shift in self.shifts)
        ) & np.uint64(self.mask)

    def cells(self, fingerprint: Column) -> Column:
        """Return the cells that contain a variant of the fingerprint."""
        chunks = (shiftrightunsigned(fingerprint, shift) for shift in self.shifts)
        base_cell = reduce(lambda acc, chunk: acc.bitwiseXOR(chunk), chunks).bitwiseAND(
            self.mask
        )
        return transform(
            lit(list(self.flips)), lambda offset: base_cell.bitwiseXOR(offset)
        )

    def unpack(
        self, cell: int, fingerprints: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (row indices, flip masks) pairs. Applying each mask to each of its rows gives the cell's variants."""
        cell_offsets = self._cell_of(fingerprints) ^ np.uint64(cell)
        return [
            (np.flatnonzero(cell_offsets == offset), flip_masks)
            for offset, flip_masks in self.flips.items()
        ]


def _find_collisions(
    cell: int,
    fingerprints: np.ndarray,
    build_ball: _HammingBall,
    probe_ball: _HammingBall,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct index pairs of rows that share a variant.

    A pair within distance ``d`` always shares a variant at most ``floor(d / 2)`` bits from one of the two. One such
    row is the variant's anchor, and other rows pair only with it, giving the same connected components as all pairs.
    """
    build_groups = build_ball.unpack(cell, fingerprints)
    build_variants, first_indices = np.unique(
        np.concatenate(
            [
                (fingerprints[rows, None] ^ flip_masks).ravel()
                for rows, flip_masks in build_groups
            ]
        ),
        return_index=True,
    )
    anchors = np.concatenate(
        [np.repeat(rows, len(flip_masks)) for rows, flip_masks in build_groups]
    )[first_indices]

    # Nearly all variants have no match, so prefilter with a sparse bitmap before the binary search.
    bitmap_bits = len(build_variants).bit_length() + 4
    shift = np.uint64(BITS - bitmap_bits)
    bitmap = np.zeros(1 << bitmap_bits, bool)
    bitmap[build_variants * _HASH_MULTIPLIER >> shift] = True

    pairs = []
    for rows, flip_masks in probe_ball.unpack(cell, fingerprints):
        probe_variants = (fingerprints[rows, None] ^ flip_masks).ravel()
        candidates = np.flatnonzero(
            bitmap[(probe_variants * _HASH_MULTIPLIER >> shift).view(np.int64)]
        )
        build_indices = np.minimum(
            np.searchsorted(build_variants, probe_variants[candidates]),
            len(build_variants) - 1,
        )
        is_match = build_variants[build_indices] == probe_variants[candidates]
        pairs.append(
            rows[candidates[is_match] // len(flip_masks)] * len(fingerprints)
            + anchors[build_indices[is_match]]
        )
    return np.divmod(np.unique(np.concatenate(pairs)), len(fingerprints))


def _build_edges(nodes: DataFrame, num_nodes: int, max_distance: int) -> DataFrame:
    """Build edges that give the same connected components as linking all pairs within ``max_distance`` bits."""
    radius = math.ceil(max_distance / 2)
    num_variants = num_nodes * sum(
        math.comb(BITS, distance) for distance in range(radius + 1)
    )
    cell_bits = max(_MIN_CELL_BITS, (num_variants // VARIANTS_PER_CELL).bit_length())
    build_ball = _HammingBall(max_distance // 2, cell_bits)
    probe_ball = _HammingBall(radius, cell_bits)

    def build_cell_edges(cell_rows: pa.Table) -> pa.Table:
        node_ids = np.sort(cell_rows["node"].to_numpy())
        fingerprints = node_ids.view(np.uint64)
        left, right = _find_collisions(
            cell_rows["cell"][0].as_py(), fingerprints, build_ball, probe_ball
        )
        within_distance = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = node_ids[
            find_local_component_roots(
                len(node_ids), left[within_distance], right[within_distance]
            )
        ]
        return pa.table(
            {"node": node_ids[node_ids != roots], "root": roots[node_ids != roots]}
        )

    node_cells = nodes.select(
        "node", explode(probe_ball.cells(col("node"))).alias("cell")
    )
    return (
        node_cells.groupBy("cell")
        .applyInArrow(build_cell_edges, "node long, root long")
        .distinct()
    )


def fingerprint_components(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Map each distinct fingerprint in (``id``, ``fingerprint``) rows to the smallest ID in its connected component.

    Fingerprints are deduplicated before matching, so any number of exact duplicates expands to one Hamming ball.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    distinct_fingerprints = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("id").alias("first_id")
    )
    nodes, metrics = materialize_with_metrics(distinct_fingerprints, count=count("*"))
    components = with_component_ids(
        nodes, _build_edges(nodes, metrics["count"], max_distance)
    )
    return components.select(col("node").alias("fingerprint"), "component_id")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. Texts without words have
    fingerprint 0 and are matched normally. Duplicate rows are preserved, and sharing an ID does not connect documents.
    ``component_id`` is null only if every ID in the component is null. Only the input columns in ``keep`` are passed
    through.
    """
    packed_rows = materialize(
        pack_columns(
            documents,
            keep,
            id=as_column(id_column),
            fingerprint=simhash(text_column, shingle_words),
        )
    )
    with_components = balanced_join(
        packed_rows, fingerprint_components(packed_rows, max_distance), ["fingerprint"]
    )
    return unpack_columns(with_components, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each group found by :func:`group_near_duplicates`.

    Exactly one row per group is kept, even with duplicate rows or IDs. Null IDs sort last. Texts are shuffled once.
    """
    doc_id = as_column(id_column)
    dedup_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(as_column(text_column)).alias("digest"),
    )
    fingerprints = documents.select(
        dedup_key.alias("id"), simhash(text_column, shingle_words).alias("fingerprint")
    )
    canonical_ids = (
        fingerprint_components(fingerprints, max_distance)
        .select(col("component_id").alias("id"))
        .distinct()
    )

    # Match the join key types exactly so the join can reuse the deduplication shuffle.
    packed_rows = pack_columns(
        documents, id=dedup_key.cast(canonical_ids.schema["id"].dataType)
    )
    tiebreaker = (
        col(PASSTHROUGH_COLUMN).withField(quoted(text_column), lit(0)).cast("string")
    )
    deduplicated = top_k_per_group(packed_rows, ["id"], [tiebreaker], 1, "place")
    return unpack_columns(deduplicated.join(canonical_ids, "id"))
