"""Near-duplicate embedding detection using cross-polytope LSH for candidates and exact cosine similarity to verify.

1. Deduplicate identical vectors into a single node with a copy count.
2. Hash nodes into multiprobe buckets. Bucket sizes are computed from ids only, so a vector is shuffled only to
   buckets that contain another node.
3. In a large bucket, group the nodes within half the threshold angle of a pivot into a clique. The triangle inequality
   guarantees that all their pairs match, so a dense cluster of near duplicates needs only one comparison per node.
4. Compare the bucket's remaining pairs in tiles of two blocks, which bounds task size while covering every pair.
5. Count a verified pair only in the first bucket that its two nodes share. Tiles can therefore emit a link count and
   a component root per node, and pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyboard.functions.names import as_column
from tallyboard.functions.numbers import or_zero
from tallyboard.llm.batches import expand_ranges, align_batches_to_groups
from tallyboard.llm.columns import PASSTHROUGH_COLUMN, pack_columns, unpack_columns
from tallyboard.llm.components import find_local_component_roots, with_component_ids
from tallyboard.llm.cross_polytope import DEFAULT_AXES, CrossPolytopeHash, unit_rows
from tallyboard.operators.rows import union_by_name
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize

BLOCK_ROWS = 1024

_BUCKET_KEYS = ["bucket", "space"]
_TILE_KEYS = (*_BUCKET_KEYS, "upper", "lower")
_LARGE_BUCKET_THRESHOLD = 8
_ROUNDING_TOLERANCE = 1e-9
_BUCKETS_PER_CHUNK = 512
_SMALL_TILE_ROWS = 12


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _hash_to_buckets(vector: Column, hash_family: CrossPolytopeHash) -> Column:
    width = hash_family.tables * hash_family.probes

    def hash_batch(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), width), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            codes[rows] = hash_family.codes(_to_matrix(vectors.take(rows))).reshape(
                -1, width
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * width, codes.ravel()
        )

    return arrow_udf(hash_batch, "array<long>")(vector)


def _find_bucket_collisions(
    nodes: DataFrame, hash_family: CrossPolytopeHash
) -> DataFrame:
    """Return (``node``, ``bucket``) rows for buckets with multiple nodes, with the bucket size as ``count``."""
    hashed = materialize(
        nodes.select(
            "node",
            "space",
            _hash_to_buckets(col("vector"), hash_family).alias("buckets"),
        )
    )
    entries = hashed.select("node", "space", explode("buckets").alias("bucket"))
    return materialize(
        balanced_join(
            entries,
            entries.groupBy(*_BUCKET_KEYS).count().filter("count > 1"),
            _BUCKET_KEYS,
        )
    )


def _cosine_similarity(one: str, other: str) -> Column:
    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return try_divide(dot(one, other), sqrt(dot(one, one)) * sqrt(dot(other, other)))


def _find_cliques(
    nodes: DataFrame, collisions: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes close to the pivot of their largest bucket, with the pivot's node id as ``clique``."""
    largest_bucket = F.max(struct("count", "bucket"))["bucket"].alias("bucket")
    candidates = materialize(
        nodes.join(
            collisions.filter(col("count") >= _LARGE_BUCKET_THRESHOLD)
            .groupBy("node")
            .agg(largest_bucket),
            "node",
        )
    )
    pivots = candidates.groupBy(*_BUCKET_KEYS).agg(
        min_by(struct("node", "vector"), "digest").alias("pivot")
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2)
    is_near_pivot = _cosine_similarity("vector", "pivot.vector").between(
        cos_half_angle + _ROUNDING_TOLERANCE, 1 + _ROUNDING_TOLERANCE
    )
    members = balanced_join(candidates, pivots, _BUCKET_KEYS).filter(is_near_pivot)
    return materialize(
        members.select("node", col("pivot.node").alias("clique"), "copies")
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    with_sizes = balanced_join(
        cliques,
        cliques.groupBy("clique").agg(F.sum("copies").alias("rows")),
        ["clique"],
    )
    return with_sizes.select(
        "node",
        col("clique").alias("root"),
        (col("rows") - col("copies")).alias("linked"),
    )


def _assign_bucket_blocks(
    collisions: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Build each node's ``route``: the sorted buckets where it has candidate pairs, with its block and partner count.

    In a large bucket, the largest clique gets dedicated trailing blocks. These are compared with all other blocks,
    but never with each other.
    """
    with_cliques = collisions.join(cliques, "node", "left").withColumn(
        "clique", coalesce("clique", "node")
    )
    clique_sizes = with_cliques.groupBy(*_BUCKET_KEYS, "clique").agg(
        count("*").alias("size")
    )
    largest_cliques = clique_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("size", "clique")).alias("main")
    )
    candidates = balanced_join(with_cliques, largest_cliques, _BUCKET_KEYS).filter(
        col("main.size") < col("count")
    )

    reserved_rows = when(col("count") > block_rows, col("main.size")).otherwise(0)
    shared_blocks = ceil((col("count") - reserved_rows) / block_rows)
    reserved_blocks = ceil(reserved_rows / block_rows)
    is_reserved = (reserved_rows > 0) & (col("clique") == col("main.clique"))
    node_hash = xxhash64("node")
    assignment = struct(
        "bucket",
        when(is_reserved, shared_blocks + pmod(node_hash, reserved_blocks))
        .otherwise(pmod(node_hash, shared_blocks))
        .alias("block"),
        when(is_reserved, shared_blocks)
        .otherwise(shared_blocks + reserved_blocks)
        .alias("partners"),
    )
    return candidates.groupBy("node", "clique").agg(
        sort_array(collect_list(assignment)).alias("route")
    )


def _tile_members(routed: DataFrame) -> DataFrame:
    """Explode each node's route into one row per tile, listing the preceding buckets in ``earlier``."""
    return (
        routed.select("*", posexplode("route").alias("turn", "visit"))
        .select(
            "*", "visit.*", F.slice("route.bucket", 1, col("turn")).alias("earlier")
        )
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"upper": least("block", "partner"), "lower": greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, "block", "node", "clique", "copies", "vector", "earlier")
    )


def _shares_earlier_bucket(
    earlier_buckets: pa.Array, upper: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of the (``upper``, ``lower``) row pairs that share an earlier bucket."""
    rows = np.repeat(
        np.arange(len(earlier_buckets)), earlier_buckets.value_lengths().to_numpy()
    )
    chunk_ids, columns = np.divmod(
        np.unique(earlier_buckets.flatten().to_numpy(), return_inverse=True)[1],
        _BUCKETS_PER_CHUNK,
    )
    shares_bucket = np.zeros((len(upper), len(lower)), bool)
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        membership = np.zeros(
            (len(earlier_buckets), columns[in_chunk].max() + 1), np.float32
        )
        membership[rows[in_chunk], columns[in_chunk]] = 1
        shares_bucket |= membership[upper] @ membership[lower].T > 0
    return shares_bucket


def _find_large_tile_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find a tile's similar row pairs with one matrix product, excluding pairs sharing a clique or earlier bucket."""
    block_ids = tile["block"].to_numpy()
    clique_ids = tile["clique"].to_numpy()
    upper, lower = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("upper", "lower")
    )
    vectors = unit_rows(_to_matrix(tile["vector"]))
    is_match = (vectors[upper] @ vectors[lower].T >= threshold) & (
        clique_ids[upper, None] != clique_ids[lower]
    )
    if np.array_equal(upper, lower):
        is_match = np.triu(is_match, 1)
    if is_match.any():
        is_match &= ~_shares_earlier_bucket(tile["earlier"], upper, lower)
    rows, columns = np.nonzero(is_match)
    return upper[rows], lower[columns]


def _buckets_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return whether the two bucket lists overlap in each row. Neither list may contain duplicates."""
    rows = np.concatenate(
        [pc.list_parent_indices(lists).to_numpy() for lists in (left, right)]
    )
    buckets = np.concatenate([lists.flatten().to_numpy() for lists in (left, right)])
    order = np.lexsort((buckets, rows))
    duplicates = order[1:][(np.diff(rows[order]) == 0) & (np.diff(buckets[order]) == 0)]
    return np.bincount(rows[duplicates], minlength=len(left)) > 0


def _find_small_tile_pairs(
    members: pa.RecordBatch, tile_ids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_find_large_tile_pairs`, but vectorized over many small tiles by comparing rows at each offset."""
    block_ids = members["block"].to_numpy()
    clique_ids = members["clique"].to_numpy()
    is_diagonal = members["upper"].to_numpy() == members["lower"].to_numpy()
    vectors = unit_rows(_to_matrix(members["vector"]))
    earlier_buckets = members["earlier"]
    pairs = []
    for offset in range(1, _SMALL_TILE_ROWS):
        rows = np.flatnonzero(tile_ids[:-offset] == tile_ids[offset:])
        rows = rows[
            (clique_ids[rows] != clique_ids[rows + offset])
            & (is_diagonal[rows] | (block_ids[rows] != block_ids[rows + offset]))
        ]
        rows = rows[np.vecdot(vectors[rows], vectors[rows + offset]) >= threshold]
        rows = rows[
            ~_buckets_overlap(
                earlier_buckets.take(rows), earlier_buckets.take(rows + offset)
            )
        ]
        pairs.append((rows, rows + offset))
    return tuple(np.concatenate(pairs, axis=1))


def _summarize_links(
    members: pa.RecordBatch, one: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    """Return each matched ``node`` with its local component ``root`` and its neighbours' total copies as ``linked``."""
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.bincount(one, copies[other], len(nodes)) + np.bincount(
        other, copies[one], len(nodes)
    )
    summary = {
        "node": nodes,
        "root": nodes[find_local_component_roots(len(nodes), one, other)],
        "linked": link_counts.astype(np.int64),
    }
    return pa.record_batch(summary).filter(link_counts > 0)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in align_batches_to_groups(batches, _TILE_KEYS):
        starts, stops = offsets[:-1], offsets[1:]
        is_small = stops - starts <= _SMALL_TILE_ROWS
        dims = batch["vector"].value_lengths().to_numpy()[starts]
        for dim in np.unique(dims[is_small]):
            tile_mask = is_small & (dims == dim)
            tile_ids, rows = expand_ranges(starts[tile_mask], stops[tile_mask])
            members = batch.take(rows)
            yield _summarize_links(
                members, *_find_small_tile_pairs(members, tile_ids, threshold)
            )
        for start, stop in zip(starts[~is_small], stops[~is_small]):
            members = batch.slice(start, stop - start)
            yield _summarize_links(members, *_find_large_tile_pairs(members, threshold))


def _find_similarity_links(
    nodes: DataFrame, hash_family: CrossPolytopeHash, threshold: float, block_rows: int
) -> DataFrame:
    """Return (``node``, ``root``) edges, each with a partial count of the node's matching rows as ``linked``."""
    collisions = _find_bucket_collisions(nodes, hash_family)
    cliques = _find_cliques(nodes, collisions, threshold)
    members = _tile_members(
        nodes.join(_assign_bucket_blocks(collisions, cliques, block_rows), "node")
    )
    tiles = members.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node")
    tile_links = tiles.mapInArrow(
        partial(_verify_tiles, threshold=threshold), "node long, root long, linked long"
    )
    all_links = union_by_name([tile_links, _build_clique_links(cliques)])
    return materialize(
        all_links.groupBy("node", "root").agg(F.sum("linked").alias("linked"))
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    by_digest = rows.filter(col("digest").isNotNull()).groupBy("digest", "space")
    deduplicated = by_digest.agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    probes: int = 3,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
    group_column: str | None = "label",
    keep: Sequence[str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_links`` (direct match count), ``component_id`` (smallest id in the connected component) and ``kept``.

    Two rows match if they have the same ``group_column`` value and dimension, and their double-precision cosine
    similarity is at least ``threshold``. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, closer pairs with higher probability, and identical vectors always.

    A row has no matches if its ``group_column`` value is null, or its vector is null, empty, all zeros or contains a
    null, NaN or infinity. Duplicate rows match each other and are all kept if they have the smallest id. Null ids are
    ignored when choosing a component id; such rows are kept only if every id in the component is null. Empty input
    produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= probes <= DEFAULT_AXES):
        raise ValueError(
            f"threshold must be in (0, 1], recall in (0, 1) and probes from 1 to {DEFAULT_AXES}"
        )
    embedding = as_column(vector)
    group_key = as_column(group_column) if group_column else lit(0)
    digest = struct(
        *(
            xxhash64(lit(half), group_key, embedding).alias(half)
            for half in ("high", "low")
        )
    )
    rows = pack_columns(
        embeddings,
        keep,
        id=as_column(id_column),
        vector=embedding,
        space=xxhash64(group_key, size(embedding)),
        digest=when(group_key.isNotNull() & _is_valid_vector(embedding), digest),
    )
    nodes = _build_nodes(rows)
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    links = _find_similarity_links(
        nodes,
        CrossPolytopeHash.tuned(max_space_size, threshold, recall, probes, seed),
        threshold,
        block_rows,
    )

    degrees = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = with_component_ids(
        nodes.drop("vector").join(degrees, "node", "left"), links.select("node", "root")
    )
    results = balanced_join(
        rows.select(PASSTHROUGH_COLUMN, "id", "digest"), components, ["digest"], "left"
    )
    component_id = coalesce("component_id", "id")
    n_links = or_zero("linked") + or_zero(col("copies") - 1)
    return unpack_columns(
        results,
        n_links=n_links,
        component_id=component_id,
        kept=col("id").eqNullSafe(component_id),
    )
