"""An exact edit-distance join that uses signature blocking to avoid a cross join.

Each string is split into three segments per allowed edit, so edits leave at least two thirds of the segments intact.
A signature hashes the string's length and a subset of its segments. Strings within the allowed distance are guaranteed
to share a signature regardless of their length, and the number of signatures per string is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    from_json,
    length,
    levenshtein,
    lit,
    substr,
    transform,
    xxhash64,
)

from tallyboard.operators.skew import salted_joins

SEGMENTS_PER_EDIT = 3

# Indices of the omitted segments, followed by the cumulative length change after each of them.
Layout = tuple[int, ...]


def _unedited_layouts(distance: int) -> list[Layout]:
    return [
        (*gaps, *[0] * distance)
        for gaps in combinations(range(SEGMENTS_PER_EDIT * distance), distance)
    ]


def _edited_layouts(distance: int) -> list[Layout]:
    """Enumerate every distribution of ``distance`` deletions, substitutions and insertions across the segments."""
    segments = range(SEGMENTS_PER_EDIT * distance)
    layouts = set()
    for edit_positions in combinations_with_replacement(segments, distance):
        gaps = sorted([*dict.fromkeys([*edit_positions, *segments])][:distance])
        for length_deltas in product((-1, 0, 1), repeat=distance):
            shifts = (
                sum(
                    delta
                    for pos, delta in zip(edit_positions, length_deltas)
                    if pos <= gap
                )
                for gap in gaps
            )
            layouts.add((*gaps, *shifts))
    return sorted(layouts)


def _generate_signatures(
    df: DataFrame, distance: int, layouts: Sequence[Layout]
) -> DataFrame:
    """Explode each string into the distinct signatures of the strings it could have been edited from."""
    text = col(*df.columns)
    num_segments = max(SEGMENTS_PER_EDIT * distance, 1)

    def build_signature(layout: Column) -> Column:
        gaps = [
            lit(-1),
            *(layout[index] for index in range(distance)),
            lit(num_segments),
        ]
        shifts = [lit(0), *(layout[distance + index] for index in range(distance))]
        original_length = col("_length") - shifts[-1]
        substrings = []
        for gap, next_gap, shift in zip(gaps, gaps[1:], shifts):
            start, end = (
                floor(original_length * bound / num_segments).cast("int")
                for bound in (gap + 1, next_gap)
            )
            substrings.append(substr(text, start + shift + 1, end - start))
        return xxhash64(original_length, *gaps, *substrings)

    layout_array = from_json(
        lit(str([list(layout) for layout in layouts])), "array<array<int>>"
    )
    signatures = explode(array_distinct(transform(layout_array, build_signature)))
    return df.withColumn("_length", length(text).cast("long")).select(
        text, signatures.alias("signature")
    )


def edit_distance_join(left: DataFrame, right: DataFrame, distance: int) -> DataFrame:
    """Return all pairs of strings within the given Levenshtein ``distance``, with their ``edit_distance``.

    Both inputs are single-column DataFrames of distinct strings. Hot signatures, such as those from a long common
    prefix, are salted across many tasks.
    """
    return (
        candidate_pairs(left, right, distance)
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def candidate_pairs(left: DataFrame, right: DataFrame, distance: int) -> DataFrame:
    """Return one row per pair and shared signature, with its ``edit_distance``, or -1 if above ``distance``."""
    pair_cols = [*left.columns, *right.columns]
    left_sigs_df = _generate_signatures(left, distance, _edited_layouts(distance))
    right_sigs_df = _generate_signatures(right, distance, _unedited_layouts(distance))
    matched_df = salted_joins(left_sigs_df, [right_sigs_df], ["signature"])
    return matched_df.select(
        *pair_cols, levenshtein(*pair_cols, distance).alias("edit_distance")
    )
