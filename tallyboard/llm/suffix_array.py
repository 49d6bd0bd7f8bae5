"""A suffix array over one corpus shard, with vectorised multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEPARATOR = 0

_PREFIX_BITS = 63


class Patterns(NamedTuple):
    """A batch of patterns, where pattern i is ``tokens[starts[i] : starts[i] + lengths[i]]``.

    A pattern must not contain ``SEPARATOR`` and must be followed by at least one more token.
    """

    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def heads(self, bits_per_token: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the smallest and largest packed prefix that matches each pattern.

        A packed prefix (head) holds as many leading tokens as fit in one integer at ``bits_per_token`` each. Tokens
        too large for that width are clamped.
        """
        prefix_length = _PREFIX_BITS // bits_per_token
        padded = np.r_[
            np.minimum(self.tokens, (1 << bits_per_token) - 1, dtype=np.int64),
            [SEPARATOR] * prefix_length,
        ]
        packed = np.zeros(len(self.tokens), np.int64)
        for offset in range(prefix_length):
            packed <<= bits_per_token
            packed |= padded[offset : offset + len(packed)]
        packed = packed[self.starts]
        padding_mask = (
            1 << bits_per_token * np.maximum(prefix_length - self.lengths, 0)
        ) - 1
        return packed & ~padding_mask, packed | padding_mask


def run_lengths(tokens: np.ndarray) -> np.ndarray:
    """Return the distance in tokens from each position to the next ``SEPARATOR``."""
    separator_positions = np.flatnonzero(tokens == SEPARATOR)
    return np.repeat(
        separator_positions, np.diff(separator_positions, prepend=-1)
    ) - np.arange(len(tokens))


class SuffixArray(NamedTuple):
    """A suffix array over positive ``tokens``, with suffix start positions sorted in ``order``.

    Each suffix ends at the next ``SEPARATOR``, and ``tokens`` must end with one. ``heads`` holds the packed prefixes,
    aligned with ``order``. The token width, ``bits``, leaves room for a value larger than any token in the array.
    """

    tokens: np.ndarray
    order: np.ndarray
    heads: np.ndarray
    bits: int

    @classmethod
    def build(cls, tokens: np.ndarray) -> SuffixArray:
        """Build the suffix array by sorting on packed prefixes, then resolving ties by prefix doubling."""
        order = np.flatnonzero(tokens != SEPARATOR)
        suffix_lengths = run_lengths(tokens)
        bits_per_token = (int(tokens.max(initial=SEPARATOR)) + 1).bit_length()
        prefixes, _ = Patterns(tokens, order, suffix_lengths[order]).heads(
            bits_per_token
        )
        rank = np.zeros(len(tokens), np.int64)
        tied = np.arange(len(order))
        keys = prefixes
        prefix_length = _PREFIX_BITS // bits_per_token
        while len(tied):
            sort_indices = np.argsort(keys)
            order[tied] = positions = order[tied][sort_indices]
            is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
            rank[positions] = np.maximum.accumulate(tied * is_group_start) + 1
            is_singleton = is_group_start & np.r_[is_group_start[1:], True]
            tied = tied[~is_singleton & (suffix_lengths[positions] >= prefix_length)]
            keys = rank[order[tied]] << 32 | rank[order[tied] + prefix_length]
            prefix_length *= 2
        return cls(tokens, order, np.sort(prefixes), bits_per_token)

    def _shared_length(
        self, positions: np.ndarray, patterns: Patterns, known_lcp: np.ndarray
    ) -> np.ndarray:
        lcp = known_lcp.copy()
        active = np.flatnonzero(lcp < patterns.lengths)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.tokens[positions[active] + offsets]
                == patterns.tokens[patterns.starts[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < patterns.lengths[active]]
        return lcp

    def _search(
        self, patterns: Patterns, past_equals: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary search for each pattern's insertion point.

        Also returns lower bounds on the longest common prefix (LCP) length with the suffix on either side. Packed
        prefixes resolve most patterns; only those whose packed prefix occurs are compared token by token.
        """
        min_prefixes, max_prefixes = patterns.heads(self.bits)
        low = np.searchsorted(self.heads, min_prefixes)
        high = np.searchsorted(self.heads, max_prefixes, side="right")
        lcp_low, lcp_high = np.zeros((2, len(low)), np.int64)
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            positions = self.order[middle]
            tokens = patterns.tokens
            starts = patterns.starts[active]
            lengths = patterns.lengths[active]
            active_patterns = Patterns(tokens, starts, lengths)
            lcp = self._shared_length(
                positions,
                active_patterns,
                np.minimum(lcp_low[active], lcp_high[active]),
            )
            go_right = np.where(
                lcp == lengths,
                past_equals,
                self.tokens[positions + lcp] < tokens[starts + lcp],
            )
            low[active[go_right]], lcp_low[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high

    def longest_matches(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest matching prefix and one position (arbitrary for length 0)."""
        insertion_points, lcp_low, lcp_high = self._search(patterns, past_equals=False)
        # The final separator is a sentinel for the missing neighbour at either end.
        positions = np.r_[self.order, len(self.tokens) - 1]
        lcp_before = self._shared_length(
            positions[insertion_points - 1], patterns, lcp_low
        )
        lcp_after = self._shared_length(positions[insertion_points], patterns, lcp_high)
        return (
            np.maximum(lcp_before, lcp_after),
            positions[insertion_points - (lcp_before > lcp_after)],
        )

    def occurrences(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each pattern, the half-open range of ``order`` containing all its match positions."""
        return (
            self._search(patterns, past_equals=False)[0],
            self._search(patterns, past_equals=True)[0],
        )
