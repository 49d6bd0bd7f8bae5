"""A segment tree that sums character and token counts over the spans of a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

Leaf = tuple[int, int]


def _build_tree(leaves: list[int]) -> list[int]:
    level = nodes = leaves
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


@dataclass
class SegmentTree:
    """An array-backed segment tree.

    Node 1 is the root and node i has children 2i and 2i + 1. The second half of each array holds the leaves, some of
    which may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def build(cls, leaves: Sequence[Leaf]) -> SegmentTree:
        """Build a tree from each span's (character count, token count), in text order."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = zip(*leaves, *[(0, 0)] * (capacity - len(leaves)))
        return cls(_build_tree(list(chars)), _build_tree(list(tokens)))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def splice(self, first: int, last: int, leaves: Sequence[Leaf]) -> None:
        """Replace leaves ``first`` to ``last`` (inclusive) and update their ancestors' sums.

        If the new leaves do not fit in that range, the tree is rebuilt from its stored counts.
        """
        free_slots = last + 1 - first - len(leaves)
        if free_slots < 0:
            nodes = list(zip(self.chars, self.tokens))
            spliced = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            rebuilt = SegmentTree.build([leaf for leaf in spliced if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(
            *leaves, *[(0, 0)] * free_slots
        )
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                sums[first : last + 1] = (
                    sums[2 * node] + sums[2 * node + 1]
                    for node in range(first, last + 1)
                )
