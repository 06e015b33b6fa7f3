"""Find repeats in the subtree of a word-level suffix tree rooted at a single prefix."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from math import inf


@dataclass
class _Node:
    """Tree node. `first` is its subtree's earliest document, whose suffixes are in `leaves`."""

    depth: int
    first: float = inf
    leaves: list[int] = field(default_factory=list)


def longest_earlier_repeats(
    suffixes: Sequence[bytes], doc_orders: Sequence[int]
) -> list[int]:
    """Return each suffix's longest common prefix (LCP) length with an earlier document's suffix.

    Lengths are in words. The tree is built from the sorted suffixes: the lowest common ancestor of
    adjacent suffixes has a depth equal to their LCP length, so only the path to the latest leaf is
    kept on the stack. Each internal node is a right-maximal repeat. The result for a leaf is the
    depth of its nearest ancestor whose subtree contains an earlier document.
    """
    match_lengths = [0] * len(suffixes)

    def merge_into_parent(child: _Node, parent: _Node) -> None:
        if child.first < parent.first:
            child.first, parent.first = parent.first, child.first
            child.leaves, parent.leaves = parent.leaves, child.leaves
        if child.first == parent.first:
            parent.leaves += child.leaves
            return
        for leaf in child.leaves:
            match_lengths[leaf] = parent.depth

    sorted_suffixes = sorted(
        (suffix.split(), leaf) for leaf, suffix in enumerate(suffixes)
    )
    lcp_lengths = [
        _common_prefix_length(left, right)
        for (left, _), (right, _) in pairwise(sorted_suffixes)
    ]
    stack = [_Node(depth=0)]
    for (words, leaf), depth in zip(sorted_suffixes, [*lcp_lengths, 0]):
        node = _Node(len(words), doc_orders[leaf], [leaf])
        while stack[-1].depth > depth:
            merge_into_parent(node, stack[-1])
            node = stack.pop()
        if stack[-1].depth < depth:
            stack.append(_Node(depth))
        merge_into_parent(node, stack[-1])
    return match_lengths


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
