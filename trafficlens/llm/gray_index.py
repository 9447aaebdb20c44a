"""A hierarchical index that finds all fingerprints within a few bits of each other.

Fingerprints are sorted by Gray rank, so that neighbours share most of their bits. Runs
of neighbours form the nodes of a level, runs of those the nodes of the level above. A
node keeps the bits that all fingerprints under it share. The search starts with each
group's root against itself and walks down pairs of nodes; on the way it adds up the
differences in shared bits, each bit once, and drops a pair of nodes with all that lies
below it as soon as the sum exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
#: Pairs of nodes looked at together; more are split, so memory stays bounded.
FRONTIER = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the Gray order, where successive codes differ in one bit."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one level: the bits all their fingerprints have set, those any has set, their group and first child."""

    def __init__(self, ones: np.ndarray, any_ones: np.ndarray, group: np.ndarray, first: np.ndarray):
        self.ones, self.shared, self.any_ones = ones, ~(ones ^ any_ones), any_ones
        self.group, self.first = group, first

    def above(self) -> _Level:
        n = len(self.group)
        starts = np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]])
        place = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
        first = np.flatnonzero(place % FANOUT == 0)
        return _Level(np.bitwise_and.reduceat(self.ones, first), np.bitwise_or.reduceat(self.any_ones, first),
                      self.group[first], np.r_[first, n])


def close_pairs(codes: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs of codes in the same group that differ in ``radius`` bits or fewer."""
    codes = codes.astype(np.uint64)
    if not len(codes):
        return
    order = np.lexsort((gray_rank(codes), groups))
    sorted_codes = codes[order]
    levels = [_Level(sorted_codes, sorted_codes, groups[order], np.arange(len(codes) + 1))]
    while len(levels) == 1 or len(np.unique(levels[-1].group)) < len(levels[-1].group):
        levels.append(levels[-1].above())
    top = np.arange(len(levels[-1].group))
    none = np.zeros(len(top), np.uint64)
    todo = [(len(levels) - 1, top, top, none, none.astype(np.int64))]
    while todo:
        depth, left, right, seen, differences = todo.pop()
        node, below = levels[depth], levels[depth - 1]
        n_left = node.first[left + 1] - node.first[left]
        n_right = node.first[right + 1] - node.first[right]
        sizes = n_left * n_right
        if len(left) > 1 and sizes.sum() > FRONTIER:
            half = len(left) // 2
            todo += [(depth, left[s], right[s], seen[s], differences[s]) for s in (slice(half), slice(half, None))]
            continue
        parent = np.repeat(np.arange(len(left)), sizes)
        place = np.arange(len(parent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a = node.first[left][parent] + place // n_right[parent]
        b = node.first[right][parent] + place % n_right[parent]
        keep = a < b if depth == 1 else a <= b
        a, b, parent = a[keep], b[keep], parent[keep]
        both = below.shared[a] & below.shared[b]
        fresh = both & ~seen[parent]
        total = differences[parent] + np.bitwise_count((below.ones[a] ^ below.ones[b]) & fresh)
        near = total <= radius
        if depth == 1:
            if near.any():
                yield order[a[near]], order[b[near]]
        elif near.any():
            todo.append((depth - 1, a[near], b[near], both[near], total[near]))


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the classes of linked items; each label is the smallest item index of its class."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
