"""Similar sets found with signature trees.

A tree's leaves hold a few dozen sets, ordered by size.  Each node keeps the
OR of its sets' bitmaps and the range of their sizes.  Two trees are descended
together: a pair of nodes is left out as soon as no set below one can share
enough with any set below the other.  Pairs that remain at the leaves are
compared by bitmap and then in full.
"""

from __future__ import annotations

import numpy as np

LEAF = 64


class Groups:
    """Sets already known to be linked, directly or through others."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        p = self.parent
        while p[i] != i:
            p[i] = p[p[i]]
            i = p[i]
        return int(i)

    def roots(self) -> np.ndarray:
        p = self.parent
        while True:
            up = p[p]
            if np.array_equal(up, p):
                return p
            p[:] = up


def needed_overlap(total_size, percent: int):
    """Least number of shared members for a Jaccard similarity of percent / 100, given both sizes' sum."""
    return -(-percent * total_size // (100 + percent))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted arrays of distinct members."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    shared = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class SignatureTree:
    """Over the sets with these numbers; bitmaps and sizes are those of all sets."""

    def __init__(self, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray):
        self.members = members[np.argsort(sizes[members], kind="stable")]
        n = len(members)
        starts = np.arange(0, n, LEAF)
        size, maps = sizes[self.members], bitmaps[self.members]
        # Members that share a bit with another member of their set aren't told apart by the bitmap.
        hidden = size - np.bitwise_count(maps).sum(axis=1)
        level = (np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(size, starts),
                 np.maximum.reduceat(size, starts), np.maximum.reduceat(hidden, starts))
        self.levels = [level]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, hidden = self.levels[-1]
            pairs = np.arange(0, len(maps), 2)
            self.levels.append((np.bitwise_or.reduceat(maps, pairs), np.minimum.reduceat(least, pairs),
                                np.maximum.reduceat(most, pairs), np.maximum.reduceat(hidden, pairs)))

    def node(self, level: int, i: int):
        maps, least, most, hidden = self.levels[level]
        return maps[i], int(least[i]), int(most[i]), int(hidden[i])

    def below(self, level: int, i: int) -> list[tuple[int, int]]:
        return [(level - 1, j) for j in (2 * i, 2 * i + 1) if j < len(self.levels[level - 1][0])]

    def leaf(self, i: int) -> np.ndarray:
        return self.members[i * LEAF:(i + 1) * LEAF]


def _can_share(a, b, percent: int) -> bool:
    """Whether any set below node a may reach the similarity with any below node b."""
    (maps_a, least_a, most_a, hidden_a), (maps_b, least_b, most_b, hidden_b) = a, b
    if 100 * most_a < percent * least_b or 100 * most_b < percent * least_a:
        return False
    most = int(np.bitwise_count(maps_a & maps_b).sum()) + min(hidden_a, hidden_b)
    return most >= needed_overlap(least_a + least_b, percent)


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (numbers of two sets) that connect all that the similarity links, with no link to spare.

    side: with only one value, all pairs count; with 0 and 1, only pairs
    between the two sides.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    width = 1 << max(9, min(13, int(8 * max(sizes.mean(), 1)).bit_length()))
    bitmaps = np.zeros((len(sets), width // 64), dtype=np.uint64)
    for i, s in enumerate(sets):
        bit = np.unique(s & np.uint64(width - 1))
        np.bitwise_or.at(bitmaps[i], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    trees = [SignatureTree(np.flatnonzero(side == v), bitmaps, sizes) for v in np.unique(side)]
    one, other = trees[0], trees[-1]
    groups, found = Groups(len(sets)), []
    todo = [((len(one.levels) - 1, 0), (len(other.levels) - 1, 0))]
    while todo:
        a, b = todo.pop()
        if not _can_share(one.node(*a), other.node(*b), percent):
            continue
        if a[0] or b[0]:
            split = a[0] >= b[0]
            pairs = [(x, b) for x in one.below(*a)] if split else [(a, x) for x in other.below(*b)]
            if one is other:  # each unordered pair of nodes once
                span = lambda x: (x[1] << x[0], (x[1] + 1) << x[0])
                pairs = [(x, y) for x, y in pairs if span(x)[0] < span(y)[1]]
            todo += pairs
            continue
        left, right = one.leaf(a[1]), other.leaf(b[1])
        roots = groups.roots()
        apart = roots[left][:, None] != roots[right][None, :]
        if one is other and a[1] == b[1]:
            apart &= np.triu(np.ones_like(apart), 1)
        if not apart.any():
            continue
        i, j = np.nonzero(apart)
        i, j = left[i], right[j]
        differ = np.bitwise_count(bitmaps[i] ^ bitmaps[j]).sum(axis=1).astype(np.int64)
        total = sizes[i] + sizes[j]
        near = differ <= total - 2 * needed_overlap(total, percent)
        for x, y in zip(i[near].tolist(), j[near].tolist()):
            p, q = groups.find(x), groups.find(y)
            if p != q and similar(sets[x], sets[y], percent):
                groups.parent[max(p, q)] = min(p, q)
                found.append((x, y))
    return found
