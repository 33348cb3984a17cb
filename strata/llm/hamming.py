"""A hierarchical index over 64-bit codes in Gray order.

Codes are sorted by Gray rank, which puts codes with common bits side by
side. Eight neighbours share a parent that holds the bits all of them agree
on, eight parents a grandparent, and so on. A node keeps only the bits that
its own parent has not factored out yet, so a search adds up differences on
its way down, compares each bit once and drops a whole group as soon as the
sum exceeds the allowed distance.

Many small sets of codes can lie in one index: each has its own tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
#: Comparisons made at once; bounds the memory of a search.
AT_ONCE = 1 << 20
#: Links found before the known components are brought up to date.
REFRESH = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after joining the components of each ``a[i]`` and ``b[i]``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


class GrayIndex:
    """Trees over ``codes``, one for each run of equal values in ``sets``."""

    def __init__(self, sets: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), sets))
        self.codes = codes[self.order]
        sets = sets[self.order]
        same = np.full(len(codes), ~np.uint64(0))
        levels = [(self.codes, same, np.arange(len(codes)), np.arange(len(codes)) + 1)]
        both, any_ = self.codes, self.codes
        starts = np.arange(len(codes))
        while len(np.flatnonzero(sets[1:] == sets[:-1])):
            fresh = np.r_[True, sets[1:] != sets[:-1]]
            first = np.flatnonzero(fresh)
            place = np.arange(len(sets)) - np.repeat(first, np.diff(np.r_[first, len(sets)]))
            heads = np.flatnonzero(place % FANOUT == 0)
            both, any_ = np.bitwise_and.reduceat(both, heads), np.bitwise_or.reduceat(any_, heads)
            starts, sets = starts[heads], sets[heads]
            levels.append((both, ~(both ^ any_), heads, np.r_[heads[1:], len(place)]))
        self.roots = starts
        self.levels = levels[::-1]  # from the roots to the codes
        self.last = [self._leaf_end(depth) for depth in range(len(self.levels))]

    def _leaf_end(self, depth: int) -> np.ndarray:
        end = self.levels[depth][3]
        for _, _, _, below in self.levels[depth + 1:]:
            end = below[end - 1]
        return end

    def _uniform(self, labels: np.ndarray) -> list[np.ndarray]:
        """Per level the component that a node lies in as a whole, else -1."""
        out = [labels]
        for _, _, heads, _ in self.levels[-2::-1]:
            low, high = np.minimum.reduceat(out[-1], heads), np.maximum.reduceat(out[-1], heads)
            out.append(np.where(low == high, low, -1))
        return out[::-1]

    def components(self, distance: int) -> np.ndarray:
        """For each code, in index order, the first code it is linked with by
        steps of at most ``distance`` bits within its set.

        Groups known to lie in the searcher's own component are skipped, so a
        dense cluster costs far less than all of its pairs.
        """
        labels = np.arange(len(self.codes))
        tree = np.searchsorted(self.roots, labels, side="right") - 1
        near = (np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= distance) & (tree[1:] == tree[:-1])
        labels = merged(labels, np.flatnonzero(near), np.flatnonzero(near) + 1)
        whole = self._uniform(labels)
        found, pending = [], 0
        first = np.zeros(len(labels), np.uint64)
        work = [(0, part, tree[part], first[part]) for part in _parts(np.arange(len(labels)), AT_ONCE)]
        while work:
            depth, who, node, far = work.pop()
            pattern, mask, begin, end = self.levels[depth]
            factored = self.levels[depth - 1][1][self._parent(depth)[node]] if depth else np.uint64(0)
            far = far + np.bitwise_count((self.codes[who] ^ pattern[node]) & mask[node] & ~factored)
            stay = (far <= distance) & (self.last[depth][node] > who + 1) if depth < len(self.levels) - 1 else (
                (far <= distance) & (node > who))
            stay &= whole[depth][node] != labels[who]
            who, node, far = who[stay], node[stay], far[stay]
            if not len(who):
                continue
            if depth == len(self.levels) - 1:
                found.append((who, node))
                pending += len(who)
                if pending >= REFRESH:
                    labels, found, pending = self._joined(labels, found), [], 0
                    whole = self._uniform(labels)
                continue
            size = end[node] - begin[node]
            for part in _split(size, AT_ONCE):
                n = size[part]
                ahead = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                work.append((depth + 1, np.repeat(who[part], n), np.repeat(begin[node[part]], n) + ahead,
                             np.repeat(far[part], n)))
        return self._joined(labels, found)

    def _joined(self, labels: np.ndarray, found: list) -> np.ndarray:
        if not found:
            return labels
        return merged(labels, np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))

    def _parent(self, depth: int) -> np.ndarray:
        if not hasattr(self, "_parents"):
            self._parents = {}
        if depth not in self._parents:
            _, _, begin, end = self.levels[depth - 1]
            self._parents[depth] = np.repeat(np.arange(len(begin)), end - begin)
        return self._parents[depth]


def _parts(items: np.ndarray, most: int) -> Iterator[np.ndarray]:
    for start in range(0, len(items), most):
        yield items[start:start + most]


def _split(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of ``sizes`` that sum up to about ``most`` each."""
    upto = np.cumsum(sizes)
    cuts = np.searchsorted(upto, np.arange(most, upto[-1], most), side="right")
    edges = np.unique(np.r_[0, cuts, len(sizes)])
    for a, b in zip(edges[:-1], edges[1:]):
        yield slice(a, b)
