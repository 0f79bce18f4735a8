"""Links between similar sets, found by walking a tree of bitmaps against itself.

Every set is a bitmap of its elements. A node of the tree combines the bitmaps below it with OR
and keeps the range of their sizes, so that the largest overlap possible between any two sets of
two nodes is known before looking at the sets. Only node pairs that could hold a link, and that
aren't joined already, are opened.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 14


class Groups:
    """Union-find whose labels are the smallest member, readable as an array."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b

    def labels(self) -> np.ndarray:
        label = np.array(self.parent)
        while (label != label[label]).any():
            label = label[label]
        return label


def _bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap for each set, and how many of its elements share a bit with another of its own.
    The most frequent elements get bits of their own."""
    lengths = np.array([len(s) for s in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    bits = 64
    while bits < min(len(counts), 8 * int(lengths.max())):
        bits *= 2
    own, rest = bits * 3 // 4, bits - bits * 3 // 4
    place = rank[ids]
    place = np.where(place < own, place, own + place % rest) if len(counts) > bits else place
    owner = np.repeat(np.arange(len(sets)), lengths)
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    np.bitwise_or.at(maps, (owner, place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return maps, lengths - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)


def token_bitmap(elements: np.ndarray) -> np.ndarray:
    """A small bitmap of a set of hashes, with two to four bits for each of its elements."""
    bits = max(64, 1 << (2 * len(elements)).bit_length())
    found = np.zeros(bits // 64, np.uint64)
    place = elements & np.uint64(bits - 1)
    np.bitwise_or.at(found, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return found


def possible_pairs(maps: list[np.ndarray], sizes: np.ndarray, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that join all sets whose bitmaps (see token_bitmap) leave room for a link between them, like
    linked_pairs. Sets that do link are always joined."""
    width = min(map(len, maps))
    # The places of a larger bitmap, halved, are those of a smaller one.
    folded = np.stack([np.bitwise_or.reduce(m.reshape(-1, width)) for m in maps])
    order = np.argsort(sizes, kind="stable")
    folded, sizes = folded[order], np.asarray(sizes)[order]
    excess = sizes - np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
    sides = None if side is None else np.asarray(side)[order]
    return [(order[i], order[j]) for i, j in _walk(folded, sizes, excess, percent, sides, lambda i, j: True)]


def linked_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that join all ``sets`` (sorted arrays) reachable from each other by links.

    Two sets link when 100 * intersection >= percent * union. The result is a spanning forest of
    the links: links between sets that are joined already are left out. With ``side`` (0 or 1 for
    each set) only links between the two sides are looked for. Empty sets link with nothing.
    """
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: (len(sets[i]) * 8 // max(1, len(sets[i]).bit_length()), sets[i][0]))
    if len(order) < 2:
        return []
    sets = [sets[i] for i in order]
    maps, excess = _bitmaps(sets)

    def linked(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common)

    sides = None if side is None else np.asarray(side)[order]
    return [(order[i], order[j]) for i, j in _walk(maps, np.array([len(s) for s in sets]), excess, percent, sides, linked)]


def _walk(maps: np.ndarray, sizes: np.ndarray, excess: np.ndarray, percent: int, side: np.ndarray | None, linked: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Build the tree over bitmaps in the order given, and walk it against itself. Pairs of sets that the
    bitmaps leave room for, and that aren't joined already, are joined if ``linked`` says so."""
    count = len(maps)
    sides = np.zeros(count, np.int64) if side is None else side
    levels = [(maps, sizes, sizes, excess)]
    while len(levels[-1][0]) > 1:
        maps, least, most, excess = levels[-1]
        cuts = np.arange(0, len(maps), FAN_OUT)
        levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts), np.maximum.reduceat(excess, cuts)))

    groups, found = Groups(count), []
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        maps, least, most, excess = levels[level]
        keep = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        cuts = np.arange(0, count, FAN_OUT**level)
        label = groups.labels()
        low, high = np.minimum.reduceat(label, cuts), np.maximum.reduceat(label, cuts)
        keep &= ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        if side is not None:
            left, right = np.minimum.reduceat(sides, cuts), np.maximum.reduceat(sides, cuts)
            keep &= (left[a] != right[b]) | (right[a] != left[b])
        a, b = a[keep], b[keep]
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(excess[a], excess[b])
        possible = (100 + percent) * overlap >= percent * (least[a] + least[b])
        a, b = a[possible], b[possible]
        if level:
            below = len(levels[level - 1][0])
            step = np.arange(FAN_OUT)
            x = (a[:, None, None] * FAN_OUT + step[:, None] + 0 * step).ravel()
            y = (b[:, None, None] * FAN_OUT + step + 0 * step[:, None]).ravel()
            real = (x < below) & (y < below) & (x <= y)
            if len(a):
                near = np.argsort((y - x)[real], kind="stable")[::-1] if level == 1 else slice(None)
                stack.append((level - 1, x[real][near], y[real][near]))
            continue
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            if i == j or groups.find(i) == groups.find(j) or (side is not None and sides[i] == sides[j]):
                continue
            if linked(i, j) and groups.join(i, j):
                found.append((i, j))
    return found
