"""Sets of word shingles as sorted 64-bit hashes, computed on whole byte buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_ODD = _RANDOM.integers(1, 1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = _ODD[0]
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: A code for every byte of a word, 0 for white space; A to Z count as a to z.
WORD_BYTES = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64)
WORD_BYTES[ord("A") : ord("Z") + 1] = WORD_BYTES[ord("a") : ord("z") + 1]
WORD_BYTES[[*b" \t\n\v\f\r"]] = 0

_powers = {b: np.ones(1, np.uint64) for b in (int(_BASE), int(_INVERSE))}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    known = _powers[int(base)]
    if len(known) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of texts that lie one after another in ``data``, and for each text
    the place of its first word (with the number of all words at the end)."""
    codes = WORD_BYTES[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.add.reduceat(codes * _powers_of(_BASE, len(data)), starts)
    return scramble(sums * _powers_of(_INVERSE, len(data))[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The distinct ``words``-word shingles of each text, sorted. A text with fewer words has one
    shingle, the whole of them; one without words has none."""
    hashes, firsts = word_hashes(data, offsets)
    rows = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rows += hashes[i : i + len(rows)] * _ODD[i + 1]
    rows = scramble(rows)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(rows[a : b - words + 1])
        elif b > a:
            yield scramble(np.array([int((hashes[a:b] * _ODD[1 : b - a + 1]).sum()) ^ (b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
