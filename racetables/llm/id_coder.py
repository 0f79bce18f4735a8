"""A range coder for token ids that predicts each id from the ids before it.

A block is cut into lanes of equal length that are coded side by side, so that every step works on
arrays. All lanes share one model, which starts anew in each block and learns from every step:

- order 2 and order 1: the id that followed the last two ids, or the last one, most recently, with
  a count of how often that held;
- order 0: how often each id has occurred.

The coder's range is shared out among the three by how often each has been right at the same
counts. An id takes the share of the highest order that predicts it; within the share of order 0
it gets a part as large as its frequency. A block starts with a header (see HEADER) that holds the
checksum of the ids, and can be read without any other block.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

#: Magic, ids in the block, lanes, steps, size of the vocabulary, CRC-32 of the ids.
HEADER = struct.Struct("<4sIIIII")
MAGIC = b"IDC2"
STEPS, LANES = 512, 4096
BLOCK_IDS = STEPS * LANES
RELEARN = 16
U = np.uint64
SHARE_BITS, MIX = 20, 256
TOTAL_BITS = U(SHARE_BITS + 8)
TOP, BOTTOM = U(1 << 48), U(1 << 32)
CONTEXTS = 1 << 18


def _choose(first: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
    """np.where for integers, without branches: several times faster on masks without a pattern."""
    return b + first * (a - b)


class _Model:
    """What both directions know before each step."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.counts = np.ones(vocabulary, np.int64)
        #: For each context the id that followed it, times 8, plus how sure that is (0 to 7).
        self.after1, self.after2 = np.zeros(vocabulary, np.int32), np.zeros(CONTEXTS, np.int32)
        #: How often orders 0, 1 and 2 were right, by how sure both guesses are and if they agree.
        self.right = np.ones((3, 128))
        self.last = self.before = np.zeros(lanes, np.int64)
        self.seen: list[np.ndarray] = []
        self._share()

    def _share(self) -> None:
        ends = np.cumsum(self.counts)
        spare = (1 << SHARE_BITS) - len(ends)
        self.bounds = np.concatenate([[0], ends * spare // ends[-1] + np.arange(1, len(ends) + 1)])
        self.holder = None  # the id that holds each place; only the decoder asks for it

    def predict(self) -> None:
        self.context = (self.before * 40503 + self.last * 30011) & (CONTEXTS - 1)
        self.known1, self.known2 = self.after1.take(self.last, mode="clip"), self.after2.take(self.context, mode="clip")
        self.guess1, self.guess2 = self.known1 >> 3, self.known2 >> 3
        self.state = ((self.known2 & 7) << 3) + (self.known1 & 7) + ((self.guess1 == self.guess2) * np.int64(64))
        part = 1 + (self.right[1:] * (MIX - 3) / self.right.sum(axis=0)).astype(np.int64)
        self.part2, self.guessed = part[1].take(self.state, mode="clip"), part.sum(axis=0).take(self.state, mode="clip")

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each id starts, and how wide it is."""
        self.hit1, self.hit2 = ids == self.guess1, ids == self.guess2
        start = _choose(self.hit2, 0, self.part2) << SHARE_BITS
        width = _choose(self.hit2, self.part2, self.guessed - self.part2) << SHARE_BITS
        rest = np.flatnonzero(~(self.hit1 | self.hit2))
        others, guessed = ids.take(rest), self.guessed.take(rest)
        low = self.bounds.take(others)
        start[rest] = (guessed << SHARE_BITS) + (MIX - guessed) * low
        width[rest] = (MIX - guessed) * (self.bounds.take(others + 1) - low)
        return start, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the places ``at``."""
        part = at >> SHARE_BITS
        ids = _choose(part < self.part2, self.guess2, self.guess1).astype(np.int64)
        rest = np.flatnonzero(part >= self.guessed)
        if self.holder is None:
            self.holder = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.bounds))
        guessed = self.guessed.take(rest)
        # Both sides have so few bits that the division is exact in floating point, and faster.
        ids[rest] = self.holder.take(((at.take(rest) - (guessed << SHARE_BITS)) / (MIX - guessed)).astype(np.int64))
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that ``interval`` was last asked for."""
        self.right += np.bincount(self.state + 128 * _choose(self.hit2, 2, self.hit1.astype(np.int64)), minlength=384).reshape(3, 128)
        fresh = ids.astype(np.int32) << 3
        for after, where, known, hit in ((self.after1, self.last, self.known1, self.hit1), (self.after2, self.context, self.known2, self.hit2)):
            sure = known & 7
            missed = _choose(sure > 1, known - sure + (sure >> 1), fresh)
            after[where] = _choose(hit, known + (sure < 7), missed)
        self.before, self.last = self.last, ids
        self.seen.append(ids)
        if len(self.seen) == RELEARN:
            self.counts += 32 * np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            self.seen = []
            self._share()


def _settle(low: np.ndarray, width: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shift out the top 16 bits of lanes where they are final, and give those lanes and bits.
    Ranges that got too narrow across a border are cut at it first."""
    ready = np.flatnonzero(((low ^ (low + width)) < TOP) | (width < BOTTOM))
    while len(ready):
        start, size = low.take(ready), width.take(ready)
        size = np.where((start ^ (start + size)) < TOP, size, (~start + U(1)) & (BOTTOM - U(1)))
        yield ready, start >> U(48)
        start <<= U(16)
        size <<= U(16)
        low[ready], width[ready] = start, size
        ready = ready[((start ^ (start + size)) < TOP) | (size < BOTTOM)]


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code up to BLOCK_IDS ids, each below ``vocabulary``."""
    lanes = max(1, -(-len(ids) // STEPS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
    lane, word = [], []
    for row in grid:
        model.predict()
        start, share = model.interval(row)
        width >>= TOTAL_BITS
        low += start.astype(U) * width
        width *= share.astype(U)
        for ready, bits in _settle(low, width):
            lane.append(ready)
            word.append(bits)
        model.learn(row)
    for shift in (48, 32, 16, 0):
        lane.append(np.arange(lanes))
        word.append((low >> U(shift)) & U(0xFFFF))
    lane, word = np.concatenate(lane).astype(np.uint16), np.concatenate(word).astype("<u2")
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    header = HEADER.pack(MAGIC, len(ids), lanes, steps, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()))
    return header + sizes.tobytes() + word[np.argsort(lane, kind="stable")].tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block. Raises ValueError if it isn't one or is damaged."""
    try:
        magic, count, lanes, steps, vocabulary, crc = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        sizes = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
        words = np.frombuffer(data, "<u2", offset=HEADER.size + 4 * lanes).astype(U)
        if sizes.sum() != len(words):
            raise ValueError("a block of token ids is cut off")
    except struct.error as error:
        raise ValueError("not a block of token ids") from error
    at, words = np.cumsum(sizes) - sizes, np.concatenate([words, np.zeros(4, U)])
    last = len(words) - 1
    code = np.zeros(lanes, U)
    for _ in range(4):
        code = (code << U(16)) | words[np.minimum(at, last)]
        at += 1
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
    grid = np.zeros((steps, lanes), np.int64)
    for row in grid:
        model.predict()
        width >>= TOTAL_BITS
        place = np.minimum((code - low) // np.maximum(width, U(1)), (U(1) << TOTAL_BITS) - U(1))
        row[:] = model.find(place.astype(np.int64))
        start, share = model.interval(row)
        low += start.astype(U) * width
        width *= share.astype(U)
        for ready, _ in _settle(low, width):
            code[ready] = (code[ready] << U(16)) | words[np.minimum(at[ready], last)]
            at[ready] += 1
        model.learn(row)
    ids = grid.T.reshape(-1)[:count].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
        raise ValueError("the checksum of a block of token ids doesn't match")
    return ids
