"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct piece once.

Natural text repeats its words, and a byte-level BPE tokenizer never merges across the border
between a word and the space before the next one. Whole texts are therefore cut at such borders
(which leaves the ids exactly as they are), every distinct piece is encoded by the library once
per worker, and the ids of a text are gathered from the pieces' ids. Borders are found on the bytes of
many texts at once, and Arrow tells which of their pieces are the same.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from racetables.llm.columns import buffers

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The same beyond ASCII, as code points.
WIDE_SPACE = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 700_000

#: A piece without white space, but for a blank before it.
PLAIN = re.compile(f" ?[^{SPACE}]+")

#: A word of Latin or Cyrillic letters, which byte-level pre-tokenizers never split.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481"
WORD = f"^ ?[{LETTERS}]+$"
PART_OF_WORD = re.compile(f" ?[{LETTERS}]*")
WORDS_AT_ONCE = 500

#: Marks that often follow a word. Cutting before them lets "word", "word," and "word." share their ids.
MARKS = b"!\"'),.:;?"
BEFORE_MARK = re.compile(f"[{LETTERS}][{MARKS.decode()}]")


def _white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    space = (data == 32) | (data - np.uint8(9) < 5)
    first = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) < 3))
    if len(first):
        one, two, three = (data.take(first + k, mode="clip").astype(np.int32) for k in range(3))
        long = one > 0xC2
        point = np.where(long, (one & 15) << 12 | (two & 63) << 6 | three & 63, two)
        found = np.isin(point, WIDE_SPACE)
        space[first[found]] = space[first[found] + 1] = space[first[found & long] + 2] = True
    return space


def piece_starts(data: np.ndarray, offsets: np.ndarray, marks: bool) -> np.ndarray:
    """Where a token must start in UTF-8 texts that lie one after another from ``offsets`` on: at each text, at
    white space, after a line feed between two words and, with ``marks``, at a mark after a letter."""
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    space = _white_space(data)
    starts = first[:-1] | space
    starts[1:] &= first[1:-1] | ~space[:-1]
    feeds = np.flatnonzero(starts & (data == 10)) + 1
    feeds = feeds[feeds < len(data)]
    starts[feeds[~space[feeds]]] = True
    if marks:
        letter = (data | 32) - np.uint8(97) < 26
        # Two bytes from U+0100 to U+023F or from U+0400 to U+047F are always a letter.
        letter[1:] |= ((data - np.uint8(0xC4) < 5) | (data - np.uint8(0xD0) < 2))[:-1]
        mark = np.zeros(256, bool)
        mark[list(MARKS)] = True
        after = np.flatnonzero(letter[:-1] & ~letter[1:] & ~space[1:]) + 1
        starts[after[mark[data[after]]]] = True
    return np.flatnonzero(starts)


class _Codes(dict):
    """Numbers pieces in the order they are first seen; ``new`` holds those not encoded yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        self.new.append(piece)
        return code


class CachedEncoder:
    """Encodes texts by cutting them into pieces and encoding each distinct piece once."""

    def __init__(self, cached_pieces: int = CACHED_PIECES) -> None:
        self.cached_pieces = cached_pieces
        self._reset()

    def pieces(self, text: str) -> list[str]:
        """Cuts ``text`` where a token must start."""
        raise NotImplementedError

    def encode_pieces(self, new: list[str]) -> list[list[int]]:
        """The ids of each piece."""
        raise NotImplementedError

    def _reset(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def ids_of_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each has."""
        lists = self.encode_pieces(new)
        return np.fromiter(chain.from_iterable(lists), np.uint32), np.array([len(x) for x in lists], np.int64)

    def _encode_new(self) -> None:
        new, self.codes.new = self.codes.new, []
        flat, lengths = self.ids_of_pieces(new)
        used = int(self.ends[-1])
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(max(len(flat), used) + len(flat), np.uint32)])
        self.ids[used : used + len(flat)] = flat
        self.ends = np.concatenate([self.ends, used + np.cumsum(lengths)])

    def look_up(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces of the texts, and how many come before each text and in all."""
        look_up, codes = self.codes.__getitem__, []
        counts = np.zeros(len(texts) + 1, np.int64)
        for k, text in enumerate(texts):
            if text:
                codes.extend(map(look_up, self.pieces(text)))
            counts[k + 1] = len(codes)
        return np.array(codes, np.int64), counts

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and where each text's ids end. Null is empty."""
        if len(self.codes) > self.cached_pieces:
            self._reset()
        code, counts = self.look_up(texts)
        if self.codes.new:
            self._encode_new()
        lengths = self.ends[code + 1] - self.ends[code]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(ends[-1]) + np.repeat(self.ends[code] - ends[:-1], lengths)
        return self.ids[places], ends[counts[1:]]


class TextEncoder(CachedEncoder):
    """Encodes texts with the tokenizer stored at ``path`` exactly as its library does with
    ``add_special_tokens=False``: none are added, those written out in a text count as such."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

        super().__init__(cached_pieces)
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        self.line_feed = self._ids("\n")
        self.cuts = (
            spec.get("normalizer") is None and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space", True) and len(self.line_feed) == 1
            and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or re.search(f"[{SPACE}]", x["content"]) for x in added)
        )
        vocabulary = self.tokenizer.get_vocab()
        #: Words can go straight to the model if it knows all bytes and no added token could be part of a word.
        self.bare_words = self.cuts and vocabulary.keys() >= set(ByteLevel.alphabet()) and not any(PART_OF_WORD.fullmatch(x["content"]) for x in added)
        #: The same model for lines that are one word each, and how many bytes each id stands for.
        self.lines = Tokenizer.from_file(path)
        self.lines.pre_tokenizer = Sequence([CharDelimiterSplit("\n"), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.marks = not any(BEFORE_MARK.search(x["content"]) for x in added)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def look_up(self, texts: pa.Array | Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data, offsets, self.marks)
        ends = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = np.array(list(map(self.codes.__getitem__, distinct)), np.int64)
        return codes[np.asarray(pieces.indices)], np.searchsorted(starts, offsets)

    def ids_of_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words go to the tokenizer's model many at once, without being cut again."""
        if not self.bare_words:
            return super().ids_of_pieces(new)
        column = pa.array(new, pa.string())
        word = np.asarray(pc.match_substring_regex(column, WORD))
        words, found = [new[i] for i in np.flatnonzero(word)], [np.zeros(0, np.uint32)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            [together] = self.lines.encode_batch_fast(["\n".join(words[at : at + WORDS_AT_ONCE])], add_special_tokens=False)
            found.append(np.array(together.ids, np.uint32))
        ids = np.concatenate(found)
        # The ids of a word stand for its bytes without gaps, so it ends where they do.
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(np.asarray(pc.binary_length(column))[word], dtype=np.int64)) + 1
        others, n_others = super().ids_of_pieces([new[i] for i in np.flatnonzero(~word)])
        lengths = np.zeros(len(new), np.int64)
        lengths[word], lengths[~word] = np.diff(ends, prepend=0), n_others
        flat, of_word = np.zeros(len(ids) + len(others), np.uint32), np.repeat(word, lengths)
        flat[of_word], flat[~of_word] = ids, others
        return flat, lengths

    def encode_pieces(self, new: list[str]) -> list[list[int]]:
        """Pieces are encoded joined by line feeds, those with unusual white space one by one."""
        found: list[list[int] | None] = [None] * len(new)
        plain = [i for i, p in enumerate(new) if PLAIN.fullmatch(p)]
        for at in range(0, len(plain), 500):
            part = plain[at : at + 500]
            ids = self._ids("\n".join([new[i] for i in part]))
            feeds = [k for k, x in enumerate(ids) if x == self.line_feed[0]]
            for i, a, b in zip(part, [-1, *feeds], [*feeds, len(ids)], strict=True):
                found[i] = ids[a + 1 : b]
        return [self._ids(p) if x is None else x for p, x in zip(new, found, strict=True)]

    def encode(self, texts: pa.Array | Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        if self.cuts:
            return super().encode(texts)
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        each = [x.ids for x in self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        return np.array([i for x in each for i in x], np.uint32), np.cumsum([len(x) for x in each], dtype=np.int64)


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process, so that its pieces serve all tasks of the worker."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after the ids of every text."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
