"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens than the document has. Here each document is
encoded once; the tokens of a byte-level vocabulary cover its bytes without gaps, so their spans
follow from their lengths, and each token is given to the section that its span falls in.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.llm.columns import buffers, slices
from racetables.llm.tokens import encoder

RULES = ("first", "middle")


@functools.cache
def token_bytes(tokenizer: str) -> np.ndarray:
    """The number of bytes that each id stands for."""
    encode = encoder(tokenizer)
    if not encode.cuts:
        raise ValueError("token spans need a byte-level tokenizer that leaves the text as it is")
    vocabulary = encode.tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token)
    for number, token in encode.tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(token.content.encode())
    return lengths


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sections start, and the text of each, when every line is one."""
    breaks = np.flatnonzero(data == 10) + 1
    owner = np.searchsorted(offsets, breaks - 1, "right") - 1
    inner = breaks < offsets[owner + 1]
    return breaks[inner], owner[inner]


def _given_starts(data: np.ndarray, offsets: np.ndarray, given: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for lists of character offsets; those outside their text count for nothing."""
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(characters, offsets)
    owner = np.repeat(np.arange(len(given)), np.asarray(pc.fill_null(pc.list_value_length(given), 0)))
    at = np.asarray(pc.fill_null(pc.list_flatten(given), -1), np.int64)
    real = (at > 0) & (at < (first[1:] - first[:-1])[owner])
    return characters[(first[owner] + at)[real]], owner[real]


def count_section_tokens(docs: DataFrame, tokenizer: str, breaks: Column | None = None, rule: str = "first") -> DataFrame:
    """Tokens of each section of ``docs`` (doc_id, text), whole texts encoded once.

    A section runs from one break to the next. ``breaks`` is a list of character offsets, such as
    the borders of joined fields; without it each line is a section, its line feed included. A
    token that crosses a border goes to the section of its ``first`` byte or of its ``middle`` one.
    Returns doc_id, section (from 0), start (its first byte in the text), n_bytes and n_tokens.
    Null and empty texts have one section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    given = breaks is not None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = buffers(part.column("text"))
                ids, _ = encoder(tokenizer).encode(part.column("text"))
                lengths = token_bytes(tokenizer)[ids]
                starts, owner = _given_starts(data, offsets, part.column("breaks")) if given else _line_starts(data, offsets)
                owner = np.concatenate([np.arange(part.num_rows), owner])
                starts = np.concatenate([offsets[:-1], starts])
                order = np.lexsort([starts, owner])
                owner, starts = owner[order], starts[order]
                same = np.concatenate([[False], (owner[1:] == owner[:-1]) & (starts[1:] == starts[:-1])])
                owner, starts = owner[~same], starts[~same]
                spans = np.cumsum(lengths) - lengths + (0 if rule == "first" else (lengths - 1) // 2)
                section = np.searchsorted(starts, spans, "right") - 1
                number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner)), *map(pa.array, (number, starts - offsets[owner], np.diff(starts, append=len(data)), np.bincount(section, minlength=len(owner))))],
                    names=["doc_id", "section", "start", "n_bytes", "n_tokens"],
                )

    columns = [F.col("doc_id").cast("long"), "text", *([breaks.cast("array<int>").alias("breaks")] if given else [])]
    return docs.select(*columns).mapInArrow(count, "doc_id long, section long, start long, n_bytes long, n_tokens long")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of each document has."""
    return count_section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
