"""SentencePiece ids of whole texts, and texts back from ids.

A byte-pair model merges neighbours until no two of them form a piece. What it leaves of a prefix of a
text always ends in the same piece, whatever follows the prefix later. So a table with the last
piece of every prefix holds the encoding of the whole text:

1. An automaton over the vocabulary finds all pieces that end at a place.
2. Of those, the last piece of the prefix is the one that stays apart from the last piece of the prefix
   before it when the two are merged on their own. There is exactly one.
3. The ids are read off the table backwards, from the end of the text.

The table takes time in proportion to the text, however long a word is. Words are cut off where no
piece can reach across, and each distinct one is encoded once per worker.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.llm.columns import slices
from racetables.llm.tokens import CACHED_PIECES, CachedEncoder

#: Stands for a blank in pieces.
BLANK = "▁"
WORDS = re.compile(f"\n|{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+")
PAIRS_KEPT = 2_000_000


class PieceEncoder(CachedEncoder):
    """Encodes texts with the byte-pair model stored at ``path``, without begin and end ids."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__(cached_pieces)
        self.model = model = SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.id_of = {model.id_to_piece(i): i for i in usual}
        self.piece = {i: piece for piece, i in self.id_of.items()}
        self.length = {i: len(piece) for piece, i in self.id_of.items()}
        self.score = {piece: model.get_score(i) for piece, i in self.id_of.items()}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.cuts = not any(len(WORDS.findall(piece)) > 1 for piece in self.id_of)
        self.apart: dict[int, bool] = {}

    def pieces(self, text: str) -> list[str]:
        text = self.model.normalize(text)
        return WORDS.findall(text) if self.cuts else [text]

    def merged(self, text: str) -> list[str]:
        """Merge neighbours in a short text, the best-scored pair first and the left one of equals."""
        parts, score = list(text), self.score
        while True:
            found = [(-score[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in score]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces that follow each other are left as they are. Remembered in ``apart``, by left << 32 | right."""
        if len(self.apart) >= PAIRS_KEPT:
            self.apart.clear()
        pair = [self.piece[left], self.piece[right]]
        self.apart[left << 32 | right] = known = self.merged("".join(pair)) == pair
        return known

    def last_pieces(self, word: str) -> list[int]:
        """For each prefix of ``word``, the id of its last piece, or -1 for a character in none."""
        table, apart = [-1] * (len(word) + 1), self.apart
        for end, (length, piece) in self.matches.iter(word):
            end += 1
            if table[end] < 0:
                left = table[end - length]
                if left >= 0:
                    known = apart.get(left << 32 | piece)
                    if not (self.stay_apart(left, piece) if known is None else known):
                        continue
                table[end] = piece
        return table

    def encode_pieces(self, new: list[str]) -> list[list[int]]:
        found, length = [], self.length
        for word in new:
            ids, table, end = [], self.last_pieces(word), len(word)
            while end:
                if (piece := table[end]) >= 0:
                    ids.append(piece)
                    end -= length[piece]
                else:
                    ids += reversed(self.unknown(word[end - 1]))
                    end -= 1
            found.append(ids[::-1])
        return found

    @functools.cache
    def unknown(self, character: str) -> list[int]:
        """The ids of a character that no piece holds: its bytes, or the unknown id."""
        ids = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()]
        return ids if all(map(self.model.is_byte, ids)) else [self.model.unk_id()]


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so that its table of words serves all tasks of the worker."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """The ids of every whole text of ``docs`` (doc_id, text): doc_id and ids. Null and empty texts
    have no ids; repeated rows and null doc_ids are rows like any other."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, ends = encoder(model).encode(part.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Add to ``encoded`` (doc_id, ids) the text that the model's library makes of the ids, as
    ``text``. Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model).model
        for batch in batches:
            texts = [library.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids each document has, with digests of the ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
