"""Pack documents into token sequences of one length, planned on the histogram of lengths.

Documents are cut into full sequences and one rest each. Rests are packed by their lengths
alone, longest first, each into the shortest pack with room for it. The plan is a list of packing
patterns with counts, a few thousand at most however many documents there are, and the documents
of each length take their places in it by rank.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racetables.llm.columns import slices
from racetables.llm.tokens import encoder, with_end
from racetables.session import new_work_dir

SEQUENCE_TOKENS = 1024
RANK_CELL = 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, row long"


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a pack) with how many packs follow each, for ``histogram`` (pieces of
    each length, 1 to ``size``). The longest lengths are placed first, each into the packs that
    have most room; a pattern is split when only some of its packs take another piece."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        for room in range(size, length - 1, -1):
            while left and by_room[room]:
                pattern, count = by_room[room].pop()
                fits = room // length
                if (each := min(fits, left // count)) > 0:  # all packs of the pattern take as many
                    grown.append((room - each * length, pattern + (length,) * each, count))
                    left -= each * count
                else:
                    grown.append((room - length, (*pattern, length), left))
                    by_room[room].append((pattern, count - left))
                    left = 0
        if left:
            fits = size // length
            packs, rest = divmod(left, fits)
            grown += [(size - n * length, (length,) * n, c) for n, c in ((fits, packs), (rest, 1)) if n and c]
        for room, pattern, count in grown:
            by_room[room].append((pattern, count))
    return [x for packs in by_room.values() for x in packs]


class Places:
    """Where the piece of some length and rank goes: its sequence and offset."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]) -> None:
        taken: dict[int, int] = defaultdict(int)
        rows, first = [], 0
        for pattern, count in patterns:
            offset = 0
            for length in pattern:
                rows.append((length, taken[length], first, offset))
                taken[length] += count
                offset += length
            first += count
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.keys, self.rank, self.first, self.offset = (table[:, 0] << 44) + table[:, 1], *table[:, 1:].T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (length << 44) + rank, "right") - 1
        return self.first[at] + rank - self.rank[at], self.offset[at]


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts of ``docs`` (doc_id, text), end each with id 0 and cut it into pieces of
    ``size`` ids and a rest. Null texts are empty; ``row`` tells repeated rows apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for part in slices(batch):
                ids, ends = with_end(*encoder(tokenizer).encode(part.column("text")))
                data, totals = ids.astype("<u4").tobytes(), np.diff(ends, prepend=0)
                pieces = -(-totals // size)
                doc = np.repeat(np.arange(len(totals)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, totals[doc] - start)
                begin = (ends - totals)[doc] + start
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, length, np.array(crc, np.int64), totals[doc], row + doc))],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row"],
                )
                row += len(totals)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns a row per piece: doc_id, start (the ids of its document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset (its place in the sequence, without gaps).
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "packing")
    cut_documents(docs, tokenizer, size).write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``size`` rows
    places = Places(plan_packs(histogram, size))

    # Rank among pieces of one length: cells of bounded size first, then inside each cell.
    cells = F.create_map(*[F.lit(x) for n in histogram.items() for x in (n[0], math.ceil(n[1] / RANK_CELL))]) if histogram else F.lit(None)
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start", "row", "ids_crc32"), cells[F.col("length")]) if histogram else F.lit(0))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "cell").agg(F.count("*").alias("n")).select(
        "length", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("cell_start")
    )
    inside = Window.partitionBy("length", "cell").orderBy("doc_id", "start", "row")
    ranked = dealt.withColumn("in_cell", F.row_number().over(inside) - 1).join(firsts, ["length", "cell"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(np.asarray(batch.column("length")), np.asarray(batch.column("rank")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*columns, (F.col("cell_start") + F.col("in_cell")).cast("long").alias("rank")).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
