"""Token ids of a corpus in compressed files, in the order of the documents' ids.

The files are Parquet with a row for each run of whole documents: their ids and lengths, and their
tokens as blocks of the range coder in id_coder. Spark commits the files, so a lost executor leaves
nothing half written, and a reader can skip to any run.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racetables.llm.columns import slices
from racetables.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from racetables.llm.tokens import encoder, with_end
from racetables.operators.plan import estimated_bytes
from racetables.session import new_work_dir

FILE_BYTES = 24 << 20
RUN = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode whole texts of ``docs`` (doc_id, text), put ``end_id`` after each and write them under
    ``path`` in ascending order of doc_id, null ids first. Null texts are empty. Rows that repeat
    a doc_id are all written, in any order among themselves."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer)
        vocabulary = encode.tokenizer.get_vocab_size()
        ids, docs, lengths = [], [], []

        def run() -> pa.RecordBatch:
            whole = np.concatenate(ids)
            blocks = [encode_block(whole[k : k + BLOCK_IDS], vocabulary) for k in range(0, len(whole), BLOCK_IDS)]
            row = [part, start, len(whole), docs, lengths, blocks]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=["part", "start", "n_ids", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for piece in slices(batch):
                found, ends = with_end(*encode.encode(piece.column("text")), end_id)
                ids.append(found)
                docs += piece.column("doc_id").to_pylist()
                lengths += np.diff(ends, prepend=0).tolist()
                if sum(map(len, ids)) >= BLOCK_IDS * 3 // 4:
                    yield run()
                    start += sum(map(len, ids))
                    ids, docs, lengths = [], [], []
        if docs:
            yield run()

    files = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil((estimated_bytes(docs) or 0) / FILE_BYTES))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, RUN).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read the documents of files written by write_ids: doc_id, start (the ids of all documents
    before it), n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers) and ids, which
    ``with_ids=False`` leaves out. A damaged block raises an error."""
    runs = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = runs.groupBy("part").agg(F.sum("n_ids").alias("n")).select(F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = np.concatenate([decode_block(x) for x in one.column("blocks").to_pylist()[0]]).astype("<u4")
                lengths = np.asarray(pc.list_flatten(one.column("lengths")))
                ends = np.cumsum(lengths)
                data = ids.tobytes()
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                columns = {
                    "part": pa.array(np.full(len(ends), one.column("part")[0].as_py(), np.int32)), "doc_id": pc.list_flatten(one.column("doc_ids")),
                    "at": pa.array(ends - lengths + one.column("start")[0].as_py()), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crc, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = "part int, doc_id long, at long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    found = runs.select("part", "start", "doc_ids", "lengths", "blocks").mapInArrow(read, schema)
    rest = ["n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    return found.join(parts, F.col("part") == F.col("_part")).select("doc_id", (F.col("base") + F.col("at")).alias("start"), *rest)


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and say what is where."""
    path = f"{new_work_dir(spark, 'token-archive')}/ids"
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_ids(spark, path, with_ids=False)
