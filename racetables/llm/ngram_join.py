"""Groups of documents whose word shingles have a high Jaccard similarity, found exactly.

1. If two sets are similar enough, they differ in few elements. Cutting the range of hashes into
   more parts than that leaves at least one part in which both sets are equal, so similar sets
   share the signature of a part. Signatures are gathered by value. Documents that share none leave
   the job here.
2. Sets that share a signature are compared by their token bitmaps in a signature tree (see
   signature_tree), which drops those that merely have a passage in common. The others form clusters.
3. In each cluster a second tree finds the links between whole sets. Large clusters are cut into
   chunks, and each pair of chunks is a task of its own.
4. Links are joined to groups. Sets that are equal are one node all along.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.llm.columns import buffers, slices
from racetables.llm.components import connected_components
from racetables.llm.shingles import scramble, shingle_sets
from racetables.llm.signature_tree import linked_pairs, possible_pairs, token_bitmap
from racetables.operators.plan import estimated_bytes
from racetables.session import new_work_dir

CHUNK = 4096
BUCKET_BYTES = 16 << 20
SIGNATURES_AT_ONCE = 1 << 21
TASK_BYTES = 64 << 20
INFO = pa.struct([("doc_id", pa.int64()), ("text_key", pa.int64()), ("set_key", pa.int64()), ("n", pa.int64()), ("bitmap", pa.binary())])
PACKET = pa.schema([("bucket", pa.int32()), ("signatures", pa.binary()), ("sets", pa.binary()), ("docs", pa.list_(INFO))])
FOUND = pa.schema([("sets", pa.list_(pa.int64())), ("doc", INFO)])


@functools.cache
def _size_classes(percent: int, longest: int) -> list[tuple[int, int, int, np.ndarray]]:
    """The classes that sizes up to ``longest`` fall in: the least and the largest size, by how many elements a set can differ
    from a similar one of the class, and the hash bounds of the class's parts."""
    low, found = 1, []
    while low <= longest:
        high = max(low, low * 3 // 2)
        most = high * (100 - percent) // percent
        count = most + 1 + (most // 12 + 1 if most else 0)
        found.append((low, high, most, np.array([-(-(i << 64) // count) for i in range(1, count)], np.uint64)))
        low = high + 1
    return found


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set, of which it shares one at least with every set similar to it. Parts
    without elements count only where too few others would be left."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(elements))])
    n, found = len(elements), []
    for number, (low, high, most, bounds) in enumerate(_size_classes(percent, 1 << n.bit_length())):
        if low > n or percent * n > 100 * high:  # no set of this class can be the smaller one of a pair
            continue
        cuts = np.concatenate([[0], np.searchsorted(elements, bounds), [n]])
        filled = np.flatnonzero(cuts[1:] > cuts[:-1])
        parts = filled if len(filled) > min(n * (100 - percent) // percent, most) else np.arange(len(cuts) - 1)
        label = ((number + 1 << 40) + parts + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found.append(scramble((sums[cuts[parts + 1]] - sums[cuts[parts]]) ^ label))
    return np.concatenate(found)


def set_key(elements: np.ndarray) -> int:
    return int.from_bytes(blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def _postings(signature: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a signature and a set that has it once, in order."""
    order = np.lexsort([key, signature])
    signature, key = signature[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])
    return signature[new], key[new]


def shared_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Read every text of ``docs`` (doc_id, text_key, text) once. Returns a row for each document (in ``doc``: its set's
    key, size and token bitmap), and rows with the keys of ``sets`` that share a signature."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil((estimated_bytes(docs) or 0) / BUCKET_BYTES))
    bounds = np.array([-(-(i << 64) // buckets) for i in range(1, buckets)], np.uint64)

    def packets(found: list, info: list, turn: int) -> Iterator[pa.RecordBatch]:
        values, sets = _postings(np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]))
        cuts = [0, *np.searchsorted(values, bounds).tolist(), len(values)]
        for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            home = bucket == turn % buckets
            if b > a or home:
                row = [bucket, values[a:b].tobytes(), sets[a:b].tobytes(), info if home else []]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, PACKET.types, strict=True)], schema=PACKET)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, info, held, turn = [], [], 0, None
        for batch in batches:
            for part in slices(batch):
                ids, keys = part.column("doc_id").to_pylist(), part.column("text_key").to_pylist()
                for doc_id, text_key, elements in zip(ids, keys, shingle_sets(*buffers(part.column("text")), words), strict=True):
                    key = set_key(elements)
                    turn = key if turn is None else turn
                    info.append({"doc_id": doc_id, "text_key": text_key, "set_key": key, "n": len(elements), "bitmap": token_bitmap(elements).tobytes()})
                    values = signatures(elements, percent) if len(elements) else np.zeros(0, np.uint64)
                    found.append((values, np.full(len(values), key, np.int64)))
                    held += len(values)
                if held > SIGNATURES_AT_ONCE:
                    yield from packets(found, info, turn)
                    found, info, held, turn = [], [], 0, turn + 1
        if found:
            yield from packets(found, info, turn)

    def gather(table: pa.Table) -> pa.Table:
        whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        values, sets = _postings(whole("signatures", np.uint64), whole("sets", np.int64))
        first = np.flatnonzero(np.diff(values, prepend=values[:1] ^ np.uint64(1)))
        ends = np.append(first[1:], len(values))
        several = ends - first > 1
        # Similar sets share many signatures; each group is listed once.
        groups = {sets[a:b].tobytes() for a, b in zip(first[several].tolist(), ends[several].tolist(), strict=True)}
        keys = np.frombuffer(b"".join(groups), np.int64)
        offsets = np.cumsum([0, *(len(group) // 8 for group in groups)])
        info = pc.list_flatten(table.column("docs").combine_chunks())
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys))
        return pa.table([pa.concat_arrays([lists, pa.nulls(len(info), lists.type)]), pa.concat_arrays([pa.nulls(len(groups), INFO), info])], schema=FOUND)

    document = "struct<doc_id:long,text_key:long,set_key:long,n:long,bitmap:binary>"
    packed = docs.select(F.col("doc_id").cast("long"), "text_key", "text").mapInArrow(
        sign, f"bucket int, signatures binary, sets binary, docs array<{document}>"
    )
    return packed.groupBy("bucket").applyInArrow(gather, f"sets array<long>, doc {document}")


def _pairs(members: DataFrame, column: str, task_bytes: int, find: Callable[[pa.Table, np.ndarray | None], list]) -> DataFrame:
    """Pairs (a, b) of sets that ``find`` gives for each cluster. ``members`` has a row for each set of a cluster: set_key, cluster, size (of the cluster), n and ``column``, which ``find`` works on.
    It gets the members of one cluster, or of two chunks of a large one and on which side each is."""
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = max(4 * partitions, math.ceil(task_bytes / TASK_BYTES))
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    chunked = members.withColumn("chunks", chunks).withColumn("chunk", F.pmod(F.xxhash64("set_key"), "chunks").cast("int"))
    paired = chunked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "set_key", "cluster", "n", column, F.least("chunk", "with").alias("i"), F.greatest("chunk", "with").alias("j"),
        F.when(F.col("chunk") > F.col("with"), 1).otherwise(0).alias("side"),
        F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(units))).otherwise(F.xxhash64("cluster", F.least("chunk", "with"), F.greatest("chunk", "with"))).alias("unit"),
    )

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("i", "ascending"), ("j", "ascending")]).combine_chunks()
        key, side = np.asarray(table.column("set_key")), np.asarray(table.column("side"))
        group = np.stack([np.asarray(table.column(c)) for c in ("cluster", "i", "j")])
        cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1).tolist(), len(key)]
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                apart = side[a:b] if group[1, a] != group[2, a] else None
                found += [(key[a + x], key[a + y]) for x, y in find(table.slice(a, b - a), apart)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return paired.groupBy("unit").applyInArrow(join, "a long, b long")


def possible_links(members: DataFrame, percent: int) -> DataFrame:
    """Pairs that join the sets of each cluster whose bitmaps leave room for a link."""

    def find(table: pa.Table, apart: np.ndarray | None) -> list:
        maps = [np.frombuffer(m, np.uint64) for m in table.column("bitmap").to_pylist()]
        return possible_pairs(maps, np.asarray(table.column("n")), percent, apart)

    return _pairs(members, "bitmap", members.agg(F.sum(F.octet_length("bitmap"))).first()[0] or 0, find)


def links(members: DataFrame, elements: int, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the similar sets of each cluster, whose texts are given and have ``elements`` shingles together."""

    def find(table: pa.Table, apart: np.ndarray | None) -> list:
        sets = []
        for batch in table.to_batches():
            for part in slices(batch):
                sets += shingle_sets(*buffers(part.column("text")), words)
        return linked_pairs(sets, percent, apart)

    return _pairs(members, "text", 8 * elements, find)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by similarity.

    Two documents link when 100 * intersection >= percent * union of their ``words``-word
    shingles. Returns for every row: doc_id, text_key (xxhash64 of the text), n_shingles,
    component_id (the smallest doc_id reachable by links, itself included) and kept (true for one
    text of each group, of the smallest doc_id). Texts without words, null ones included, link
    with nothing. Repeated rows are links like any other.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # Orders the texts of a group, null ids last.
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = stored(shared_signatures(texts, words, percent), "signatures")
    info = found.where("doc IS NOT NULL").select("doc.*")
    sets = stored(info.groupBy("set_key").agg(F.min(order).alias("one"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")), "sets")
    sharing = found.where("sets IS NOT NULL").select("sets").distinct().select(F.xxhash64("sets").alias("cluster"), F.size("sets").alias("size"), F.explode("sets").alias("key"))
    compared = stored(sharing.join(sets, F.col("key") == F.col("set_key")).select("set_key", "cluster", "size", "n", "bitmap"), "compared")
    clusters = connected_components(possible_links(compared, percent), f"{work}/clusters")

    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = sets.join(clusters, F.col("set_key") == F.col("node")).join(sizes, "component")
    members = stored(members.select("set_key", F.col("component").alias("cluster"), "size", "n", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key")), "members")
    elements = members.agg(F.sum("n")).first()[0] or 0
    # The members grow with the corpus, so they are never broadcast, however few they are.
    with_text = members.hint("merge").join(texts, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
    with_text = with_text.select("set_key", "cluster", "size", "n", "text")
    joined = connected_components(stored(links(with_text, elements, words, percent), "links"), f"{work}/groups")

    labelled = info.join(joined, F.col("set_key") == F.col("node"), "left")
    labelled = stored(labelled.select("doc_id", "text_key", "n", F.coalesce("component", "set_key").alias("label")), "labelled")
    firsts = stored(labelled.where("n > 0").groupBy("label").agg(F.min(order).alias("first")), "firsts")
    grouped = labelled.where("n > 0").join(firsts, "label").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
        order.eqNullSafe(F.col("first")).alias("kept"),
    )
    alone = labelled.where("n = 0").select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return grouped.unionByName(alone)


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar documents, with all its columns; see similar_groups."""
    stay = similar_groups(docs, words, percent).where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(stay, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    return joined.where("rows = 1").select("row.*").unionByName(joined.where("rows > 1").dropDuplicates(["id", "key"]).select("row.*"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
