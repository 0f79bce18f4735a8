"""Near-duplicate vectors within a label, by cosine similarity, with no link missed.

Equal vectors count as one with a number of copies. The vectors of a label are dealt into tiles of
bounded size, and each pair of tiles is a task. There the vectors are rounded to 8-bit integers,
whose products are cheap and exact, and the length of each vector's rounding error bounds how far
a product can be off. Only pairs that might reach the threshold are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.llm.components import connected_components
from racetables.session import new_work_dir

TILE = 2048
ROWS_AT_ONCE = 256
#: Room for the rounding of double precision itself.
SLACK = 1e-9


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For unit vectors: 8-bit codes, each row's scale, and the lengths of what the codes stand for
    and of what they miss. The codes are returned as floats that hold whole numbers, so that the
    fast matrix product can be used; sums stay exact up to 1040 dimensions in single precision."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    kept = codes * scale[:, None]
    exact = np.float32 if vectors.shape[1] <= 1040 else np.float64
    return codes.astype(exact), scale, np.linalg.norm(kept, axis=1), np.linalg.norm(vectors - kept, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the rows of ``left`` and ``right`` (unit vectors) whose product reaches
    ``threshold`` in double precision."""
    codes, scale, _, missed = quantised(left)
    codes2, scale2, kept2, missed2 = quantised(right)
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(left), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        most = (codes[rows] @ codes2.T) * scale[rows, None] * scale2 + missed[rows, None] * kept2 + missed2
        a, b = np.nonzero(most >= threshold - SLACK)
        for k in range(0, len(a), 1 << 16):
            x, y = a[k : k + (1 << 16)] + at, b[k : k + (1 << 16)]
            near = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            found.append(np.stack([x[near], y[near]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index joined to each of ``n`` nodes by the links (a, b)."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def tile_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare the distinct vectors ``nodes`` (node, label, vector, copies) within each label.

    Returns rows (a, b, n): n vectors linked with node a, and for some links their other end b, so
    that these join all nodes that links join."""
    dims = F.size("vector")
    counts = nodes.groupBy(F.col("label").alias("_label"), dims.alias("_dims")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = nodes.join(counts, (F.col("label") == F.col("_label")) & (dims == F.col("_dims"))).withColumn("tile", F.pmod("node", "tiles").cast("int"))
    dealt = tiled.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "node", "vector", "copies", F.when(F.col("tile") > F.col("with"), 1).otherwise(0).alias("side"),
        "label", "_dims", F.least("tile", "with").alias("i"), F.greatest("tile", "with").alias("j"),
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        raw = np.asarray(pc.list_flatten(table.column("vector")).combine_chunks(), np.float64).reshape(len(table), -1)
        raw = raw / np.abs(raw).max(axis=1, keepdims=True)
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        node, copies, side = (np.asarray(table.column(c)) for c in ("node", "copies", "side"))
        if key[2].as_py() == key[3].as_py():
            a, b = close_pairs(unit, unit, threshold)
            a, b = a[a < b], b[a < b]
        else:
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            a, b = close_pairs(unit[left], unit[right], threshold)
            a, b = left[a], right[b]
        linked = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        some = np.flatnonzero(linked)
        return pa.table({"a": node[some], "b": node[_labels(len(node), a, b)[some]], "n": linked[some].astype(np.int64)})

    return dealt.groupBy("label", "_dims", "i", "j").applyInArrow(compare, "a long, b long, n long")


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) whose labels are equal and whose
    cosine reaches ``threshold``.

    Returns for every row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (whether that is its own).
    Rows without a label, and vectors that are null, empty, zero or hold null or non-finite
    parts, link with nothing. Vectors of different length are never linked.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "vector-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    part = F.col("embedding")
    sound = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & sound, F.lit(False))
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"), usable.alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    nodes = rows.where("usable").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stored(nodes, "nodes")
    found = stored(tile_links(nodes, threshold), "links")

    linked = found.groupBy("a").agg(F.sum("n").alias("linked"))
    groups = connected_components(found.select("a", "b"), f"{work}/groups").withColumnRenamed("node", "member")
    known = nodes.join(linked, F.col("node") == F.col("a"), "left").join(groups, F.col("node") == F.col("member"), "left").select(
        "node", "first_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("group")
    )
    known = stored(known, "known")
    firsts = known.groupBy("group").agg(F.min("first_id").alias("component_id"))
    known = stored(known.join(firsts, "group").select(F.col("node").alias("of"), "n_links", "component_id"), "decided")
    return rows.join(known, F.col("node") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
