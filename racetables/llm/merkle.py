"""A manifest of a dataset as hash trees, against which single rows can be checked.

The rows of each part of a dataset are the leaves of a tree, in order of their ids. Runs of eight
digests are hashed to one until a single digest is left, and the parts' digests form a last tree in
the same way. A row is checked by folding its digest with its siblings up to the root.

Blocks of leaves that make whole subtrees are hashed by one task each, and their tops are the leaves of the next, far smaller round. On the way back down each block gets the siblings above it.
A parent keeps a copy of its hash state from before each child, so that folding hashes only the new
child and the siblings to its right.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racetables.session import new_work_dir

FAN_OUT = 8
PATH = "tree string, at long, above array<struct<left:string,right:string>>, subroot string, root string"
FOUND = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the values of a row, each with its length in bytes, so that no two rows with
    different values give the same input; null is a hyphen."""
    values = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*values).cast("binary"), 256)


class Parent:
    """A run of digests under one parent, with the hash state from before each of them."""

    __slots__ = ("digest", "states", "run")

    def __init__(self, run: list[str]) -> None:
        state, self.states, self.run = sha256(), [], run
        for child in run:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def sides(self, slot: int) -> tuple[str, str]:
        return "".join(self.run[:slot]), "".join(self.run[slot + 1 :])


def parents_of(digests: list[str], levels: int) -> list[list[Parent]]:
    """All parents above ``digests``, level by level."""
    found = []
    for _ in range(levels):
        found.append([Parent(digests[i : i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)])
        digests = [parent.digest for parent in found[-1]]
    return found


def levels_of(total: int, most: int) -> int:
    """Levels that a block of a tree with ``total`` leaves spans: fewer than ``most`` if it is the only one."""
    levels = 0
    while levels < most and FAN_OUT**levels < total:
        levels += 1
    return levels


def ways_up(block: pa.Table, top: dict, most: int) -> Iterator[list[tuple]]:
    """For each leaf of a block (in order), the (state before it, left siblings, right siblings) of each level up to the root."""
    levels = parents_of(block.column("digest").to_pylist(), levels_of(block.column("total")[0].as_py(), most))
    rest = [(sha256(x["left"].encode()), x["left"], x["right"]) for x in top["above"]]
    own = [[(p.states[i], *p.sides(i)) for p in parents for i in range(len(p.run))] for parents in levels]
    for leaf in range(block.num_rows):
        yield [steps[leaf // FAN_OUT**level] for level, steps in enumerate(own)] + rest


def _fold(digest: str, way: list[tuple]) -> str:
    for state, _, right in way:
        state = state.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The digest above each block of ``nodes`` (tree, at, total, block, digest), as nodes of a smaller tree."""
    size = FAN_OUT**most

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        digests, total = block.column("digest").to_pylist(), block.column("total")[0].as_py()
        levels = parents_of(digests, levels_of(total, most))
        above = [levels[-1][0].digest if levels else digests[0]]
        at = block.column("block")[0].as_py()
        return pa.table({"tree": block.column("tree")[:1], "at": [at], "total": [-(-total // size)], "block": [at // size], "digest": above})

    return nodes.groupBy("tree", "block").applyInArrow(top, "tree string, at long, total long, block long, digest string")


def _numbered(rows: DataFrame, most: int, path: str) -> DataFrame:
    """Write ``rows`` (tree, id, digest, ...) in order and add to each its place in its tree, ``at``, its ``block``
    and the size of the tree, ``total``. Rows with equal ids stand in order of their digests."""
    order = ["tree", "id", "digest"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    runs = stored.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # a row for each part
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    return stored.join(runs, ["tree", "part"]).withColumn("at", F.expr("before + row - first")).withColumn(
        "block", F.expr(f"at div {FAN_OUT**most}")
    )


def _climb(nodes: DataFrame, most: int, path: str) -> list[DataFrame]:
    """``nodes`` and the rounds above them, the last one with a single node for each tree."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("total > 1").isEmpty():
        _tops(rounds[-1], most).write.parquet(f"{path}-{len(rounds)}")
        rounds.append(nodes.sparkSession.read.parquet(f"{path}-{len(rounds)}"))
    return rounds


def _open(nodes: DataFrame, tops: DataFrame, most: int, path: str) -> DataFrame:
    """What is above each of ``nodes``, given the same for their blocks: the siblings on each level (lowest first), subroot and
    root. A node with an id is the top of the tree of that name."""

    def open_block(block: pa.Table, top: pa.Table) -> pa.Table:
        block, known = block.sort_by("at"), top.to_pylist()[0]
        found = []
        for node, way in zip(block.to_pylist(), ways_up(block, known, most), strict=True):
            place = {"tree": node["id"], "at": 0, "subroot": node["digest"]} if "id" in node else {"at": node["at"]}
            found.append(known | place | {"above": [{"left": left, "right": right} for _, left, right in way]})
        return pa.Table.from_pylist(found, schema=top.schema)

    nodes.groupBy("tree", "block").cogroup(tops.groupBy("tree", "at")).applyInArrow(open_block, PATH).write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def build_manifest(rows: DataFrame, block_levels: int = 4) -> DataFrame:
    """Build the trees over ``rows`` (part string, id long, leaf, given) and check digests against them.

    ``leaf`` is a row's digest when the manifest was made, and ``given`` the digest to check against
    it, null for an unchanged row. Parts are ordered by their bytes, a null part comes first, and so do
    null ids. Repeated rows are leaves of their own. A task holds 8 ** ``block_levels`` leaves. Returns
    for each row: id, leaf, subroot (of its part), root, proof_sha256 (over all siblings up to the root,
    from left to right) and folded_root, which equals root only if the given digest is the leaf. No
    rows give no rows.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "manifest")
    # A letter before each name keeps a null part apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("p"), "part"), F.lit(""))
    rows.select(tree.alias("tree"), F.col("id").cast("long"), F.col("leaf").alias("digest"), F.coalesce("given", "leaf").alias("given")).write.parquet(f"{work}/rows")
    leaves = _numbered(spark.read.parquet(f"{work}/rows"), block_levels, f"{work}/leaves")
    rounds = _climb(leaves, block_levels, f"{work}/up")
    parts = _numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), block_levels, f"{work}/parts")
    over = _climb(parts, block_levels, f"{work}/over")

    none = F.expr("cast(array() as array<struct<left:string,right:string>>)")
    tops = over[-1].select("tree", "at", none.alias("above"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for number, nodes in enumerate([*over[-2::-1], *rounds[-2:0:-1]]):
        tops = _open(nodes, tops, block_levels, f"{work}/down-{number}")

    def check(block: pa.Table, top: pa.Table) -> pa.Table:
        block, known = block.sort_by("at"), top.to_pylist()[0]
        proofs, folded = [], []
        for digest, way in zip(block.column("given").to_pylist(), ways_up(block, known, block_levels), strict=True):
            proofs.append(sha256("".join([left + right for _, left, right in way]).encode()).hexdigest())
            folded.append(_fold(digest, way))
        same = [pa.array([known[x]] * block.num_rows, pa.string()) for x in ("subroot", "root")]
        columns = [block.column("id"), block.column("digest"), *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        return pa.table(columns, names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return leaves.groupBy("tree", "block").cogroup(tops.groupBy("tree", "at")).applyInArrow(check, FOUND)
