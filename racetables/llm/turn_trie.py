"""The trie of conversations: which beginnings they share, how often, and what reusing them saves.

Each turn becomes a 16-byte id, a digest of its role and text, and a conversation the string of its
turns' ids. These strings are dealt out in sorted order, so that a subtree lies in neighbouring
parts, and each part is read into a radix tree. Beginnings that reach over a part's border show from
the last string of the part before and the first of the next one. A part counts such a node only
where no earlier part has it, so all sums add up, and only these few nodes are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racetables.llm.radix_tree import RadixTree
from racetables.operators.plan import estimated_bytes
from racetables.session import new_work_dir

ID_BYTES = 16
PART_BYTES = 4 << 20
COUNTS = {"conv_id": "long", "depth": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_bytes": "long"}
NODE = {**COUNTS, "parent_id": "long", "ends": "string", "node": "binary", "parent": "binary", "part": "int"}
MERGED = {**COUNTS, "ends_sha256": "string", "node": "binary", "parent": "binary"}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _arrow(columns: dict[str, str]) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in columns.items()])


def _shared_turns(key: bytes, other: bytes | None) -> int:
    """The number of leading turns that two conversations share, -1 if there is no other."""
    if other is None:
        return -1
    a, b = (np.frombuffer(x, f"V{ID_BYTES}") for x in (key, other))
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def part_nodes(keys: list[bytes], ids: list[int], sizes: list[list[int]], before: bytes | None, after: bytes | None) -> dict[str, list]:
    """The nodes of one part's conversations. ``keys`` are sorted, ``sizes`` has the bytes of each turn's text, and
    ``before`` and ``after`` are the keys next to the part, None where it is the first or the last.

    Nodes that other parts have too carry a digest of their key as ``node``, the part's share of the
    counts, and the ids that end there; the children of such nodes carry the same for ``parent``.
    """
    tree = RadixTree()
    for row, key in enumerate(keys):
        tree.add(key, row)
    depth, parent, any_row, ends, at = [0], [-1], [0], [[]], []
    for node, above, length in tree.walk():
        number = at[above] if above >= 0 else 0
        # Labels may end within a turn's id; only whole turns make nodes.
        for turns in range(depth[number] + 1, length // ID_BYTES + 1):
            depth.append(turns)
            parent.append(number)
            any_row.append(node.any_row)
            ends.append([])
            number = len(depth) - 1
        at.append(number)
        ends[number] += node.rows

    first, last = _shared_turns(keys[0], before), _shared_turns(keys[-1], after)
    elsewhere = set(range(first + 1))  # the first nodes in key order are the beginnings of the first key
    goes_on = set()
    node = next(i for i in range(len(depth) - 1, -1, -1) if ends[i] and ends[i][-1] == len(keys) - 1)
    while node >= 0:
        if depth[node] <= last:
            goes_on.add(node)
        node = parent[node]
    everywhere = elsewhere | goes_on

    count, least = [len(e) for e in ends], [min((ids[r] for r in e), default=math.inf) for e in ends]
    children, leaves, saved = [0] * len(depth), [0] * len(depth), [0] * len(depth)
    childless = [True] * len(depth)
    for i in range(len(depth) - 1, -1, -1):
        size = sizes[any_row[i]][depth[i] - 1] if depth[i] else 0
        leaves[i] += childless[i] and i not in goes_on
        saved[i] += count[i] * size - (0 if i in elsewhere else size)
        if (up := parent[i]) >= 0:
            childless[up] = False
            count[up] += count[i]
            least[up] = min(least[up], least[i])
            children[up] += i not in elsewhere
            leaves[up] += leaves[i]
            saved[up] += saved[i]

    name = {i: blake2b(keys[any_row[i]][: depth[i] * ID_BYTES], digest_size=16).digest() for i in everywhere}
    listed = [",".join([str(ids[r]) for r in e]) for e in ends]
    return {
        "conv_id": least, "depth": depth, "n_convs": count, "n_children": children, "n_leaves": leaves, "saved_bytes": saved,
        "parent_id": [least[p] if p >= 0 else None for p in parent],
        "ends": [x if i in everywhere else sha256(x.encode()).hexdigest() for i, x in enumerate(listed)],
        "node": [name.get(i) for i in range(len(depth))], "parent": [name.get(p) for p in parent],
    }


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the shares of nodes that several parts have, which come in order of node and part."""
    total, state = None, sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if total is None or total["node"] != row["node"]:
                if total is not None:
                    done.append(total | {"ends_sha256": state.hexdigest()})
                total, state, comma = {name: row[name] for name in (*COUNTS, "node", "parent")}, sha256(), ""
            else:
                total["conv_id"] = min(total["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                    total[name] += row[name]
            if row["ends"]:
                state.update((comma + row["ends"]).encode())
                comma = ","
        yield pa.RecordBatch.from_pylist(done, schema=_arrow(MERGED))
    if total is not None:
        yield pa.RecordBatch.from_pylist([total | {"ends_sha256": state.hexdigest()}], schema=_arrow(MERGED))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie over ``turns`` (conv_id, turn, role, text), a row for each distinct beginning.

    Turns stand in order of ``turn``, null first, those with equal numbers in order of role and a
    digest of the text; repeated rows are repeated turns. Null roles and texts are empty. Rows without
    conv_id belong to no conversation and are left out. ``conversations`` (conv_id) may name
    conversations that have no turns. All lie below the root, which has depth 0; without any there is no row.

    Returns conv_id (the smallest that begins so), depth (in turns), parent_id (the conv_id of the
    node above), n_convs, n_children, n_leaves (nodes without children, at or below), saved_bytes (of text
    not stored or computed again if all nodes at or below are shared) and ends_sha256 (over the ids of
    the conversations that end here, ascending, joined by commas). A conversation's turn ids, 20 bytes for
    each turn, are held in one row; texts are not.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "turn-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct("turn", role.alias("role"), F.md5(said.cast("binary")).alias("id"), F.octet_length(text).alias("size"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    strings = stored(whole.select("conv_id", F.unhex(F.array_join("all.id", "")).alias("key"), F.col("all.size").alias("sizes")), "strings")

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil((estimated_bytes(strings) or 0) / PART_BYTES))
    dealt = strings.repartitionByRange(parts, "key", "conv_id").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "dealt")
    order = Window.orderBy("part")  # a row for each part
    borders = dealt.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    borders = borders.select("part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def grow(part: pa.Table, border: pa.Table) -> pa.Table:
        part = part.sort_by([("key", "ascending"), ("conv_id", "ascending")])
        sides = (border.column(c)[0].as_py() for c in ("before", "after"))
        found = part_nodes(*(part.column(c).to_pylist() for c in ("key", "conv_id", "sizes")), *sides)
        number = part.column("part")[0].as_py()
        return pa.table(found | {"part": [number] * len(found["depth"])}, schema=_arrow(NODE))

    nodes = stored(dealt.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(grow, _ddl(NODE)), "nodes")
    several = nodes.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "part")
    merged = stored(several.select(*COUNTS, "ends", "node", "parent").mapInArrow(_merge, _ddl(MERGED)), "merged")

    own = nodes.where("node IS NULL").withColumnRenamed("ends", "ends_sha256")
    every = own.drop("node", "part").unionByName(merged.drop("node"), allowMissingColumns=True)
    above = merged.select(F.col("node").alias("_node"), F.col("conv_id").alias("_id"))
    found = every.join(above, F.col("parent") == F.col("_node"), "left")
    return found.select("conv_id", "depth", F.coalesce("_id", "parent_id").alias("parent_id"), "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
