"""Connected components of a graph of any size, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): node, component.

    In every round each node points at its smallest neighbour, pointers are followed twice, and
    the graph is redrawn between the nodes pointed at. Edges within a component vanish quickly,
    so few rounds are needed. Each round is written under ``folder``; joins read from files on
    both sides, which lets adaptive execution split a node with very many neighbours.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def drawn(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def follow(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
        to = pointers.select(F.col("node").alias("_node"), F.col("to").alias("_to"))
        return df.join(to, F.col(column) == F.col("_node"), "left").withColumn(column, F.coalesce("_to", column)).drop("_node", "_to")

    pairs, labels, turn = stored(drawn(edges), "pairs-0"), None, 0
    while not pairs.isEmpty():
        turn += 1
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to")), f"nearest-{turn}")
        pointers = stored(follow(nearest, "to", nearest), f"pointers-{turn}")
        labels = stored(pointers if labels is None else follow(labels, "to", pointers), f"labels-{turn}")
        pairs = stored(drawn(follow(follow(pairs, "a", pointers), "b", pointers)), f"pairs-{turn}")
    if labels is None:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("to").alias("component"))
