"""Exact duplicates of texts, found through a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, holding for every text seen so far
the document that stays. A batch of documents is reduced to one row per distinct digest, its new
digests are found by an anti-join that moves only the batch (the index already lies in buckets),
and those are appended. Running a batch again changes nothing and gives the same decisions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.operators.plan import estimated_bytes
from racetables.session import new_work_dir

DOCUMENT_BYTES_PER_BUCKET = 1 << 30


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space count as one blank; null counts as empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256))


class DigestIndex:
    """The index table ``name`` with its files under ``path``; created when it isn't there."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int) -> None:
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def find_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays.

    Returns doc_id, digest, keep_id, group_size (rows of this batch with the same text), repeat
    (1 for the first of rows that repeat a whole doc_id and text) and kept. Of equal texts the
    smallest doc_id stays, unless an earlier batch already put the text in the index. Without an
    index a new one is made in the shared folder. Null ids stay only where no copy has an id.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    if index is None:
        buckets = max(8, math.ceil((estimated_bytes(docs) or 0) / DOCUMENT_BYTES_PER_BUCKET))
        index = DigestIndex(spark, "digests_" + work[-12:], f"{work}/index", buckets)

    docs.select("doc_id", text_digest(F.col("text")).alias("digest")).groupBy("digest", "doc_id").agg(
        F.count("*").alias("n_rows")
    ).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")

    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    index.append(groups.join(index.read(), "digest", "left_anti"))
    known = index.read().withColumnRenamed("keep_id", "known_id")
    groups.join(known, "digest").select("digest", F.col("known_id").alias("keep_id"), "group_size").write.parquet(f"{work}/groups")

    # Both sides come from files, so that adaptive execution can split a text copied very often.
    decided = rows.join(spark.read.parquet(f"{work}/groups"), "digest")
    return decided.withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows"))).select(
        "doc_id", "digest", "keep_id", "group_size", "repeat",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see find_copies."""
    decisions = find_copies(docs, index)
    stay = decisions.groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), F.max("repeat").alias("repeats"))
    stay = stay.where("kept").select("doc_id", "digest", "repeats")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("key"))
    joined = rows.join(stay, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("digest")))
    return joined.where("repeats = 1").select("row.*").unionByName(joined.where("repeats > 1").dropDuplicates(["id", "key"]).select("row.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    found = find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
