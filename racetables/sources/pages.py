"""Page files: listing, and the latest version of each name."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.plan import estimated_bytes
from ..session import new_work_dir


def scan_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of a folder: page_name (last path segment as named), length, content.

    No recursion and no extension filter. Spark's binary-file source skips empty files and
    names starting with '_' or '.'. The name is the last segment of ``path``, which keeps
    spaces and other characters as named.
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.substring_index(F.col("path"), "/", -1).alias("page_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length"),
        F.col("content"),
    )


# Page parsing is CPU-bound regex work, so tasks get tens of megabytes of pages each.
PAGE_BYTES_PER_TASK = 32 << 20
# A list of wanted pages up to this size is sent to every task that scans pages.
BROADCAST_BYTES = 10 << 20


def latest_pages(listing: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """One row per page_name: its latest arrival and those bytes, without the names in ``skip``.

    Names and arrival times are picked first, from these two small columns, and written to the
    shared folder. Page bytes are read after that, and those of no wanted page are dropped where
    they are scanned. Rows equal in page_name and arrived_at are copies, of which one is kept.
    The number of partitions follows the size of the listing.
    """
    spark = listing.sparkSession
    newest = listing.groupBy("page_name").agg(F.max("arrived_at").alias("latest"))
    if skip is not None:
        newest = newest.join(skip, "page_name", "left_anti")
    path = new_work_dir(spark, "wanted-pages")
    newest.write.parquet(path)
    wanted = spark.read.parquet(path).select(F.col("page_name").alias("wanted"), "latest")

    partitions = max(2 * spark.sparkContext.defaultParallelism, math.ceil((estimated_bytes(listing) or 0) / PAGE_BYTES_PER_TASK))
    match = (F.col("page_name") == F.col("wanted")) & (F.col("arrived_at") == F.col("latest"))
    if (estimated_bytes(wanted) or BROADCAST_BYTES) < BROADCAST_BYTES:
        pages = listing.join(F.broadcast(wanted), match, "left_semi").repartition(partitions, "page_name", "arrived_at")
    else:
        # The join deals all pages by name; the aggregate below reuses that.
        pages = listing.join(wanted.repartition(partitions, "wanted", "latest"), match, "left_semi")
    return pages.groupBy("page_name", "arrived_at").agg(F.first("content").alias("content"))
