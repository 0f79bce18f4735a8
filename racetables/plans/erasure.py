"""Erase athletes from page files, staged results and the warehouse, so that no later load brings them back.

Stored files are never changed. What stays is written to new folders; once readers use these, delete the old
ones and the session's scratch folder, which still hold the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.erasure import UPLOAD, masked_uploads, without_athletes
from ..session import new_work_dir
from ..sources.warehouse import Warehouse, path_exists
from .corrections import loaded_uploads, record_uploads
from .load import FACT_TYPES


def cleaned_listing(listing: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``listing`` with the ``cleaned`` uploads in place of the original ones, for later loads."""
    return listing.join(cleaned.select(*UPLOAD), UPLOAD, "left_anti").select(*UPLOAD, "content").unionByName(cleaned.select(*UPLOAD, "content"))


def copy_without(wh: Warehouse, requests: DataFrame, root: str) -> Warehouse:
    """A copy of the warehouse under ``root`` without requested athletes, their results and the facts of
    theirs that loads set aside. Retracted rows and staged files aren't copied."""
    copy = Warehouse(wh.spark, root)
    copy.setup()
    write_id = copy.new_write_id("erasure")
    for table in ("race_events", "group_params", "page_log"):
        copy.append(table, wh.read(table), write_id)
    people = wh.read("participants")
    copy.append("participants", without_athletes(people, requests), write_id)
    # The few who go, rather than all who stay, are looked up in the results.
    ids = new_work_dir(wh.spark, "erased-ids")
    people.join(copy.read("participants"), "participant_id", "left_anti").select("participant_id").write.parquet(ids)
    copy.append("race_results", wh.read("race_results").join(wh.spark.read.parquet(ids), "participant_id", "left_anti"), write_id)
    if path_exists(wh.spark, f"{wh.root}/set_aside"):
        apart = wh.spark.read.parquet(f"{wh.root}/set_aside").select(*FACT_TYPES, "reason")
        without_athletes(apart, requests).write.parquet(copy.set_aside(write_id))
    record_uploads(copy, loaded_uploads(wh), "erasure")
    return copy


def erase_athletes(requests: DataFrame, listing: DataFrame, results: DataFrame, wh: Warehouse, output: str) -> DataFrame:
    """Erase the athletes of ``requests`` (full_name, birth_year) and write what stays under ``output``.

    ``output/pages`` gets the uploads of ``listing`` that named them, masked; ``output/results`` the staged
    raw ``results`` without theirs; ``output/warehouse`` the warehouse without them. A run that was stopped
    is repeated with a new ``output``. Returns the masked uploads: page_name, arrived_at, places, content.
    """
    spark = wh.spark
    asking = new_work_dir(spark, "erasure-requests")
    requests.select("full_name", F.col("birth_year").cast("int").alias("birth_year")).distinct().write.parquet(asking)
    requests = spark.read.parquet(asking)
    masked_uploads(listing, requests).write.parquet(f"{output}/pages")
    without_athletes(results, requests).write.parquet(f"{output}/results")
    copy_without(wh, requests, f"{output}/warehouse")
    return spark.read.parquet(f"{output}/pages")
