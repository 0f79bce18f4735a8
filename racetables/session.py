"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "racetables") -> SparkSession:
    """A session tuned for the ETL: ANSI off-by-default casts are avoided, AQE on, UTC time."""
    builder = SparkSession.builder
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's staged data.

    Staged data must live where every executor can read it. A session on one machine that names
    no checkpoint folder gets a temporary one; on a cluster that is an error.
    """
    root = shared_dir(spark)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="racetables-"))
        root = shared_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; staged data needs a shared folder")
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
