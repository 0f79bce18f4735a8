"""Staged tables between jobs: Parquet datasets plus a one-record JSON path manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a staged table."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a staged table with its declared schema, never an inferred one."""
    return spark.read.schema(schema).parquet(path)


def write_manifest(spark: SparkSession, paths: dict[str, str], path: str) -> None:
    """Replace the manifest: one JSON record mapping dataset names to their paths."""
    spark.createDataFrame([paths]).coalesce(1).write.mode("overwrite").json(path)


def read_manifest(spark: SparkSession, path: str, schema: StructType) -> dict[str, str]:
    """The manifest's first record; fails when the manifest holds no record."""
    records = spark.read.schema(schema).json(path)
    first = records.head(1)
    if not first:
        raise ValueError(f"manifest is empty or missing: {path}")
    return first[0].asDict()


def union_by_name(spark: SparkSession, frames: list[DataFrame], schema: StructType) -> DataFrame:
    """Bag union of tables matched by column name; no tables gives an empty typed table."""
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames).select(*schema.fieldNames())
