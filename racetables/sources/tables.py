"""Reading the project's tables from a folder of parquet files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import (
    GROUP_PARAMS,
    PAGE_FILE_SCHEMA,
    PAGE_LOG,
    PARTICIPANTS,
    RACE_EVENTS,
    RACE_RESULTS,
    RAW_DISTANCES,
    RAW_EVENTS,
    RAW_RESULTS,
)

SCHEMAS = {
    "protocol_pages": PAGE_FILE_SCHEMA,
    "page_log": PAGE_LOG,
    "raw_events": RAW_EVENTS,
    "raw_distances": RAW_DISTANCES,
    "raw_results": RAW_RESULTS,
    "race_events": RACE_EVENTS,
    "group_params": GROUP_PARAMS,
    "participants": PARTICIPANTS,
    "partner_participants": PARTICIPANTS,
    "race_results": RACE_RESULTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A project table ``name`` under ``folder`` (``name.parquet``), read with its declared schema.

    Declared columns are all nullable on read; constraints are checked, not assumed.
    """
    schema = SCHEMAS[name]
    from pyspark.sql.types import StructField, StructType

    relaxed = StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(relaxed).parquet(table_path(folder, name))
