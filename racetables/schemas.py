"""Declared schemas, column widths and natural keys of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


PAGE_FILE_SCHEMA = _schema(
    ("page_name", StringType(), True),
    ("arrived_at", TimestampType(), True),
    ("content", BinaryType(), True),
)

RAW_EVENTS = _schema(
    ("event_name", StringType(), True),
    ("event_date", DateType(), True),
    ("city", StringType(), True),
)
RAW_DISTANCES = _schema(
    ("event_date", DateType(), True),
    ("group_name", StringType(), True),
    ("cp", IntegerType(), True),
    ("length_km", FloatType(), True),
)
RAW_RESULTS = _schema(
    ("event_date", DateType(), True),
    ("group_name", StringType(), True),
    ("position_number", IntegerType(), True),
    ("full_name", StringType(), True),
    ("team", StringType(), True),
    ("qualification", StringType(), True),
    ("bib_number", IntegerType(), True),
    ("birth_year", IntegerType(), True),
    ("finish_position", IntegerType(), True),
    ("result_time", StringType(), True),
    ("time_gap", StringType(), True),
)
PARTICIPANT_ENTRIES = _schema(
    ("full_name", StringType(), True),
    ("team", StringType(), True),
    ("birth_year", IntegerType(), True),
)

RACE_EVENTS = _schema(
    ("event_id", LongType(), False),
    ("event_date", DateType(), False),
    ("event_name", StringType(), True),
    ("city", StringType(), True),
)
GROUP_PARAMS = _schema(
    ("group_id", LongType(), False),
    ("group_name", StringType(), True),
    ("cp", ShortType(), True),
    ("length_km", DecimalType(6, 2), True),
    ("event_id", LongType(), True),
)
PARTICIPANTS = _schema(
    ("participant_id", LongType(), False),
    ("full_name", StringType(), False),
    ("birth_year", ShortType(), True),
    ("team", ArrayType(StringType()), True),
)
RACE_RESULTS = _schema(
    ("result_id", LongType(), False),
    ("event_id", LongType(), False),
    ("group_id", LongType(), False),
    ("participant_id", LongType(), False),
    ("position_number", IntegerType(), True),
    ("qualification", StringType(), True),
    ("bib_number", ShortType(), True),
    ("finish_position", ShortType(), True),
    ("result_time", StringType(), True),
    ("time_gap", StringType(), True),
)
PAGE_LOG = _schema(
    ("log_id", LongType(), False),
    ("page_name", StringType(), True),
    ("log_date", DateType(), True),
)

WAREHOUSE = {
    "race_events": RACE_EVENTS,
    "group_params": GROUP_PARAMS,
    "participants": PARTICIPANTS,
    "race_results": RACE_RESULTS,
    "page_log": PAGE_LOG,
}

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "race_events": "event_id",
    "group_params": "group_id",
    "participants": "participant_id",
    "race_results": "result_id",
    "page_log": "log_id",
}

# Warehouse widths, in characters.
EVENT_NAME_WIDTH = 100
CITY_WIDTH = 50
GROUP_NAME_WIDTH = 20
TEAM_WIDTH = 50
QUALIFICATION_WIDTH = 10
TIME_WIDTH = 20

# Natural key of a stored fact (one result of one athlete in one course of one event).
FACT_KEY = ["event_date", "event_name", "city", "group_name", "cp", "length_km", "full_name", "birth_year"]
FACT_ATTRS = ["position_number", "qualification", "bib_number", "finish_position", "result_time", "time_gap"]

# Raw manifest and normalised manifest records name the staged paths.
RAW_MANIFEST = _schema(
    ("events_raw", StringType(), True),
    ("distances_raw", StringType(), True),
    ("results_raw", StringType(), True),
)
NORMALIZED_MANIFEST = _schema(
    ("transformed_events", StringType(), True),
    ("transformed_groups", StringType(), True),
    ("transformed_participants", StringType(), True),
    ("transformed_results", StringType(), True),
)
