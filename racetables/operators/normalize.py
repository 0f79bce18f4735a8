"""Normalisation of a staged raw batch: cut to warehouse widths, then deduplicate.

Strings are cut before ``distinct``, so values that differ only past the width merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import truncate
from ..schemas import CITY_WIDTH, EVENT_NAME_WIDTH, GROUP_NAME_WIDTH, QUALIFICATION_WIDTH, RAW_RESULTS, TEAM_WIDTH


def truncate_events(raw_events: DataFrame) -> DataFrame:
    """Event name cut to 100 characters and city to 50; every row kept."""
    return raw_events.select(
        truncate(F.col("event_name"), EVENT_NAME_WIDTH).alias("event_name"),
        "event_date",
        truncate(F.col("city"), CITY_WIDTH).alias("city"),
    )


def distinct_events(raw_events: DataFrame) -> DataFrame:
    return truncate_events(raw_events).distinct()


def distinct_groups(raw_distances: DataFrame) -> DataFrame:
    return raw_distances.select(
        "event_date",
        truncate(F.col("group_name"), GROUP_NAME_WIDTH).alias("group_name"),
        "cp",
        "length_km",
    ).distinct()


def distinct_participants(raw_results: DataFrame) -> DataFrame:
    return raw_results.select(
        "full_name",
        truncate(F.col("team"), TEAM_WIDTH).alias("team"),
        "birth_year",
    ).distinct()


def project_results(raw_results: DataFrame) -> DataFrame:
    """The eleven result columns, qualification cut to 10; every row kept."""
    return raw_results.select(
        *[
            truncate(F.col(c), QUALIFICATION_WIDTH).alias(c) if c == "qualification" else F.col(c)
            for c in RAW_RESULTS.fieldNames()
        ]
    )


def participant_teams(entries: DataFrame) -> DataFrame:
    """One row per (full_name, birth_year) with the sorted set of its non-NULL teams ('' kept)."""
    return entries.groupBy("full_name", "birth_year").agg(F.array_sort(F.collect_set("team")).alias("teams"))


def normalize(raw_events: DataFrame, raw_distances: DataFrame, raw_results: DataFrame) -> dict[str, DataFrame]:
    """The four normalised tables of a batch."""
    return {
        "events": distinct_events(raw_events),
        "groups": distinct_groups(raw_distances),
        "participants": distinct_participants(raw_results),
        "results": project_results(raw_results),
    }
