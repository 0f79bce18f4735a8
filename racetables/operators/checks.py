"""Integrity checks a relational warehouse would enforce, as tables of violations.

Each check returns a DataFrame; the load job acts on it before any write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT_KEY
from .link import link_groups_to_events
from .joins import salted_join


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def count_nulls(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, violations) for each required column; zero counts kept."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    counts = table.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns]))
    return counts.select(F.lit(table_name).alias("table_name"), stacked.alias("s")).select(
        "table_name", "s.column_name", F.col("s.violations").cast("bigint").alias("violations")
    )


def check_not_null(raw_events: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Rows lacking an event date or a participant name, which the warehouse requires."""
    return count_nulls(raw_events, "raw_events", ["event_date"]).unionByName(
        count_nulls(raw_results, "raw_results", ["full_name"])
    )


def duplicate_keys(facts: DataFrame, key: list[str] = FACT_KEY) -> DataFrame:
    """Natural keys occurring in more than one row (NULLs equal), with their count n."""
    return facts.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def missing_references(child: DataFrame, table_name: str, id_col: str, ref_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parents = parent.select(F.col(parent_key).alias(ref_col)).distinct()
    orphans = child.select(id_col, ref_col).where(F.col(ref_col).isNotNull()).join(parents, ref_col, "left_anti")
    return orphans.select(
        F.lit(table_name).alias("table_name"),
        F.lit(ref_col).alias("column_name"),
        F.col(id_col).alias("row_id"),
        F.col(ref_col).alias("missing_id"),
    )


def check_foreign_keys(events: DataFrame, groups: DataFrame, participants: DataFrame, results: DataFrame) -> DataFrame:
    return _union([
        missing_references(groups, "group_params", "group_id", "event_id", events, "event_id"),
        missing_references(results, "race_results", "result_id", "event_id", events, "event_id"),
        missing_references(results, "race_results", "result_id", "group_id", groups, "group_id"),
        missing_references(results, "race_results", "result_id", "participant_id", participants, "participant_id"),
    ])


def _count_over(table: DataFrame, table_name: str, checks: dict[str, object]) -> DataFrame:
    counts = table.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("overflow")) for c in checks]))
    return counts.select(F.lit(table_name).alias("table_name"), stacked.alias("s")).select(
        "table_name", "s.column_name", F.col("s.overflow").cast("bigint").alias("overflow")
    )


def _outside_smallint(c: str):
    return ~F.col(c).between(-32768, 32767)


def conform_types(raw_events: DataFrame, raw_distances: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Staged values that do not fit the warehouse column types and widths, per column."""
    two_places = F.call_function("format_number", F.col("length_km").cast("double"), F.lit("0.00")).cast("double")
    return _union([
        _count_over(raw_events, "raw_events", {
            "event_name": F.length("event_name") > 100,
            "city": F.length("city") > 50,
        }),
        _count_over(raw_distances, "raw_distances", {
            "group_name": F.length("group_name") > 20,
            "cp": _outside_smallint("cp"),
            "length_km": F.abs(two_places) >= 10000,
        }),
        _count_over(raw_results, "raw_results", {
            "qualification": F.length("qualification") > 10,
            "result_time": F.length("result_time") > 20,
            "time_gap": F.length("time_gap") > 20,
            "bib_number": _outside_smallint("bib_number"),
            "birth_year": _outside_smallint("birth_year"),
            "finish_position": _outside_smallint("finish_position"),
        }),
    ])


def shared_date_events(events: DataFrame) -> DataFrame:
    """Dates with two or more distinct events, where date linking multiplies rows."""
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("events"))
        .where("events > 1")
    )


def unmatched_results(events: DataFrame, groups: DataFrame, results: DataFrame) -> DataFrame:
    """Results the load would drop, with the first reason: no_event, no_course, no_participant."""
    dates = events.select("event_date").where(F.col("event_date").isNotNull()).distinct().withColumn("_has_event", F.lit(True))
    courses = (
        link_groups_to_events(groups, events).select("event_date", "group_name").distinct().withColumn("_has_course", F.lit(True))
    )
    flagged = salted_join(results, dates, ["event_date"], "left")
    flagged = salted_join(flagged, courses, ["event_date", "group_name"], "left")
    reason = (
        F.when(F.col("_has_event").isNull(), F.lit("no_event"))
        .when(F.col("_has_course").isNull(), F.lit("no_course"))
        .when(F.col("full_name").isNull() | F.col("birth_year").isNull(), F.lit("no_participant"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*results.columns, "reason")
