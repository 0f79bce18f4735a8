"""Repair a warehouse that blind appends have filled with repeated rows.

Of rows with equal natural keys the one with the smallest key stays, and every reference to the
others is turned to it. The stored tables are left alone: the repaired ones are written beside
them, with the results that became duplicates set aside for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import salted_join
from ..operators.reports import DIMENSION_KEYS, merged_teams

REFERENCES = ["event_id", "group_id", "participant_id"]


def kept_keys(rows: DataFrame, key: str, natural: list[str]) -> DataFrame:
    """Each stored key and the one that stays for its natural key (NULLs equal), as ``kept``."""
    first = rows.groupBy(*natural).agg(F.min(key).alias("kept"))
    # One natural key may be stored very many times, so its rows are spread over salt buckets.
    return salted_join(rows.select(key, *natural), first, natural, null_safe=True).select(key, "kept")


def redirect(rows: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """Turn references ``key`` to the rows that stay; those without a parent row keep their value."""
    columns = [F.coalesce("kept", key).alias(c) if c == key else F.col(c) for c in rows.columns]
    return salted_join(rows, kept, [key], "left").select(*columns)


def repair_warehouse(spark: SparkSession, events: DataFrame, groups: DataFrame, participants: DataFrame,
                     results: DataFrame, output: str) -> None:
    """Write the four tables under ``output``, each event, course and athlete once, teams united.

    Of results that now share all three references the one with the smallest key stays; the others
    go to ``output/race_results_apart``. Repairing repaired tables changes nothing.
    """
    kept_events = kept_keys(events, *DIMENSION_KEYS["race_events"])
    events.join(kept_events.where("event_id = kept"), "event_id", "left_semi").write.parquet(f"{output}/race_events")

    groups = redirect(groups, "event_id", kept_events)
    kept_groups = kept_keys(groups, *DIMENSION_KEYS["group_params"])
    groups.join(kept_groups.where("group_id = kept"), "group_id", "left_semi").write.parquet(f"{output}/group_params")

    kept_people = kept_keys(participants, *DIMENSION_KEYS["participants"])
    merged_teams(participants).select(
        F.col("canonical_id").alias("participant_id"), "full_name", "birth_year", F.col("teams").alias("team")
    ).write.parquet(f"{output}/participants")

    for key, kept in zip(REFERENCES, (kept_events, kept_groups, kept_people), strict=True):
        results = redirect(results, key, kept)
    results.write.parquet(f"{output}/_redirected")
    results = spark.read.parquet(f"{output}/_redirected")
    stay = results.groupBy(*REFERENCES).agg(F.min("result_id").alias("result_id")).select("result_id")
    results.join(stay, "result_id", "left_semi").select(*results.columns).write.parquet(f"{output}/race_results")
    results.join(stay, "result_id", "left_anti").select(*results.columns).write.parquet(f"{output}/race_results_apart")
