"""Links on dates with many events: right rows, and only results are shuffled, not every pair."""

import datetime
import glob
import os
import re
from collections import Counter

import pytest

from racetables import catalog
from racetables.operators.normalize import normalize
from racetables.session import new_work_dir

DAY = datetime.date(2024, 5, 12)


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up staged tables: 30 events on one date, one of them without name and city; one result twice."""
    path = new_work_dir(spark, "links-test")
    events = [(f"Кубок {i}" if i else None, DAY, "Воронеж" if i else None) for i in range(30)]
    courses = [(DAY, "М21", 18, 7.5), (DAY, "М21", 19, 7.5), (DAY, "Ж21", 15, 5.5)]
    people = [("М21", 1, "Иванов Иван", 1990), ("М21", 1, "Иванов Иван", 1990), ("Ж21", 2, "Петрова Анна", 1992), ("Ж21", 3, "Сидорова Ольга", None), ("Open", 4, "Иванов Иван", 1990)]
    results = [(DAY, group, n, name, "Азимут", "КМС", n, year, n, "00:45:10", "+00:00") for group, n, name, year in people]
    spark.createDataFrame(events, "event_name string, event_date date, city string").write.parquet(f"{path}/raw_events.parquet")
    spark.createDataFrame(courses, "event_date date, group_name string, cp int, length_km float").write.parquet(f"{path}/raw_distances.parquet")
    spark.createDataFrame(results, "event_date date, group_name string, position_number int, full_name string, team string, qualification string, "
                                   "bib_number int, birth_year int, finish_position int, result_time string, time_gap string").write.parquet(f"{path}/raw_results.parquet")
    return path


@pytest.fixture
def shuffled(spark):
    """The columns that each shuffle of a DataFrame carries, when no side of a join is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def columns(df):
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        return [set(re.findall(r"(\w+)#", found)) for found in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)]

    yield columns
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_results_are_shuffled_before_they_meet_their_events(spark, folder, shuffled):
    found = catalog.link_results_to_groups(spark, folder)
    carried = shuffled(found)
    assert carried and not any({"event_name", "full_name"} <= columns for columns in carried)
    assert Counter((r.full_name, r.group_name, r.cp) for r in found.collect()) == {
        ("Иванов Иван", "М21", 18): 60, ("Иванов Иван", "М21", 19): 60, ("Петрова Анна", "Ж21", 15): 30, ("Сидорова Ольга", "Ж21", 15): 30}


def test_facts_are_not_shuffled(spark, folder, shuffled):
    found = catalog.link_results_to_participants(spark, folder)
    carried = shuffled(found)
    assert carried and not any({"event_name", "full_name"} <= columns for columns in carried)
    assert Counter((r.full_name, r.cp) for r in found.collect()) == {("Иванов Иван", 18): 60, ("Иванов Иван", 19): 60, ("Петрова Анна", 15): 30}


def test_repeats_are_counted_before_they_meet_their_events(spark, folder, shuffled):
    found = catalog.check_unique(spark, folder)
    carried = shuffled(found)
    assert carried and not any({"event_name", "full_name"} <= columns for columns in carried)
    rows = found.collect()
    assert len(rows) == 60 and {(r.full_name, r.n) for r in rows} == {("Иванов Иван", 2)} and len({(r.event_name, r.cp) for r in rows}) == 60
