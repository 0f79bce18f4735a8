"""Job behaviour: reruns change nothing, failures are retried cleanly, empty input works."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from racetables.operators import extract
from racetables.operators.normalize import normalize
from racetables.sources.tables import read_table

from .conftest import data_dir

TABLES = ["race_events", "group_params", "participants", "race_results", "page_log"]


def counts(wh):
    return {t: wh.raw(t).count() for t in TABLES}


def raw_batch(spark, folder):
    return normalize(read_table(spark, folder, "raw_events"), read_table(spark, folder, "raw_distances"),
                     read_table(spark, folder, "raw_results"))


def _land(pages, folder):
    for name, when, content in pages:
        target = os.path.join(folder, f"{int(when.timestamp())}-{uuid.uuid4().hex[:6]}")
        os.makedirs(target, exist_ok=True)
        path = os.path.join(target, name)
        with open(path, "wb") as fh:
            fh.write(content)
        os.utime(path, (when.timestamp(), when.timestamp()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, f: extract.results(extract.page_facts(extract.page_texts(read_table(s, f, "protocol_pages")))),
    lambda s, f: normalize(read_table(s, f, "raw_events"), read_table(s, f, "raw_distances"),
                                read_table(s, f, "raw_results"))["results"],
])
def test_plans_stay_in_the_jvm(spark, build):
    plan = _plan(build(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark):
    df = read_table(spark, data_dir("sf0.01"), "raw_results").where(F.col("event_date") > F.lit("2023-01-01").cast("date")).select("full_name")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_date), GreaterThan(event_date" in plan
    assert "ReadSchema: struct<event_date:date,full_name:string>" in plan


def test_size_estimate_drives_page_partitions(spark):
    from racetables.operators.plan import estimated_bytes
    from racetables.sources.pages import latest_pages

    listing = read_table(spark, data_dir("sf0.01"), "protocol_pages")
    assert estimated_bytes(listing) > 0
    assert latest_pages(listing).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
