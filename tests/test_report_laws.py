"""Laws of the participant repair reports."""

from racetables.operators import normalize
from racetables.plans.repair import repair_warehouse
from racetables.sources.tables import read_table

from .conftest import data_dir


def test_repairing_twice_changes_nothing(spark, tmp_path):
    tables = ["race_events", "group_params", "participants", "race_results"]
    once, twice = f"{tmp_path}/once", f"{tmp_path}/twice"
    repair_warehouse(spark, *[read_table(spark, data_dir("odd"), t) for t in tables], once)
    repair_warehouse(spark, *[spark.read.parquet(f"{once}/{t}") for t in tables], twice)
    for table in tables:
        a, b = (spark.read.parquet(f"{folder}/{table}") for folder in (once, twice))
        assert not a.isEmpty() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert spark.read.parquet(f"{twice}/race_results_apart").isEmpty()
