"""Sources: page folders, staged tables and manifests."""

import os
import tempfile

import pytest

from racetables.schemas import RAW_MANIFEST, RAW_RESULTS
from racetables.session import new_work_dir
from racetables.sources import staging
from racetables.sources.pages import scan_page_folder
from racetables.sources.tables import read_table

from .conftest import data_dir

# Made-up file names and bytes covering spaces, escapes, Cyrillic and case.
FILES = {
    "20230520_rez.htm": b"<h1>a</h1>",
    "20230520_rez (1).HTM": b"<h1>b</h1>",
    "index 100%.htm": b"x",
    "a+b.html": b"y",
    "протокол.htm": "ж".encode("cp1251"),
    "empty.htm": b"",
}


def test_scan_page_folder_keeps_names_and_bytes(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    for name, content in FILES.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    os.makedirs(os.path.join(folder, "nested"))
    with open(os.path.join(folder, "nested", "inner.htm"), "wb") as fh:
        fh.write(b"z")
    got = {r["page_name"]: (r["length"], bytes(r["content"])) for r in scan_page_folder(spark, folder).collect()}
    want = {n: (len(c), c) for n, c in FILES.items() if c}
    assert got == want


def test_manifest_roundtrip_and_empty_manifest(spark):
    folder = new_work_dir(spark, "manifest-test")
    raw = read_table(spark, data_dir("sf0.001"), "raw_results")
    paths = {"events_raw": f"{folder}/e", "distances_raw": f"{folder}/d", "results_raw": f"{folder}/r"}
    staging.write_parquet(raw, paths["results_raw"])
    staging.write_parquet(raw, paths["results_raw"])
    staging.write_manifest(spark, paths, f"{folder}/manifest")
    staging.write_manifest(spark, paths, f"{folder}/manifest")
    assert staging.read_manifest(spark, f"{folder}/manifest", RAW_MANIFEST) == paths
    back = staging.read_parquet(spark, staging.read_manifest(spark, f"{folder}/manifest", RAW_MANIFEST)["results_raw"], RAW_RESULTS)
    assert back.schema == RAW_RESULTS and back.count() == raw.count()
    spark.createDataFrame([], RAW_MANIFEST).write.mode("overwrite").json(f"{folder}/empty")
    with pytest.raises(ValueError):
        staging.read_manifest(spark, f"{folder}/empty", RAW_MANIFEST)


def test_union_by_name(spark):
    raw = read_table(spark, data_dir("odd"), "raw_results")
    reordered = raw.select(*reversed(raw.columns))
    out = staging.union_by_name(spark, [raw, reordered], RAW_RESULTS)
    assert out.columns == RAW_RESULTS.fieldNames() and out.count() == 2 * raw.count()
    assert staging.union_by_name(spark, [], RAW_RESULTS).count() == 0
