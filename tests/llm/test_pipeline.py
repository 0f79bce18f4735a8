import os

import corpus_pipeline
from racetables.session import new_work_dir


def test_stages_hand_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, work, counts = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "stages"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        counts.append(docs.select("doc_id").distinct().count())
        assert docs.columns == columns, name
        stage(spark, docs, folder).write.parquet(f"{work}/{len(counts)}")
        docs = spark.read.parquet(f"{work}/{len(counts)}")
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[-1]
    assert docs.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024
