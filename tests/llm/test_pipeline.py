from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_every_stage_but_the_last_returns_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= n
        n = docs.count()
    assert docs.filter("text like '%@%.example.com%'").count() == 0
    packed = run(spark, folder)
    assert packed.select("doc_id").distinct().count() == n
    assert packed.filter("ids is null or octet_length(ids) != 4 * length").count() == 0
