"""The corpus pipeline from raw documents to token ids."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_end_in_ids(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == names, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert docs.select("doc_id").distinct().count() > 700
    ids = corpus_pipeline.run(spark, base)
    assert ids.columns == ["doc_id", "n_tokens", "ids"] and ids.filter("n_tokens < 2").count() == 0
