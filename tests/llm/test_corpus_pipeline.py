"""The corpus pipeline over a folder of tables: each stage's decisions take effect."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_columns_and_only_known_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, small), name)
        assert 0 < docs.count() <= before
        before = docs.count()
        if name != "encoding":
            assert docs.columns == columns
    assert docs.columns == ["doc_id", "n_tokens", "token_ids"]
    assert docs.count() == docs.select("doc_id").distinct().count() < spark.read.parquet(f"{small}/documents.parquet").count()
