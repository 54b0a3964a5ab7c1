"""The corpus pipeline keeps clean documents and its stages' decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, left, odd)
        assert new.columns == docs.columns
        assert 0.6 * left.count() < new.count() <= left.count()
        left = new
    assert corpus_pipeline.run(spark, odd).where("taken <= 0 or taken > 2 * size").count() == 0
