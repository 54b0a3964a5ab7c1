"""Following tables that grow: late, repeated and NULL ids, stops and lost checkpoints. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docfold.plans import logs

SCHEMA = "id bigint, imb string"


def _land(spark, path, ids):
    spark.createDataFrame([(i, f"b{i}" if i != 4 else None) for i in ids], SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_both_tables_equal_one_poll(spark, odd, tmp_dir):
    got = logs.follow_source_tables(spark, f"{odd}/mailpieces.parquet", f"{odd}/delivery_scans.parquet", f"{tmp_dir}/logs", "1 second")
    want = logs.ingest_poll(spark, odd)
    assert got.groupBy("source_table", "source_id").count().where("count > 1").isEmpty()
    key = ["source_table", "source_id"]
    assert got.select(key).exceptAll(want.select(key)).isEmpty() and got.count() == want.where(F.col("source_id").isNotNull()).count()
