"""JSON log typing, resumable ingestion and the upserting document store."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docfold.sinks.store import DocumentStore
from docfold.sinks.upsert import upsert_by_key
from docfold.sources import jsonlog

FIELDS = [("id", jsonlog.BIGINT), ("flag", jsonlog.INT), ("name", jsonlog.STRING)]

# Made-up log records covering each way a record can be unusable.
RECORDS = [
    (0, '{"id": 1, "flag": 0, "name": "a"}', True),
    (1, '{"id": 2, "flag": 2, "name": null, "extra": [1, 2]}', True),
    (2, '{"id": 3}', True),
    (3, '{"ID": "x", "id": 4}', True),
    (4, '{"id": "5", "flag": 1}', False),
    (5, '{"id": 6, "flag": true}', False),
    (6, '{"id": 7, "name": 12}', False),
    (7, '{"id": 8, "flag": 1.5}', False),
    (8, '{"id": 9, "na', False),
    (9, "", False),
    (10, "null", False),
    (11, "[]", False),
    (12, "<html>gateway timeout</html>", False),
    (13, '{"id": 10} trailing', False),
    (14, None, False),
]


def test_usable_and_unusable_records_partition_the_log(spark):
    log = spark.createDataFrame([(o, v) for o, v, _ in RECORDS], "log_offset long, record_value string")
    good, bad = jsonlog.split_records(log, FIELDS)
    assert sorted(r[0] for r in good.collect()) == [o for o, _, ok in RECORDS if ok]
    assert sorted(r[0] for r in bad.collect()) == [o for o, _, ok in RECORDS if not ok]
    typed = {r["log_offset"]: (r["id"], r["flag"], r["name"]) for r in good.collect()}
    assert typed == {0: (1, 0, "a"), 1: (2, 2, None), 2: (3, None, None), 3: (4, None, None)}


def test_encoded_rows_parse_back(spark):
    df = spark.createDataFrame([(1, 0, "ü \"q\""), (2, None, None)], "id long, flag int, name string")
    enc = df.select(jsonlog.encode_json_log(df).alias("record_value"), F.col("id").alias("log_offset"))
    back = jsonlog.usable_records(enc, FIELDS).select("id", "flag", "name")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert all('"name":null' in r[0] or "name" in r[0] for r in enc.collect())


def test_store_upsert_replaces_whole_documents_and_ignores_replayed_batches(spark, tmp_dir):
    store = DocumentStore(spark, os.path.join(tmp_dir, "store"), "k")
    store.write_snapshot(spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "k string, v string, w string"))
    change = spark.createDataFrame([("a", "9", None), ("c", "3", "z")], "k string, v string, w string")
    store.upsert(change, batch_id=0)
    again = spark.createDataFrame([("a", "bad", "bad")], "k string, v string, w string")
    assert store.upsert(again, batch_id=0) is None
    got = {r["k"]: (r["v"], r["w"]) for r in store.read().collect()}
    assert got == {"a": ("9", None), "b": ("2", "y"), "c": ("3", "z")}
    store.compact(keep=F.col("k") != "b")
    assert sorted(r["k"] for r in store.read().collect()) == ["a", "c"]


def test_upsert_by_key_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "k string, v string, w string")
    changes = spark.createDataFrame(
        [("a", 1, "old", "old"), ("a", 2, "9", None), ("c", 1, "3", "z")], "k string, seq int, v string, w string"
    )
    once = upsert_by_key(target, changes, "k", "seq")
    twice = upsert_by_key(once, changes, "k", "seq")
    want = {("a", "9", None), ("b", "2", "y"), ("c", "3", "z")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_store_compacts_after_a_number_of_batches(spark, tmp_dir):
    store = DocumentStore(spark, os.path.join(tmp_dir, "store"), "k", compact_every=2)
    for i in range(5):
        store.upsert(spark.createDataFrame([(f"k{i % 3}", i)], "k string, v int"), batch_id=i)
    assert store.pending_batches() == 1
    assert {r["k"]: r["v"] for r in store.read().collect()} == {"k0": 3, "k1": 4, "k2": 2}


def test_rejected_scans_are_kept_whole_and_nothing_is_appended_twice(spark, sf001, tmp_dir):
    from docfold.plans import logs, mail

    work = os.path.join(tmp_dir, "typed")
    first = logs.append_typed_scans(spark, sf001, work).count()
    assert first > mail.scans(spark, sf001).count()
    rejected = spark.read.parquet(f"{work}/rejected")
    assert set(rejected.columns) == {*mail.SCAN_COLS, "rule"}
    assert rejected.where("rule = 'bit:is_returned' AND is_returned IN (0, 1)").isEmpty()
    assert rejected.where("rule = 'not_null:imb' AND imb IS NOT NULL").isEmpty()
    count = rejected.count()
    assert count > 0
    assert logs.append_typed_scans(spark, sf001, work).count() == first
    assert spark.read.parquet(f"{work}/rejected").count() == count
