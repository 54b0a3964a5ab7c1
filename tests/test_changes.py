"""Changes of a collection as a changelog, and differences between tables with repeated keys; rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from docfold.operators.quality import diff_collections, diff_rows
from docfold.plans import documents, mail, publish


def _docs(spark, rows):
    return spark.createDataFrame(rows, "k string, value string")


def _got(df):
    return sorted(((r["k"], r["op"], r["value"]) for r in df.collect()), key=str)


def test_a_second_publication_holds_only_what_a_new_scan_changed(spark, tmp_dir):
    root = os.path.join(tmp_dir, "tables")
    shutil.copytree(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), root)
    # The copy of a read-only folder is read-only as well.
    os.chmod(root, 0o755)
    target = os.path.join(tmp_dir, "target")
    assert publish.publish_document_changes(spark, root, target=target).count() > 0
    assert publish.publish_document_changes(spark, root, target=target).count() == 0
    # One more scan, made up for this test, of a piece that stays in the collection.
    scans = spark.read.parquet(f"{root}/{mail.SCANS}.parquet")
    kept = documents.sync_documents(spark, root).agg(F.max("imb")).first()[0]
    new = scans.orderBy(F.desc(mail.SCAN_ID)).limit(1).withColumns({mail.SCAN_ID: F.lit(10**12), "imb": F.lit(kept)})
    grown = os.path.join(tmp_dir, "grown.parquet")
    scans.unionByName(new).write.parquet(grown)
    os.remove(f"{root}/{mail.SCANS}.parquet")
    shutil.copytree(grown, f"{root}/{mail.SCANS}.parquet")
    got = publish.publish_document_changes(spark, root, target=target).collect()
    assert [(r["imb_key"], r["op"]) for r in got] == [(kept, "replace")]
    assert '"delivery_scan_id":1000000000000' in got[0]["value"]


def test_rows_with_repeated_keys_are_compared_field_by_field(spark):
    schema = "k string, id long, x string, y long"
    source = [("a", 1, "s", 1), ("a", 1, "s", 1), ("a", 2, None, 5), ("a", 3, "s", None), ("b", 4, None, None)]
    target = [("a", 1, "s", 1), ("a", 2, "", 5), ("a", 3, "s", None), ("a", 3, "t", 7), ("b", 5, None, None), ("b", 5, None, 1)]
    got = diff_rows(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), ["k", "id"], ["y", "x"])
    assert sorted(map(tuple, got.collect())) == [
        ("a", 2, "changed", ["x"]),
        ("a", 3, "changed", ["x", "y"]),
        ("b", 4, "missing", None),
        ("b", 5, "extra", None),
    ]


def test_long_arrays_are_compared_by_content_order_and_nulls(spark):
    schema = "k int, items array<struct<a: int, b: int>>"
    one = {1: [(1, None)], 2: [(1, 2), (3, 4)], 3: None, 4: [(5, 6)], 5: [None]}
    two = {1: [(None, 1)], 2: [(3, 4), (1, 2)], 3: [], 4: [(5, 6)], 5: [(None, None)]}
    sides = [spark.createDataFrame(list(rows.items()), schema) for rows in (one, two)]
    found = diff_collections(*sides, "k", ["items"])
    assert sorted(map(tuple, found.collect())) == [(k, "changed", ["items"]) for k in (1, 2, 3, 5)]
    # Whole arrays would be moved and sorted with their documents.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan[plan.index("Join") :]


def test_a_long_history_is_published_in_parts_with_the_same_record(spark, tmp_dir, sf001):
    root = os.path.join(tmp_dir, "tables")
    piece = {"address_line_1": '1 "A" St', "state": "NY", "zip_code": "10001", "statement_gen_date": dt.datetime(2026, 9, 1)}
    pieces = [{**piece, mail.PIECE_ID: i, "imb": imb} for i, imb in enumerate(["long", "short", "unscanned", "long", "no ids"])]
    scan = {"delivery_status": "A,[]", "scan_datetime": dt.datetime(2026, 9, 2), "scan_zipcode": "10001", "is_returned": 1}
    ids = {"long": [200_000, 3, 70_000, 3, None, 12], "short": [5], "no parent": [6, 7, 8, 9], "no ids": [None] * 4, None: [1] * 4}
    scans = [{**scan, mail.SCAN_ID: i, "imb": imb} for imb, of_one in ids.items() for i in of_one]
    for name, rows in ((mail.PIECES, pieces), (mail.SCANS, scans)):
        schema = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        rows = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    (whole,) = documents.document_changelog_records(spark, root)
    ordinary, long = documents.document_changelog_records(spark, root, hot_key_rows=3)
    assert {r["imb_key"] for r in long.collect()} == {"long", "no ids"}
    assert sorted(ordinary.unionByName(long).collect()) == sorted(whole.collect())
    values = {r["imb_key"]: json.loads(r["value"]) for r in long.collect()}
    assert [s[mail.SCAN_ID] for s in values["long"]["scans"]] == [3, 12, 70_000, 200_000]
    assert values["no ids"]["scans"] is None
