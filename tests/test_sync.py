"""A lasting target: polls that add up to one sync, stops, and reruns without input."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from docfold.plans import documents, mail, sync
from docfold.sinks.store import DocumentStore

AS_OF = "2026-12-20 00:00:00"


@pytest.fixture(scope="module")
def small():
    return f"{data_dir()}/sf0.001"


def _earlier(spark, root, folder, share=0.8):
    """The tables as they were when only the first rows had arrived."""
    for name, column in [
        (mail.PIECES, mail.PIECE_ID),
        (mail.SCANS, mail.SCAN_ID),
        (mail.PIECE_LOG, "log_offset"),
        (mail.SCAN_LOG, "log_offset"),
    ]:
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        low, high = rows.agg(F.min(column), F.max(column)).first()
        rows.where(F.col(column) <= low + int((high - low) * share)).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{root}/{mail.DOCUMENTS}.parquet").write.parquet(f"{folder}/{mail.DOCUMENTS}.parquet")
    return folder


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_two_syncs_of_one_target_equal_one(spark, small, tmp_dir, monkeypatch):
    target = os.path.join(tmp_dir, "target")
    first = _earlier(spark, small, os.path.join(tmp_dir, "earlier"))
    documents.sync_documents(spark, first, AS_OF, target)

    publish = DocumentStore._publish
    monkeypatch.setattr(DocumentStore, "_publish", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        documents.sync_documents(spark, small, AS_OF, target)
    monkeypatch.setattr(DocumentStore, "_publish", publish)

    got = documents.sync_documents(spark, small, AS_OF, target)
    assert _same(got, documents.sync_documents(spark, small, AS_OF))
    store = sync.target_store(spark, target)
    whole, update = store.notes()["history"]
    assert 0 < update["inserted"] + update["replaced"] < whole["inserted"] + whole["replaced"]

    before = len(store.commits())
    documents.sync_documents(spark, small, AS_OF, target)
    assert len(store.commits()) == before
    bad = sync.quarantined_records(spark, target)
    unusable = documents_unusable(spark, small)
    assert _same(bad, unusable)


def documents_unusable(spark, root):
    from docfold.plans.logs import malformed_records

    return malformed_records(spark, root).select("topic", "log_offset", "record_value")


def test_a_row_that_lands_after_its_log_record_replaces_it(spark, tmp_dir):
    # Made-up rows: scan 7 is logged for barcode B, then lands for barcode A.
    def tables(folder, scans):
        spark.sql("SELECT 1L AS mailpiece_id, 'A' AS imb UNION ALL SELECT 2L, 'B'").selectExpr(
            *[
                c if c in ("mailpiece_id", "imb") else f"CAST(NULL AS {kind}) AS {c}"
                for c, kind in zip(
                    mail.PIECE_COLS, ["", "bigint", *["string"] * 7, *["timestamp_ntz"] * 3], strict=True
                )
            ]
        ).write.parquet(f"{folder}/{mail.PIECES}.parquet")
        rows = spark.createDataFrame(scans, "delivery_scan_id long, imb string")
        kinds = ["timestamp_ntz", "string", "string", "int", "int", "string", "timestamp_ntz", "timestamp_ntz"]
        rows.select("*", *[F.lit(None).cast(k).alias(c) for c, k in zip(mail.SCAN_COLS[2:], kinds, strict=True)]).write.parquet(
            f"{folder}/{mail.SCANS}.parquet"
        )
        log = "log_offset long, record_value string, published_at timestamp_ntz"
        spark.createDataFrame([], log).write.parquet(f"{folder}/{mail.PIECE_LOG}.parquet")
        spark.createDataFrame([(0, '{"delivery_scan_id": 7, "imb": "B"}', None)], log).write.parquet(
            f"{folder}/{mail.SCAN_LOG}.parquet"
        )
        return folder

    target = os.path.join(tmp_dir, "target")

    def histories(root):
        sync.poll_sources(spark, root, target, AS_OF)
        docs = sync.target_store(spark, target).read()
        return {r["imb"]: [s["delivery_scan_id"] for s in r["scans"] or []] for r in docs.collect()}

    assert histories(tables(os.path.join(tmp_dir, "one"), [(3, "A")])) == {"A": [3], "B": [7]}
    assert histories(tables(os.path.join(tmp_dir, "two"), [(3, "A"), (7, "A")])) == {"A": [3, 7], "B": []}


def test_cycles_end_where_one_sync_does_and_resume(spark, small, tmp_dir):
    target = os.path.join(tmp_dir, "target")
    report = sync.run_sync_cycles(spark, small, cycle_days=20, target=target).orderBy("cycle").collect()
    live = 0
    for row in report:
        assert row["cycle"] == 1 or row["live"] == live + row["inserted"] - row["expired"]
        live = row["live"]
    store = sync.target_store(spark, target)
    commits = len(store.commits())
    assert sync.run_sync_cycles(spark, small, cycle_days=20, target=target).orderBy("cycle").collect() == report
    assert len(store.commits()) == commits
    # A sync keeps stored documents of barcodes without a source; the cycles start without them.
    sources = mail.all_piece_sources(spark, small).select(mail.KEY)
    whole = documents.sync_documents(spark, small, report[-1]["cycle_end"]).join(sources, mail.KEY, "left_semi")
    assert _same(mail.stored_scans_as_text(store.read()).select(*whole.columns), whole)


def test_upkeep_keeps_the_marks_and_newer_documents(spark, small, tmp_dir):
    target = os.path.join(tmp_dir, "target")
    documents.sync_documents(spark, small, AS_OF, target)
    store = sync.target_store(spark, target)
    marks = store.notes()
    documents.expire_documents(spark, small, AS_OF, target)
    documents.compact_document_collection(spark, small, AS_OF, target)
    assert marks.items() <= store.notes().items()
    # A document that is newer than all batches.
    newer = store.read().where("name IS NOT NULL").limit(1).withColumn("name", F.lit("newer"))
    store.upsert(spark.createDataFrame(newer.collect(), newer.schema))
    documents.compact_document_collection(spark, small, AS_OF, target)
    documents.sync_documents(spark, small, AS_OF, target)
    assert store.read().where("name = 'newer'").count() == 1
    assert marks["polls"] == store.notes()["polls"]


def test_the_first_cycle_takes_what_came_before_it(spark, small):
    cycles = sync.run_sync_cycles(spark, small, start="2027-06-01 00:00:00").collect()
    assert len(cycles) == 1 and cycles[0]["cycle"] == 1
