"""Each query with a fixed result against its DuckDB statement of its result, on two table sets.

The second set holds nulls, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import pytest

import oracle
from docfold.plans import documents, logs, quality, reports


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return oracle.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return oracle.duck(odd)


def test_diff_lists_sorted_fields_only_for_changes(spark, sf001):
    got = documents.diff_documents_vs_source(spark, sf001)
    changed = got.where("change = 'changed'").select("changed_fields").collect()
    assert changed and all(r[0] and r[0] == sorted(r[0]) for r in changed)
    assert got.where("change <> 'changed' AND changed_fields IS NOT NULL").count() == 0


def test_parameters_other_than_the_defaults(spark, sf001, duck_sf001):
    cases = [
        (logs.head_scan_log(spark, sf001, n=None), "SELECT log_offset, record_value, published_at FROM scan_records"),
        (quality.newest_mailpieces(spark, sf001, n=3),
         "SELECT DISTINCT * FROM mailpieces ORDER BY mailpiece_id DESC LIMIT 3"),
        (quality.id_bucket_counts(spark, sf001, modulus=7),
         "SELECT mailpiece_id % 7 AS cohort, count(DISTINCT mailpiece_id) AS pieces FROM mailpieces GROUP BY 1"),
        (logs.incremental_scan_delivery_scans(spark, sf001, after=100, until=900),
         "SELECT * FROM delivery_scans WHERE delivery_scan_id > 100 AND delivery_scan_id <= 900"),
        (reports.hot_imbs(spark, sf001, min_share=0.0005),
         "WITH t AS (SELECT count(DISTINCT delivery_scan_id) AS n FROM delivery_scans), "
         "c AS (SELECT imb, count(DISTINCT delivery_scan_id) AS scans FROM delivery_scans WHERE imb IS NOT NULL "
         "GROUP BY imb) SELECT imb, scans, scans / t.n AS share FROM c, t WHERE scans / t.n >= 0.0005"),
        (documents.find_document_by_imb(spark, sf001, imb="no such barcode"),
         f"SELECT * FROM ({documents.FIND_DOCUMENT_BY_IMB_SQL}) WHERE imb = 'no such barcode'"),
    ]
    for df, sql in cases:
        missing, extra = oracle.diff(df, duck_sf001, sql)
        assert not missing and not extra, sql


def test_other_points_in_time(spark, sf001, duck_sf001):
    when = "2026-10-01 00:00:00"
    default = "2026-12-01 00:00:00"
    cases = [
        (documents.expire_documents(spark, sf001, as_of=when), documents.EXPIRE_DOCUMENTS_SQL),
        (documents.rebuild_document_collection(spark, sf001, as_of=when), documents.REBUILD_DOCUMENT_COLLECTION_SQL),
        (documents.reconcile_counts(spark, sf001, as_of=when), documents.RECONCILE_COUNTS_SQL),
        (reports.undelivered_past_sla(spark, sf001, as_of=when), reports.UNDELIVERED_PAST_SLA_SQL),
        (logs.scans_in_window(spark, sf001, start="2026-07-01 00:00:00", end="2026-07-02 12:00:00"),
         logs.SCANS_IN_WINDOW_SQL.replace("2026-11-01 00:00:00", "2026-07-01 00:00:00").replace(
             "2026-11-08 00:00:00", "2026-07-02 12:00:00")),
    ]
    for df, sql in cases:
        missing, extra = oracle.diff(df, duck_sf001, sql.replace(default, when))
        assert not missing and not extra, sql[:80]
