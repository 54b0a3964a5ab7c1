"""Repair and history jobs: hand-worked rows, and their DuckDB statements on two table sets."""

from __future__ import annotations

import pytest

import oracle
from docfold.plans import logs, mail, repair

CASES = {
    "match_misread_scans": (repair.match_misread_scans, repair.MATCH_MISREAD_SCANS_SQL),
    "mailpiece_version_history": (repair.mailpiece_version_history, repair.MAILPIECE_VERSION_HISTORY_SQL),
    "log_schema_drift": (repair.log_schema_drift, repair.LOG_SCHEMA_DRIFT_SQL),
    "restore_source_tables": (repair.restore_source_tables, repair.RESTORE_SOURCE_TABLES_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rows_equal_the_statement(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    query, sql = CASES[name]
    missing, extra = oracle.diff(query(spark, root), oracle.duck(root), sql)
    assert (list(missing.items())[:3], list(extra.items())[:3]) == ([], [])


def test_an_ambiguous_barcode_is_not_guessed(spark, tmp_path):
    known = ["11111111", "22222222", "22222233", "1111111"]
    spark.createDataFrame([(k,) for k in known], "imb string").write.parquet(f"{tmp_path}/mailpieces.parquet")
    scans = [(1, "11111119"), (2, "22222223"), (3, "99999999"), (4, "11111111"), (5, None), (6, ""), (1, "11111119")]
    spark.createDataFrame(scans, "delivery_scan_id long, imb string").write.parquet(f"{tmp_path}/delivery_scans.parquet")
    got = {tuple(r) for r in repair.match_misread_scans(spark, str(tmp_path)).collect()}
    assert got == {(1, "11111119", 1, "11111111"), (2, "22222223", 2, None), (3, "99999999", 0, None), (6, "", 0, None)}


def test_mirrors_resume_and_count_each_record_once(spark, odd, tmp_path):
    landed = {log: f"{tmp_path}/{log}" for log in (mail.PIECE_LOG, mail.SCAN_LOG)}
    for part in (1, 0, None):
        for log, folder in landed.items():
            # The last call finds nothing new.
            if part is not None:
                spark.read.parquet(f"{odd}/{log}.parquet").where(f"log_offset % 2 = {part}").write.mode("append").parquet(folder)
        got = {tuple(r) for r in logs.mirror_logs(spark, *landed.values(), f"{tmp_path}/mirrors").collect()}
    want = set()
    for log, fields, key in ((mail.PIECE_LOG, mail.PIECE_LOG_FIELDS, mail.PIECE_ID), (mail.SCAN_LOG, mail.SCAN_LOG_FIELDS, mail.SCAN_ID)):
        groups = {}
        for r in logs.jsonlog.usable_records(spark.read.parquet(f"{odd}/{log}.parquet"), fields).collect():
            groups.setdefault(r[key], []).append((r["log_offset"], r["imb"]))
        want |= {(log, k, max(g)[1], max(g)[0], len(g)) for k, g in groups.items() if k is not None}
    assert got == want
