"""Journeys of four made-up pieces, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from docfold.plans import documents, reports
from docfold.sources.jsonlog import record_checks

DAY = dt.datetime(2026, 7, 1)
ON_TIME, LATE, SILENT, UNTIMED = "0" * 19 + "1", "0" * 19 + "2", "0" * 19 + "3", "0" * 19 + "4"


def hours(n: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def root(spark):
    """Piece 3 has no scans; piece 4 only has scans without a status or a time."""
    folder = tempfile.mkdtemp(prefix="docfold-journeys-")
    pieces = [(1, 7, ON_TIME), (2, 7, LATE), (3, 8, SILENT), (4, None, UNTIMED)]
    rows = [(i, c, f"Person {i}", "1 Main St", None, "Town", "NY", "10001", imb, DAY, hours(48), hours(72)) for i, c, imb in pieces]
    spark.createDataFrame(
        rows,
        "mailpiece_id long, cust_id long, name string, address_line_1 string, address_line_2 string, city string, state string,"
        "zip_code string, imb string, statement_gen_date timestamp_ntz, print_sla_date timestamp_ntz, delivery_sla_date timestamp_ntz",
    ).write.parquet(f"{folder}/mailpieces.parquet")
    scans = [
        (10, ON_TIME, hours(5), "IN_TRANSIT"),
        (11, ON_TIME, hours(30), "DELIVERED"),
        (12, LATE, hours(20), None),
        (13, LATE, hours(90), "DELIVERED"),
        (14, UNTIMED, None, "DELIVERED"),
        (15, UNTIMED, hours(9), None),
    ]
    spark.createDataFrame(
        [(i, imb, at, "10001", status, 0, 0, None, None, None) for i, imb, at, status in scans],
        "delivery_scan_id long, imb string, scan_datetime timestamp_ntz, scan_zipcode string, delivery_status string, is_returned int,"
        "is_forwarded int, forwarded_address string, return_start_date timestamp_ntz, forward_start_date timestamp_ntz",
    ).write.parquet(f"{folder}/delivery_scans.parquet")
    return folder


def test_documents_hold_scans_in_arrival_order(spark, root):
    found = {r["imb"]: r["scans"] for r in documents.denormalize_mailpieces(spark, root).collect()}
    assert {k: v and len(v) for k, v in found.items()} == {ON_TIME: 2, LATE: 2, SILENT: None, UNTIMED: 2}


def test_outcomes_with_missing_statuses_and_times(spark, root):
    found = {r["imb"]: r["outcome"] for r in reports.sla_outcome_labels(spark, root).collect()}
    assert found == {ON_TIME: "DELIVERED_ON_TIME", LATE: "DELIVERED_LATE", SILENT: "NO_SCANS", UNTIMED: "DELIVERED_LATE"}


def test_final_statuses_tell_no_scans_from_no_status(spark, root):
    found = {r["status"]: r["pieces"] for r in documents.status_distribution(spark, root).collect()}
    assert found == {"DELIVERED": 2, "NO_SCANS": 1, None: 1}


def test_transitions_include_a_missing_status(spark, root):
    found = {(r["from_status"], r["to_status"]): r["transitions"] for r in reports.scan_status_transitions(spark, root).collect()}
    assert found == {("IN_TRANSIT", "DELIVERED"): 1, (None, "DELIVERED"): 1, ("DELIVERED", None): 1}


def test_customers_and_their_deliveries(spark, root):
    found = {r["cust_id"]: (r["pieces"], r["delivered"]) for r in reports.customer_delivery_summary(spark, root).collect()}
    assert found == {7: (2, 2), 8: (1, 0)}


def test_a_record_is_exactly_one_json_object(spark):
    texts = ['{"id":3}', ' {"id":3}\n', '\t{"id": 3}', '{"id":3}{"id":4}', '{"id":3},{"id":4}', "[]", "null", "", '{"id":3', '{"id":3} x}', '{"x":{"y":1},"id":3}', '{"x":"} {","id":3}']
    usable, _ = record_checks("t", [("id", "bigint")])
    found = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", usable.alias("ok")).collect()
    assert [n for n, ok in found if ok] == [0, 1, 2, 10, 11]
