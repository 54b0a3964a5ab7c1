"""Physical plans: pushed-down filters, exchanges, one stateful operator, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from docfold.plans import documents, logs, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_and_time_ranges_reach_the_parquet_scan(spark, sf001):
    inc = physical(logs.incremental_scan_delivery_scans(spark, sf001, after=100, until=900))
    assert "GreaterThan(delivery_scan_id,100)" in inc and "LessThanOrEqual(delivery_scan_id,900)" in inc
    window = physical(logs.scans_in_window(spark, sf001))
    assert "GreaterThanOrEqual(scan_datetime," in window and "LessThan(scan_datetime," in window


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = physical(quality.find_duplicate_scan_ids(spark, sf001))
    assert re.search(r"ReadSchema: struct<delivery_scan_id:bigint>", plan)


def test_flagship_joins_without_an_extra_exchange(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(documents.denormalize_mailpieces(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    # One shuffle for the parents' compaction and one for the scan fold (no barcode is hot
    # enough for the two-step fold here); the join reuses both.
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "fn",
    [
        documents.denormalize_mailpieces,
        logs.parse_scan_records,
        reports.out_of_order_scans,
        reports.scan_gap_max,
        documents.diff_documents_vs_source,
    ],
)
def test_no_python_in_batch_plans(spark, sf001, fn):
    plan = physical(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
