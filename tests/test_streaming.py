"""Streaming jobs reach the batch result for any split into micro-batches and across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

import oracle

from docfold.plans import logs, mail


def _split_log(src: str, dst_dir: str, parts: int, start: int, stop: int) -> None:
    """Write slices start..stop-1 of ``parts`` equal offset slices of a log as separate files."""
    table = pq.read_table(src).sort_by("log_offset")
    n = table.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dst_dir, f"part-{i:03d}.parquet"))


def test_mirror_resumes_and_keeps_highest_offset(spark, sf001, tmp_dir):
    root = os.path.join(tmp_dir, "tables")
    scans_log = os.path.join(root, f"{mail.SCAN_LOG}.parquet")
    # Later slices land first, so the newest copy of an id may arrive before an older one.
    _split_log(f"{sf001}/{mail.SCAN_LOG}.parquet", scans_log, 4, 2, 4)
    work = os.path.join(tmp_dir, "mirror")
    logs.mirror_log(spark, scans_log, mail.SCAN_LOG_FIELDS, mail.SCAN_ID, work, max_files_per_trigger=1)
    _split_log(f"{sf001}/{mail.SCAN_LOG}.parquet", scans_log, 4, 0, 2)
    store = logs.mirror_log(spark, scans_log, mail.SCAN_LOG_FIELDS, mail.SCAN_ID, work, max_files_per_trigger=1)
    got = store.read().select(*[n for n, _ in mail.SCAN_LOG_FIELDS])
    missing, extra = oracle.diff(got, oracle.duck(sf001), logs.MIRROR_DELIVERY_SCANS_SQL)
    assert not missing and not extra
