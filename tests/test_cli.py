"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from docfold.__main__ import jobs, main


def test_run_writes_the_result(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "top")
    assert main(["run", "top_scan_zips", "--root", sf001, "--param", "k=3", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
