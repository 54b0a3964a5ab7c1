"""Approximate and sampled queries against exact answers and their stated bounds."""

from __future__ import annotations

import math

import oracle
from docfold.plans import documents, reports


def test_distinct_pieces_per_zip_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in reports.approx_distinct_pieces_per_zip(spark, sf001).collect()}
    exact = dict(
        oracle.duck(sf001)
        .execute(
            "SELECT scan_zipcode, count(DISTINCT imb) FROM delivery_scans WHERE imb IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[z] - n) <= 0.05 * n for z, n in exact.items())


def test_transit_quantiles_rank_bounds(spark, sf001):
    times: dict[str, list[float]] = {}
    for mailer, hours in oracle.duck(sf001).execute(f"SELECT * FROM ({reports._TRANSIT_SQL})").fetchall():
        times.setdefault(mailer, []).append(hours)
    got = {r["mailer_id"]: r for r in reports.approx_transit_quantiles(spark, sf001).collect()}
    assert set(got) == set(times)
    for mailer, values in times.items():
        values.sort()
        n = len(values)
        row = got[mailer]
        assert row["delivered"] == n
        for q, v in ((0.5, row["p50_hours"]), (0.95, row["p95_hours"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, (mailer, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_bounded_reproducible_and_whole(spark, sf001):
    docs = documents.denormalize_mailpieces(spark, sf001)
    n = docs.count()
    f = 0.05
    a = documents.sample_documents(spark, sf001, fraction=f, seed=7)
    b = documents.sample_documents(spark, sf001, fraction=f, seed=7)
    c = documents.sample_documents(spark, sf001, fraction=f, seed=8)
    rows_a = sorted(oracle.spark_rows(a, a.columns))
    assert rows_a == sorted(oracle.spark_rows(b, b.columns))
    assert rows_a != sorted(oracle.spark_rows(c, c.columns))
    assert abs(len(rows_a) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert len({r[0] for r in rows_a}) == len(rows_a)
    assert set(rows_a) <= set(oracle.spark_rows(docs, docs.columns))
