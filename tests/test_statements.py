"""New barcodes against a plain allocation, and the statement run on whole tables."""

from __future__ import annotations

import datetime
import random

import pytest

from docfold.operators.ids import unused_numbers
from docfold.plans import mail, statements


def plain(requests, taken):
    out, used = {}, {g: {n for x, n in taken if x == g} for g in {g for g, _ in requests}}
    for g, order in sorted(requests):
        n = next(n for n in range(1, 10**6) if n not in used[g])
        used[g].add(n)
        out[g, order] = n
    return out


@pytest.mark.parametrize("block", [3, 100_000])
def test_unused_numbers_equal_a_plain_allocation(spark, block):
    rng = random.Random(block)
    taken = [(g, n) for g in "abc" for n in rng.sample(range(60), 30)] + [("a", 5), ("a", 5), ("z", 1), ("d", 1_000_000)]
    taken += [("c", n) for n in range(10, 40)]
    requests = [(g, n) for g in "abcde" for n in rng.sample(range(500), 45)]
    got = unused_numbers(
        spark.createDataFrame(requests, "g string, o bigint"), spark.createDataFrame(taken, "g string, n int"), "g", "o", "n", "new", block
    )
    assert {(r["g"], r["o"]): r["new"] for r in got.collect()} == plain(requests, taken)
    assert set(got.columns) == {"g", "o", "new"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_statement_run(spark, request, folder):
    root = request.getfixturevalue(folder)
    new = statements.prepare_statement_run(spark, root).collect()
    sources = mail.all_piece_sources(spark, root).collect()
    latest = {}
    for r in mail.latest_pieces(mail.all_piece_sources(spark, root)).collect():
        if r["cust_id"] is not None and (r["cust_id"] not in latest or r["mailpiece_id"] > latest[r["cust_id"]]["mailpiece_id"]):
            latest[r["cust_id"]] = r
    known = {r["imb"] for r in sources} | {r["imb"] for r in mail.documents_table(spark, root).select("imb").collect()}
    valid = [b for b in known if b and b.isascii() and b.isdigit() and len(b) in (20, 25, 29, 31)]
    mailer = {c: r["imb"][5:11] if r["imb"] in valid else "123456" for c, r in latest.items()}
    serial = plain([(m, c) for c, m in mailer.items()], [(b[5:11], int(b[11:20])) for b in valid])
    top = max(r["mailpiece_id"] for r in sources)
    assert sorted((r["cust_id"], r["mailpiece_id"]) for r in new) == [(c, top + k) for k, c in enumerate(sorted(latest), 1)]
    for r in new:
        old = latest[r["cust_id"]]
        assert [r[c] for c in ("name", *mail.ADDRESS_COLS)] == [old[c] for c in ("name", *mail.ADDRESS_COLS)]
        first = old["imb"][:5] if old["imb"] in valid else "00700"
        m = mailer[r["cust_id"]]
        assert r["imb"][:20] == f"{first}{m}{serial[m, r['cust_id']]:09d}" and len(r["imb"]) == 31 and r["imb"] not in known
        assert r["delivery_sla_date"] - r["statement_gen_date"] == datetime.timedelta(days=7)
    assert len({r["imb"][5:20] for r in new}) == len(new)
