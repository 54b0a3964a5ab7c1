"""Compare a Spark result with a DuckDB statement of the result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

MAIL_TABLES = ("mailpieces", "delivery_scans", "mailpiece_records", "scan_records", "mail_documents", "document_batches")


def duck(root: str, tables=MAIL_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, order-free form of a value; floats rounded to absorb summation order."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(df, con, sql, cols=None):
    """(missing from Spark, extra in Spark) as Counters; both empty when equal."""
    cols = cols or df.columns
    got = Counter(spark_rows(df, cols))
    want = Counter(duck_rows(con, sql, cols))
    return want - got, got - want
