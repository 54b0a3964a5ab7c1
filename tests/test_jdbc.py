"""Incremental reads from a database through JDBC, on an in-memory Derby database inside the JVM."""

from __future__ import annotations

import uuid

from docfold.sources.tables import read_jdbc_increment

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_successive_increments_return_each_row_once(spark):
    url = f"jdbc:derby:memory:docfold{uuid.uuid4().hex[:8]};create=true"
    rows = [(i, f"piece {i}", f"2026-06-0{1 + i % 9} 12:00:00") for i in range(1, 31)]
    src = spark.createDataFrame(rows, "mailpiece_id int, name string, stamp string").selectExpr(
        "mailpiece_id", "name", "cast(stamp as timestamp_ntz) as statement_gen_date"
    )
    src.write.jdbc(url, "MAILPIECES", mode="overwrite", properties=DRIVER)
    marks = [None, 10, 25, 30]
    seen = []
    for after, until in zip(marks, marks[1:]):
        part = read_jdbc_increment(spark, url, "MAILPIECES", "MAILPIECE_ID", after, until, 3, DRIVER)
        got = [r[0] for r in part.select("MAILPIECE_ID").collect()]
        assert all((after or 0) < i <= until for i in got)
        seen.extend(got)
    assert sorted(seen) == list(range(1, 31))
    empty = read_jdbc_increment(spark, url, "MAILPIECES", "MAILPIECE_ID", 30, 30, 3, DRIVER)
    assert empty.count() == 0
    plan = read_jdbc_increment(spark, url, "MAILPIECES", "MAILPIECE_ID", 10, 25, 3, DRIVER)
    assert "PushedFilters" in plan._jdf.queryExecution().executedPlan().toString()
    times = plan.select("STATEMENT_GEN_DATE").schema.fields[0].dataType.simpleString()
    assert times == "timestamp_ntz"
