"""Generic operators on small tables built here, checked against brute force in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.operators.aggregate import collect_children, latest_by_key, summarize_children
from docfold.operators.ids import assign_ids
from docfold.operators.quality import check_columns, diff_collections, find_duplicate_keys, find_orphans
from docfold.operators.schedule import expand_steps
from docfold.operators.sequence import id_chunk, with_previous
from docfold.operators.topk import top_k


def test_latest_skips_later_nulls_and_null_keys(spark):
    df = spark.createDataFrame(
        [("k", 1, "A", "x"), ("k", 2, None, "y"), (None, 3, "Z", "z"), ("j", 5, None, None)],
        "key string, id int, addr string, other string",
    )
    got = {r["key"]: r.asDict() for r in latest_by_key(df, "key", "id", ["id", "addr", "other"]).collect()}
    assert set(got) == {"k", "j"}
    assert got["k"] == {"key": "k", "id": 2, "addr": "A", "other": "y"}
    assert got["j"] == {"key": "j", "id": 5, "addr": None, "other": None}
    keep_nulls = latest_by_key(df, "key", "id", ["addr"], ignore_nulls=False).where("key = 'k'").first()
    assert keep_nulls["addr"] is None


def test_collect_follows_order_column_not_time(spark):
    df = spark.createDataFrame([("k", 2, "2026-01-01"), ("k", 1, "2026-02-01")], "key string, id int, t string")
    got = collect_children(df, "key", "id", F.col("t"), "items").first()["items"]
    assert got == ["2026-02-01", "2026-01-01"]


def test_collect_dedup_and_keep_repeats(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 1, "a"), ("k", 2, "b")], "key string, id int, v string")
    assert collect_children(df, "key", "id", F.col("v"), "items").first()["items"] == ["a", "b"]
    kept = collect_children(df, "key", "id", F.col("v"), "items", dedup=False).first()["items"]
    assert kept == ["a", "a", "b"]


def test_collect_across_many_chunks_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(50)}"
        rows.append((key, i, f"v{i}"))
        if rng.random() < 0.1:
            rows.append((key, i, f"v{i}"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, id long, v string").repartition(7)
    want: dict[str, list] = {}
    for key, i, v in sorted(set(rows), key=lambda r: r[1]):
        want.setdefault(key, []).append(v)
    for hot_rows in (None, 200, 10**9):
        out = collect_children(df, "key", "id", F.col("v"), "items", chunk_width=64, hot_key_rows=hot_rows)
        assert {r[0]: r[1] for r in out.collect()} == want, hot_rows


def test_summarize_two_step_matches_single_step(spark):
    rng = random.Random(3)
    rows = [
        ("hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}", i, rng.choice(["A", "B", None]), rng.choice([0, 1, None]))
        for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "key string, id long, s string, f int")
    both = df.withColumn("s2", F.col("s"))
    out = summarize_children(
        both, "key", "id", latest=["s"], latest_nonnull=["s2"], maxima=["f"], chunk_width=32, hot_key_rows=300
    )
    got = {r["key"]: (r["s"], r["s2"], r["f"]) for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == key], key=lambda r: r[1])
        nonnull = [r[2] for r in mine if r[2] is not None]
        flags = [r[3] for r in mine if r[3] is not None]
        want[key] = (mine[-1][2], nonnull[-1] if nonnull else None, max(flags) if flags else None)
    assert got == want


def test_with_previous_matches_brute_force_across_chunks(spark):
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.5 else f"k{rng.randrange(30)}", i, rng.randrange(1000)) for i in range(2500)]
    df = spark.createDataFrame(rows, "key string, id long, t long")
    want = {}
    last: dict[str, int] = {}
    for key, i, t in sorted(rows, key=lambda r: r[1]):
        want[(key, i)] = last.get(key)
        last[key] = t
    for hot_rows in (None, 300, 10**9):
        out = with_previous(df, "key", ["id"], ["t"], id_chunk("id", 50), hot_key_rows=hot_rows).collect()
        assert {(r["key"], r["id"]): r["prev_t"] for r in out} == want, hot_rows


def test_assign_ids_consecutive_in_order(spark):
    rng = random.Random(5)
    offsets = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(o,) for o in offsets], "off long")
    got = sorted((r["off"], r["row_id"]) for r in assign_ids(df, "off", start=10, ranges=37).collect())
    assert [g[1] for g in got] == list(range(10, 10 + len(offsets)))


def test_top_k_ranks_with_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "z string, n long")
    got = top_k(df, [F.col("n").desc(), F.col("z").asc()], 3).collect()
    assert [(r["rank"], r["z"]) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_check_columns_reports_each_rule_once(spark):
    df = spark.createDataFrame(
        [(1, None, "toolong", 2), (1, None, "toolong", 2), (2, "ok", "ok", 1)], "id int, a string, b string, f int"
    )
    got = sorted(
        tuple(r) for r in check_columns(df, "id", ["a"], {"b": 3}, {"f": (0, 1)}).collect()
    )
    assert got == [(1, "bit:f"), (1, "max_len:b"), (1, "not_null:a")]


def test_duplicates_and_orphans(spark):
    kids = spark.createDataFrame([(1, "a"), (1, "a"), (2, "zz"), (3, None)], "id int, key string")
    parents = spark.createDataFrame([("a",), (None,)], "key string")
    assert [tuple(r) for r in find_duplicate_keys(kids, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in find_orphans(kids, parents, "key").select("id", "key").collect()] == [(2, "zz")]


def test_expand_steps(spark):
    df = spark.createDataFrame([("a", "2026-01-01 00:00:00"), ("b", None)], "k string, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    got = expand_steps(df, "t", 3, 4).select("k", "step", F.col("expected_at").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, "2026-01-01 04:00:00"),
        ("a", 2, "2026-01-01 08:00:00"),
        ("a", 3, "2026-01-01 12:00:00"),
    ]


def test_diff_collections(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.ArrayType(T.StringType()))])
    exp = spark.createDataFrame([("a", ["1"]), ("b", ["1", "2"]), ("c", None)], schema)
    act = spark.createDataFrame([("b", ["2", "1"]), ("c", []), ("d", None)], schema)
    got = {r["k"]: (r["change"], r["changed_fields"]) for r in diff_collections(exp, act, "k", ["v"]).collect()}
    assert got == {"a": ("missing", None), "b": ("changed", ["v"]), "c": ("changed", ["v"]), "d": ("extra", None)}


def test_sampled_hot_key_routing_keeps_results_whole(spark):
    from docfold.operators.aggregate import split_hot_keys

    rows = spark.range(0, 40_000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("key"),
        F.col("id"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"),
    )
    ordinary, hot = split_hot_keys(rows, ["key"], 5_000)
    assert hot is not None and {r[0] for r in hot.select("key").distinct().collect()} == {"hot"}
    assert ordinary.count() + hot.count() == 40_000
    out = collect_children(rows, "key", "id", F.col("v"), "items", chunk_width=1_000, hot_key_rows=5_000)
    got = {r[0]: r[1] for r in out.collect()}
    assert len(got["hot"]) == 20_000 and got["hot"] == [f"v{i}" for i in range(0, 40_000, 2)]
    assert sum(len(v) for v in got.values()) == 40_000


def test_hot_keys_given_from_elsewhere_route_rows_exactly(spark):
    from docfold.operators.aggregate import NO_HOT_KEYS

    rows = spark.createDataFrame([("a", i, f"v{i}") for i in range(50)] + [("b", 99, "w")], "key string, id long, v string")
    want = {"a": [f"v{i}" for i in range(50)], "b": ["w"]}
    given = spark.createDataFrame([("a",)], "key string")
    for hot in (given, NO_HOT_KEYS):
        out = collect_children(rows, "key", "id", F.col("v"), "items", chunk_width=8, hot_keys=hot)
        assert {r[0]: r[1] for r in out.collect()} == want
