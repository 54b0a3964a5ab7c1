"""Column functions: JSON text, flags, zone-free times, postal codes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docfold.functions import jsontext
from docfold.functions.flags import flag_is_set
from docfold.functions.text import join_present, normalize_status, zero_pad
from docfold.functions.time import epoch_millis_to_date, epoch_millis_to_timestamp, to_epoch_millis


def test_json_string_escapes_only_quote_backslash_and_controls(spark):
    # Made-up text with every kind of character the encoder treats specially.
    values = ['plain', 'quote " here', "back\\slash", "tab\tnew\nline", "bell\x07", "ünïcödé 日本", "\x1f", "😀\x01😀", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(jsontext.json_string("s")).collect()]
    want = []
    for v in values:
        if v is None:
            want.append("null")
            continue
        out = v.replace("\\", "\\\\").replace('"', '\\"')
        for code in range(0x20):
            out = out.replace(chr(code), "\\u%04x" % code)
        want.append('"' + out + '"')
    assert got == want
    for text, v in zip(got, values):
        assert json.loads(text) == v


def test_json_object_is_compact_and_ordered(spark):
    df = spark.createDataFrame([(1, None, True, "a")], "n long, m long, b boolean, s string")
    text = df.select(
        jsontext.json_object(
            [
                ("n", jsontext.NUMBER, F.col("n")),
                ("m", jsontext.NUMBER, F.col("m")),
                ("b", jsontext.BOOLEAN, F.col("b")),
                ("s", jsontext.STRING, F.col("s")),
            ]
        )
    ).first()[0]
    assert text == '{"n":1,"m":null,"b":true,"s":"a"}'


def test_flags_true_only_for_one(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "f int")
    assert [r[0] for r in df.select(flag_is_set("f")).collect()] == [True, False, False, False]


def test_epoch_conversions_ignore_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = spark.createDataFrame([(1769723838000,), (-1,), (None,)], "ms long")
    days = [r[0] for r in df.select(epoch_millis_to_date("ms").cast("string")).collect()]
    assert days == ["2026-01-29", "1969-12-31", None]
    back = df.select(to_epoch_millis(epoch_millis_to_timestamp("ms"))).collect()
    assert [r[0] for r in back] == [1769723838000, -1, None]


def test_status_normalisation(spark):
    df = spark.createDataFrame([(" in transit ",), ("Return_Delivered",), ("DELIVERED",)], "s string")
    got = [r[0] for r in df.select(normalize_status("s")).collect()]
    assert got == ["IN_TRANSIT", "RETURN_DELIVERED", "DELIVERED"]


def test_join_present_skips_nulls_but_keeps_empty(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None), ("", "b", None)], "x string, y string, z string")
    got = [r[0] for r in df.select(join_present(", ", "x", "y", "z")).collect()]
    assert got == ["a, c", "", ", b"]


def test_zero_pad_keeps_trailing_digits(spark):
    df = spark.createDataFrame([(7,), (1234567,)], "n long")
    assert [r[0] for r in df.select(zero_pad("n", 6)).collect()] == ["000007", "234567"]
