"""Value rules: scrubbing, flags, NULL sentinels, byte limits, quotes and rendering."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagekit.functions import (
    bool_to_int,
    decode_null_sentinel,
    encode_null_sentinel,
    remove_quotes,
    scrub_whitespace,
    truncate_chars,
    truncate_utf8,
)
from stagekit.functions.render import render_timestamp


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_scrub_replaces_each_control_with_one_space(spark):
    assert one(spark, scrub_whitespace("v"), "a\n\r\tb\x0bc\fd") == "a   b c\fd"
    assert one(spark, scrub_whitespace("v"), None) is None


def test_bool_to_int(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "v boolean")
    assert [r.r for r in df.select(bool_to_int("v").alias("r")).collect()] == [1, 0, None]


def test_null_sentinel_both_ways(spark):
    df = spark.createDataFrame([(None,), ("",), ("None",), ("none",)], "v string")
    encoded = [r.r for r in df.select(encode_null_sentinel("v").alias("r")).collect()]
    assert encoded == ["None", "", "None", "none"]
    decoded = df.select(decode_null_sentinel(encode_null_sentinel("v")).alias("r")).collect()
    assert [r.r for r in decoded] == [None, "", None, "none"]


def test_truncate_keeps_whole_characters(spark):
    word = "aé€b"  # 1 + 2 + 3 + 1 bytes
    expected = {2: "a", 3: "aé", 5: "aé", 6: "aé€", 7: "aé€b"}
    for limit, want in expected.items():
        assert one(spark, truncate_utf8("v", limit), word) == want
    assert one(spark, truncate_utf8("v", 3), None) is None
    assert one(spark, truncate_chars("v", 2), word) == "aé"


def test_four_byte_character_straddling_the_limit_is_dropped(spark):
    assert one(spark, truncate_utf8("v", 4), "ab\U0001F600") == "ab"


def longest_prefix(text: str, limit: int) -> str:
    out = ""
    for ch in text:
        if len((out + ch).encode("utf-8")) > limit:
            break
        out += ch
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=8), st.integers(min_value=1, max_value=24))
def test_truncate_gives_longest_valid_prefix(spark, texts, limit):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.r for r in df.select(truncate_utf8("v", limit).alias("r")).collect()]
    assert got == [longest_prefix(t, limit) for t in texts]


def test_remove_quotes(spark):
    values = ['"a"', "'b'", 'a"b', '"c', '""', " 'x'", "'y\"", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.r for r in df.select(remove_quotes("v").alias("r")).collect()]
    assert got == ["a", "b", 'a"b', '"c', "", " 'x'", "'y\"", None]


def test_render_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 2, 3, 4, 5),), (dt.datetime(2026, 1, 2, 3, 4, 5, 120),)],
        "t timestamp_ntz",
    )
    got = [r.r for r in df.select(render_timestamp(F.col("t")).alias("r")).collect()]
    assert got == ["2026-01-02 03:04:05", "2026-01-02 03:04:05.000120"]
