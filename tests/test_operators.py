"""Change filter, upsert, reconciliation and profiles on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagekit.context import RunContext
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.changes import filter_changed_rows
from stagekit.operators.compare import compare_by_key
from stagekit.operators.merge import MissingKeys, upsert_by_key
from stagekit.operators.profiles import repeated_keys
from stagekit.operators.quality import ReconciliationError, check_counts, reconcile, reconcile_frames

KV = "k int, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_change_filter_floors_to_minute_and_is_strict(spark):
    day = dt.datetime(2020, 1, 1)

    def t(h, m, s=0):
        return day.replace(hour=h, minute=m, second=s)

    df = spark.createDataFrame(
        [(1, t(10, 30), None), (2, t(10, 30, 1), None), (3, t(9, 0), t(11, 0)), (4, None, None)],
        "id int, created timestamp_ntz, modified timestamp_ntz",
    )
    kept = filter_changed_rows(df, dt.datetime(2020, 1, 1, 10, 30, 45), ["created", "modified"])
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert filter_changed_rows(df, None, ["created"]).count() == 4
    assert filter_changed_rows(df, day, []).count() == 4


def test_change_filter_reaches_the_scan(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "id int, created timestamp_ntz")
    df.write.parquet(f"{scratch}/t")
    plan = filter_changed_rows(spark.read.parquet(f"{scratch}/t"), dt.datetime(2020, 1, 1), ["created"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created), GreaterThan(created," in text


def test_upsert_replaces_keys_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old2"), (2, "keep"), (None, "oldnull")], KV)
    batch = spark.createDataFrame([(1, "n1"), (1, "n2"), (3, "new"), (None, "newnull")], KV)
    got = rows(upsert_by_key(target, batch, ["k"]))
    assert got == sorted([(2, "keep"), (None, "oldnull"), (1, "n1"), (1, "n2"), (3, "new"), (None, "newnull")], key=repr)


def test_upsert_edges(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    empty = spark.createDataFrame([], KV)
    assert rows(upsert_by_key(target, empty, ["k"])) == rows(target)
    assert rows(upsert_by_key(empty, target, ["k"])) == rows(target)
    with pytest.raises(MissingKeys):
        upsert_by_key(target, target, [])
    # A key that is not the first column, and a composite key; the result keeps target order.
    t2 = spark.createDataFrame([("x", 1, 1), ("y", 1, 2), ("z", None, 1)], "v string, a int, b int")
    b2 = spark.createDataFrame([(1, 2, "y2"), (None, 1, "z2")], "a int, b int, v string")
    out = upsert_by_key(t2, b2, ["a", "b"])
    assert out.columns == ["v", "a", "b"]
    assert rows(out) == sorted([("x", 1, 1), ("z", None, 1), ("y2", 1, 2), ("z2", None, 1)], key=repr)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3)), max_size=8),
    st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3)), max_size=8),
)
def test_upsert_with_non_null_keys_is_idempotent(spark, target_rows, batch_rows):
    target = spark.createDataFrame(target_rows, KV)
    batch = spark.createDataFrame(batch_rows, KV)
    once = upsert_by_key(target, batch, ["k"])
    twice = upsert_by_key(once, batch, ["k"])
    assert rows(once) == rows(twice)


@pytest.mark.parametrize(
    "src,tgt,diff,pct,passed",
    [(3, 3, 0, 0.0, True), (100, 99, 1, 0.01, True), (100, 98, 2, 0.02, False),
     (100, 150, -50, -0.5, True), (0, 0, 0, 0.0, True), (0, 5, -5, -5.0, True)],
)
def test_reconciliation_is_one_sided(src, tgt, diff, pct, passed):
    r = reconcile(src, tgt)
    assert (r.diff, r.pct_diff, r.passed) == (diff, pct, passed)
    if not passed:
        with pytest.raises(ReconciliationError) as err:
            check_counts(src, tgt)
        assert "pct_diff=0.02" in str(err.value)


def test_reconcile_frames_handles_empty_pairs(spark):
    empty = spark.createDataFrame([], KV)
    some = spark.createDataFrame([(1, "a")] * 3, KV)
    got = {r.pair: (r.src_cnt, r.tgt_cnt, r.passed) for r in reconcile_frames({"e": (empty, empty), "s": (some, empty)}).collect()}
    assert got == {"e": (0, 0, True), "s": (3, 0, False)}


def test_audit_columns(spark):
    ctx = RunContext.at(dt.datetime(2027, 1, 5, 3, 0, 0, 999))
    r = add_audit_columns(spark.createDataFrame([(1, "a")], KV), ctx).first()
    assert r.etl_source_system_cd == ""
    assert r.etl_row_create_dts == r.etl_row_update_dts == dt.datetime(2027, 1, 5, 3, 0, 0)
    assert r.etl_run_id == 1799118000


def test_repeated_keys_and_identical_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 1), (2, "a", 1), (2, None, 2), (3, "z", 1), (None, "n", 1),
         (4, None, 1), (4, "x", 1)],
        "k int, v string, etl_run_id int",
    )
    got = {r.k: (r.rows, r.runs, r.identical) for r in repeated_keys(df, "k").collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False), None: (1, 1, True), 4: (2, 1, False)}


def test_null_positions_matter_for_identical(spark):
    df = spark.createDataFrame([(1, "x", None), (1, None, "x")], "k int, a string, b string")
    assert repeated_keys(df.withColumn("etl_run_id", df.k), "k").first().identical is False


def test_compare_by_key(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (5, None), (None, "q")], KV)
    tgt = spark.createDataFrame([(1, "a"), (2, "b"), (2, "x"), (4, "d"), (5, None)], KV)
    got = {r.k: r.status for r in compare_by_key(src, tgt, "k").collect()}
    assert got == {1: "same", 2: "changed", 3: "source_only", 4: "target_only", 5: "same"}
