"""Loads stay right with changing sources, odd names, other time zones and several micro-batches."""

from __future__ import annotations

import datetime as dt
import gzip
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.context import RunContext
from stagekit.functions.render import render_value
from stagekit.operators.changes import filter_changed_rows, floor_to_minute
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.merge import MissingKeys, write_upsert
from stagekit.operators.profiles import distinct_profile
from stagekit.plans.catalog import descriptors_from_schema, source_descriptors
from stagekit.plans.columns import conform, select_columns, target_schema
from stagekit.session import new_run_dir
from stagekit.sources.delimited import ErrorBudgetExceeded, load_delimited, read_lines, read_loaded, read_quarantine
from stagekit.sources.manifests import load_manifests, upsert_manifests
from stagekit.sources.tables import clone_table, read_current, register_table, replace_table, table_location
from stagekit.staging import TableLoad
from stagekit.staging.history import stage_with_history
from stagekit.staging.repair import repair_table
from stagekit.streaming.incremental import start_incremental_stream


@pytest.fixture()
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_reads_its_batch_once(spark, scratch):
    """Every evaluation of the batch gives other keys, like a source that changes between reads."""
    target = spark.range(1000).select("id", F.lit("old").alias("v"))
    batch = spark.range(300).select((F.rand() * 1000).cast("long").alias("id"), F.lit("new").alias("v"))
    write_upsert(target, batch, ["id"], f"{scratch}/t")
    rows = spark.read.parquet(f"{scratch}/t")
    new = rows.where("v = 'new'").select("id").distinct()
    assert rows.where("v = 'new'").count() == 300
    assert rows.where("v = 'old'").join(new, "id").count() == 0
    assert rows.where("v = 'old'").count() == 1000 - new.count()


@pytest.mark.parametrize("files", [None, 1, 2])
def test_stream_result_does_not_depend_on_micro_batches(spark, scratch, files):
    for k in range(3):
        spark.createDataFrame([(1, f"f{k}"), (10 + k, "x")], "id long, v string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    columns = select_columns(descriptors_from_schema(schema))
    name = f"t_{uuid.uuid4().hex}"
    clone_table(spark, name, target_schema(columns))
    start_incremental_stream(
        spark, f"{scratch}/in", schema, target=name, versions=new_run_dir(spark, "versions"),
        checkpoint=f"{scratch}/c", columns=columns, keys=["id"], context=RunContext.now(), max_files_per_trigger=files,
    ).awaitTermination()
    rows = sorted((r["id"], r["v"]) for r in read_current(spark, name).collect())
    spark.sql(f"DROP TABLE {name}")
    assert rows == [(1, "f0"), (1, "f1"), (1, "f2"), (10, "x"), (11, "x"), (12, "x")]


def _gz(path: str, text: str) -> str:
    with gzip.open(path, "wb") as f:
        f.write(text.encode())
    return path


def test_delimited_loads(spark, scratch):
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("line", "reason", "source_file")])
    path = _gz(f"{scratch}/a.gz", "1\t2\t3\n1\r\t2\t3\n4\t5\t6\n7\t8\n")
    with pytest.raises(ErrorBudgetExceeded):
        load_delimited(spark, [path], schema, max_errors=1)
    result = load_delimited(spark, [path], schema, max_errors=2)
    assert sorted(map(tuple, read_loaded(spark, result, schema).collect())) == [(1, 2, 3), (4, 5, 6)]
    bad = sorted((r["line_no"], r["reason"], r["field"]) for r in read_quarantine(spark, result).collect())
    assert bad == [(2, "bad_value", 1), (4, "field_count", None)]


def test_a_path_listed_twice_repeats_only_that_path(spark, scratch):
    import os

    os.makedirs(f"{scratch}/m{scratch}")
    one, other = _gz(f"{scratch}/x.gz", "a\n"), _gz(f"{scratch}/m{scratch}/x.gz", "b\n")
    lines = read_lines(spark, [one, one, other])
    assert sorted(r["line"] for r in lines.collect()) == ["a", "a", "b"]


def test_times_do_not_depend_on_the_session_zone(spark, berlin):
    # 02:30 does not exist in Berlin on this day.
    df = spark.sql("select timestamp_ntz'2026-03-29 02:30:00.5' a, timestamp'2026-03-29 00:00:00+00:00' b")
    assert df.select(render_value(F.col("a"), T.TimestampNTZType())).first()[0] == "2026-03-29 02:30:00.500000"
    staged = conform(df, select_columns(descriptors_from_schema(df.schema)))
    assert staged.selectExpr("string(b)").first()[0] == "2026-03-29 00:00:00"
    since = dt.datetime(2026, 3, 29, 1, 59, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert floor_to_minute(since) == dt.datetime(2026, 3, 28, 23, 59)
    assert filter_changed_rows(df, since, ["b"]).count() == 1
    assert filter_changed_rows(df, dt.datetime(2026, 3, 29), ["b"]).count() == 0


def test_nothing_is_lost_in_silence(spark):
    catalog = [("dbo", "t", "Name", 1, "int", None, None, None), ("dbo", "t", "name", 2, "int", None, None, None)]
    kinds = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, character_maximum_length int, numeric_precision int, numeric_scale int"
    with pytest.raises(ValueError, match="letter case"):
        source_descriptors(spark.createDataFrame(catalog, kinds), "dbo.t")
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert round(distinct_profile(df).first()["approx_distinct"]) == 3


def test_table_with_a_column_called_location(spark):
    name = f"t_{uuid.uuid4().hex}"
    clone_table(spark, name, T.StructType([T.StructField("Location", T.StringType())]))
    assert read_current(spark, name).count() == 0
    spark.sql(f"DROP TABLE {name}")


@pytest.fixture()
def target(spark):
    """A table of keys and values, made up for the test, with a repeated key and a missing one."""
    name = f"t_{uuid.uuid4().hex}"
    replace_table(spark, name, spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, v string"))
    yield name
    spark.sql(f"DROP TABLE {name}")


def _pairs(df):
    return sorted(((r["id"], r["v"]) for r in df.collect()), key=str)


def test_files_replace_only_the_keys_they_bring(spark, scratch, target):
    schema = spark.table(target).schema
    path = _gz(f"{scratch}/a.gz", "1\tnew\n1\tnew\nNone\tmore\nbad\n")
    with pytest.raises(MissingKeys):
        load_delimited(spark, ["/no/such/file"], schema, target=target, keys=[])
    load_delimited(spark, [path], schema, target=target, keys=["id"], max_errors=None)
    assert _pairs(read_current(spark, target)) == [(1, "new"), (1, "new"), (2, "c"), (None, "d"), (None, "more")]


def test_manifests_load_as_if_one_by_one(spark, scratch, target):
    for name, text in {"a": "1\ta\n5\ta\n", "b": "1\tb\nNone\tb\nbad\n", "c": "2\tlost\n"}.items():
        _gz(f"{scratch}/{name}.gz", text)
    entries = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "none")]
    loaded = load_manifests(
        spark, spark.createDataFrame(entries, "manifest_id long, url string"), scratch, spark.table(target).schema,
        url_of=lambda path: F.regexp_extract(path, "([^/]*)[.]gz$", 1), max_errors=2,
    )
    assert [tuple(r) for r in loaded.missing.collect()] == [(3, "none")] and loaded.over_budget.count() == 0
    upsert_manifests(spark, loaded, target, ["id"])
    assert _pairs(read_current(spark, target)) == [
        (1, "b"), (1, "b"), (2, "c"), (5, "a"), (None, "b"), (None, "b"), (None, "d"),
    ]


def test_manifests_leave_unlisted_files_alone(spark, scratch):
    for name, text in {"b": "1\tx\n", "c": "2\tx\n3\n", "d": "4\tx\n5\n6\n"}.items():
        _gz(f"{scratch}/{name}.gz", text)
    for name in ("a.gz", "z.gz", "c.txt"):  # made-up files that no load could read, or may not
        with open(f"{scratch}/{name}", "w") as f:
            f.write("not compressed\n")
    entries = spark.createDataFrame([(1, "b.gz"), (1, "d.gz"), (2, "c.gz"), (2, "b.gz"), (3, None)], "manifest_id long, url string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    loaded = load_manifests(spark, entries, scratch, schema, url_of=lambda path: F.substring_index(path, "/", -1), max_errors=1)
    assert [tuple(r) for r in loaded.missing.collect()] == [(3, None)]
    assert [tuple(r) for r in loaded.over_budget.collect()] == [(1, 2)]
    assert sorted(map(tuple, loaded.rows.collect())) == [(2, 1, "x"), (2, 2, "x")]
    assert (loaded.files.loaded, loaded.files.rejected) == (3, 3)
    bad = read_quarantine(spark, loaded.files).collect()
    assert sorted((r["source_file"][-4:], r["line_no"]) for r in bad) == [("c.gz", 2), ("d.gz", 2), ("d.gz", 3)]
    with pytest.raises(ValueError, match="suffix"):
        named = spark.createDataFrame([(1, "c.txt")], "manifest_id long, url string")
        load_manifests(spark, named, scratch, schema, url_of=lambda path: F.substring_index(path, "/", -1))


def test_a_load_without_budget_reads_its_files_once(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType())])
    path = _gz(f"{scratch}/a.gz", "1\n2\nx\n")
    result = load_delimited(spark, [path, path], schema, max_errors=None)
    assert (result.loaded, result.rejected) == (4, 2)
    assert sorted(r["id"] for r in read_loaded(spark, result, schema).collect()) == [1, 1, 2, 2]


def test_a_second_repair_changes_nothing(spark, target):
    replace_table(spark, target, add_audit_columns(read_current(spark, target), RunContext.now()))
    source = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, "c"), (3, "e")], "id long, v string")
    first = repair_table(spark, target, source, "id", RunContext(dt.datetime(2030, 1, 1), 7, None)).collect()
    assert sorted((r["id"], r["v"], r["etl_run_id"] == 7) for r in first) == [
        (1, "a", False), (1, "b", False), (2, "c", True), (2, "c", True), (3, "e", True),
    ]
    again = repair_table(spark, target, source, "id", RunContext(dt.datetime(2030, 1, 2), 8, None)).collect()
    assert sorted(again) == sorted(first)


def test_history_of_a_rerun_load_lands_once(spark, target):
    history = f"h_{uuid.uuid4().hex}"
    context = RunContext(dt.datetime(2030, 1, 1), 7, None)
    replace_table(spark, target, add_audit_columns(read_current(spark, target), RunContext.now()))
    before = table_location(spark, target)
    source = spark.createDataFrame([(1, "a"), (1, "x"), (2, "y"), (4, "z")], "id long, v string")
    load = TableLoad(source, target, incremental=True, key_fields=["id"])
    tracked = spark.createDataFrame([("b",), ("c",)], "v string")
    for _ in range(2):
        rows = stage_with_history(spark, load, context, history, tracked)
        assert _pairs(rows) == [(1, "b"), (2, "c")]
        # As if the load had stopped before the switch.
        register_table(spark, target, before)
    spark.sql(f"DROP TABLE {history}")
