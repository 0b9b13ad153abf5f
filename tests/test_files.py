"""Delimited export and load, rejects, error budgets, manifests and line numbering."""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import os

import pytest
from pyspark.sql import types as T

from stagekit.sources.delimited import (
    DelimitedFormat,
    ErrorBudgetExceeded,
    export_delimited,
    load_delimited,
    read_lines,
    read_loaded,
    read_quarantine,
    rejected_lines,
)
from stagekit.sources.manifests import MissingManifestFiles, check_manifest, manifest_coverage, manifest_documents
from stagekit.sources.tables import create_table, read_current

IV = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", T.StringType())])


def write_gz(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")
    return path


def test_rejects_and_budget(spark, scratch):
    path = write_gz(f"{scratch}/in/a.tsv.gz", ["1\ta", "x\tb", "3", "4\td\te"])
    bad = {(r.line_no, r.reason, r.field) for r in rejected_lines(spark, [path], IV).collect()}
    assert bad == {(2, "bad_value", 1), (3, "field_count", None), (4, "field_count", None)}
    result = load_delimited(spark, [path], IV, max_errors=3)
    assert (result.loaded, result.rejected) == (1, 3)
    assert [tuple(r) for r in read_loaded(spark, result, IV).collect()] == [(1, "a")]
    assert read_quarantine(spark, result).count() == 3
    with pytest.raises(ErrorBudgetExceeded):
        load_delimited(spark, [path], IV, max_errors=2)


def test_failed_load_leaves_target_unchanged(spark, scratch):
    spark.createDataFrame([(9, "old")], IV).write.parquet(f"{scratch}/old")
    create_table(spark, "stg_budget_check", IV, f"{scratch}/old")
    path = write_gz(f"{scratch}/in/a.tsv.gz", ["1\ta", "bad"])
    with pytest.raises(ErrorBudgetExceeded):
        load_delimited(spark, [path], IV, target="stg_budget_check", max_errors=0)
    assert [tuple(r) for r in read_current(spark, "stg_budget_check").collect()] == [(9, "old")]
    load_delimited(spark, [path], IV, target="stg_budget_check", max_errors=1)
    assert [tuple(r) for r in read_current(spark, "stg_budget_check").collect()] == [(1, "a")]


def test_sentinel_empty_quotes_and_crlf(spark, scratch):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("t", T.TimestampNTZType())])
    path = write_gz(f"{scratch}/in/a.tsv.gz", ["None\tNone\t", "\t\t2020-01-01 00:00:00.5\r",
                                              '"7"\t"None"\t2020-02-30 00:00:00', "8\tx\t2020-01-01"])
    loaded = [tuple(r) for r in read_loaded(spark, load_delimited(spark, [path], schema, max_errors=10), schema).collect()]
    assert sorted(loaded, key=repr) == sorted([(None, None, None), (None, "", dt.datetime(2020, 1, 1, 0, 0, 0, 500000))], key=repr)
    quoted = load_delimited(spark, [path], schema, fmt=DelimitedFormat(remove_quotes=True), max_errors=10)
    assert quoted.rejected == 2  # bad date, and a date without a time
    fields = {r.line_no: r.field for r in rejected_lines(spark, [path], schema, fmt=DelimitedFormat(remove_quotes=True)).collect()}
    assert fields == {3: 3, 4: 3}


def test_comma_export_fails_on_a_value_with_the_delimiter(spark, scratch):
    df = spark.createDataFrame([(1, "a,b")], "i int, v string")
    with pytest.raises(Exception, match="delimiter"):
        export_delimited(df, f"{scratch}/out", DelimitedFormat(delimiter=","))


def test_export_then_load_round_trip(spark, scratch):
    schema = T.StructType([
        T.StructField("i", T.LongType()), T.StructField("d", T.DecimalType(18, 4)),
        T.StructField("b", T.ShortType()), T.StructField("t", T.TimestampNTZType()),
        T.StructField("s", T.StringType()),
    ])
    # Made-up values, including text with line breaks, tabs and non-ASCII characters.
    data = [
        (1, decimal.Decimal("1.5000"), 1, dt.datetime(2020, 1, 1, 1, 2, 3, 4), "a\tb\nc"),
        (2, None, 0, None, "ünï€😀"),
        (-3, decimal.Decimal("-0.0001"), None, dt.datetime(1999, 12, 31), ""),
    ]
    df = spark.createDataFrame(data, schema)
    path = export_delimited(df, f"{scratch}/out")
    result = load_delimited(spark, [path], schema, max_errors=0)
    back = sorted((tuple(r) for r in read_loaded(spark, result, schema).collect()), key=repr)
    want = sorted([(1, decimal.Decimal("1.5000"), 1, dt.datetime(2020, 1, 1, 1, 2, 3, 4), "a b c"),
                   (2, None, 0, None, "ünï€😀"),
                   (-3, decimal.Decimal("-0.0001"), None, dt.datetime(1999, 12, 31), "")], key=repr)
    assert back == want


def test_line_numbers_per_file_and_repeated_paths(spark, scratch):
    a = write_gz(f"{scratch}/in/a.tsv.gz", [f"a{i}" for i in range(1, 6)] + [""])
    b = write_gz(f"{scratch}/in/b.tsv.gz", ["b1", "b2\r"])
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in read_lines(spark, [a, b, a]).collect())
    want = sorted([("a.tsv.gz", i, f"a{i}") for i in range(1, 6)] * 2 + [("a.tsv.gz", 6, "")] * 2
                  + [("b.tsv.gz", 1, "b1"), ("b.tsv.gz", 2, "b2")])
    assert got == want


def test_line_numbers_across_splits_of_a_plain_file(spark, scratch):
    path = f"{scratch}/plain.txt"
    with open(path, "w") as f:
        for i in range(1, 20001):
            f.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_lines(spark, [path])
        assert lines.rdd.getNumPartitions() > 1
        assert all(r.line == f"line {r.line_no}" for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_without_broadcast(spark, scratch):
    # Large inputs have a split table over the broadcast threshold; the shuffle join numbers alike.
    path = f"{scratch}/plain.txt"
    with open(path, "w") as f:
        for i in range(1, 20001):
            f.write(f"line {i}\n")
    settings = {
        "spark.sql.files.maxPartitionBytes": "16384",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = read_lines(spark, [path])
        rows = lines.collect()
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert len(rows) == 20000
        assert all(r.line == f"line {r.line_no}" for r in rows)
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_gzip_requires_the_suffix(spark, scratch):
    path = f"{scratch}/in/a.tsv"
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write("1\ta\n")
    with pytest.raises(Exception, match="without .gz suffix"):
        read_lines(spark, [path], gzip=True).collect()


def test_manifests(spark, scratch):
    a = write_gz(f"{scratch}/in/a.tsv.gz", ["1\ta"])
    check_manifest(spark, [a, a])
    with pytest.raises(MissingManifestFiles) as err:
        check_manifest(spark, [a, f"{scratch}/in/missing.tsv.gz"])
    assert err.value.missing == [f"{scratch}/in/missing.tsv.gz"]
    entries = spark.createDataFrame(
        [(1, 2, "s3://b/x é.gz", None), (1, 1, "s3://b/a.gz", True), (2, 1, "s3://b/none.gz", False)],
        "manifest_id bigint, entry_no int, url string, mandatory boolean",
    )
    docs = {r.manifest_id: r.manifest for r in manifest_documents(entries).collect()}
    assert docs[1] == '{"entries": [{"url": "s3://b/a.gz", "mandatory": true}, {"url": "s3://b/x \\u00e9.gz", "mandatory": true}]}'
    files = spark.createDataFrame([("s3://b/a.gz",)], "url string")
    cov = {r.manifest_id: (r.entries, r.found, r.missing, r.loadable) for r in manifest_coverage(entries, files).collect()}
    assert cov == {1: (2, 1, 1, False), 2: (1, 0, 1, False)}
