"""Counts in overlapping windows and inferred types, against plain Python on odd values."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagekit.plans.inference import infer_types
from stagekit.sqljobs import windows
from stagekit.sqljobs.windows import count_in_windows, window_bound


@pytest.mark.parametrize("most", [1_000, 7])
def test_windows_equal_counting_each_alone(spark, monkeypatch, most):
    monkeypatch.setattr(windows, "MOST_WINDOWS", most)
    rng = random.Random(6)
    day = dt.datetime(1969, 12, 30)

    def time() -> dt.datetime | None:
        return rng.choice([None, *[day + dt.timedelta(hours=rng.randint(0, 90), microseconds=rng.choice([0, 1, 999_999])) for _ in range(9)]])

    rows = [(rng.choice([None, 1, 1, 2]), time()) for _ in range(500)]
    spans = [(k, time(), time()) for k in range(40)] + [(40, dt.datetime(1776, 7, 4), dt.datetime(9999, 12, 31)), (41, day, day)]
    found = count_in_windows(
        spark.createDataFrame(rows, "kind int, at timestamp_ntz"), "at", "kind",
        spark.createDataFrame(spans, "window_id long, window_start timestamp_ntz, window_end timestamp_ntz"),
    )
    want = Counter((w, kind) for w, a, b in spans for kind, at in rows if None not in (a, b, at) and a < at <= b)
    assert {(r["window_id"], r["kind"]): r["n"] for r in found.collect()} == want


def test_window_bounds(spark):
    midnight = dt.datetime(2026, 2, 3)
    want = {
        "2026-02-03": midnight, "2026-02-03T00:00:00Z": midnight, "2026-02-03 00:00:00.5": midnight.replace(microsecond=500_000),
        "2026-02-30": None, "2026-02-03Z": None, "2026-2-3": None, "2026-02-03 00:00": None, "2026-02-03\n": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r[0]: r[1] for r in rows.select("t", window_bound(F.col("t"))).collect()} == want


def test_inferred_types(spark):
    columns = {
        "smallint": ["-32768", "+7", "", "None"],
        "int": ["32768", "007"],
        "bigint": ["2147483648", "1"],
        "decimal(19,0)": ["9223372036854775808", "1"],
        "decimal(6,3)": ["-123.4", "00.125"],
        "decimal(1,0)": ["0", "0"],
        "timestamp_ntz": ["2026-02-03 01:02:03.5", "2024-02-29 00:00:00"],
        "string": ["2026-02-30 00:00:00", " 1"],
    }
    types = [t for t in columns if t != "decimal(1,0)"]
    lines = ["\t".join(columns[t][k % len(columns[t])] for t in types) for k in range(4)]
    rows = spark.createDataFrame([(line + "\r",) for line in lines] + [("too\tfew",), (None,)], "line string")
    got = infer_types(rows, "line", len(types)).orderBy("position").collect()
    assert [r["staging_type"] for r in got] == types
    assert [r["max_bytes"] for r in got] == [max(len(v) for v in columns[t] if v != "None") for t in types]
    assert {tuple(r)[1:] for r in infer_types(rows.where("false"), "line", 3).collect()} == {("string", None)}
    wide = spark.createDataFrame([("1" * 30,), ("0." + "1" * 9,)], "line string")
    assert infer_types(wide, "line", 1).first()["staging_type"] == "string"
