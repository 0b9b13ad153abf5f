"""Comparison by checksums and the change feed against counting whole rows."""

from __future__ import annotations

import random
import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stagekit.operators.contents import differing_keys, differing_ranges, row_changes, same_contents, with_row_hashes
from stagekit.staging.snapshots import capture_changes, store_snapshot

SCHEMA = "k long, `a b` string, c double"


def _some(rng: random.Random, n: int) -> list[tuple]:
    # Key 1 has much of all rows.
    return [(rng.choice([None, 1, 1, 1, *range(30)]), rng.choice(["x", "y", "", None]), rng.choice([0.5, None])) for _ in range(n)]


def _sides(spark, seed: int):
    rng = random.Random(seed)
    one = _some(rng, 400)
    two = one[50:] + _some(rng, 40)
    rng.shuffle(two)
    return one, two, spark.createDataFrame(one, SCHEMA), spark.createDataFrame(two, SCHEMA)


def test_differing_keys_equal_comparing_all_values(spark):
    one, two, source, target = _sides(spark, 1)
    by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((one, two)):
        for row in rows:
            by_key[row[0]][side].append(row)
    want = {}
    for key, (a, b) in by_key.items():
        if Counter(a) != Counter(b):
            names = [n for k, n in enumerate(("k", "a b", "c")) if Counter(r[k] for r in a) != Counter(r[k] for r in b)]
            want[key] = (len(a), len(b), names)
    assert {r[0]: tuple(r)[1:] for r in differing_keys(source, target, "k").collect()} == want


def test_values_paired_otherwise_change_no_column(spark):
    source = spark.createDataFrame([(1, "x", 1.0), (1, "y", None), (2, None, 1.0)], SCHEMA)
    target = spark.createDataFrame([(1, "x", None), (1, "y", 1.0), (2, None, 1.0)], SCHEMA)
    assert [tuple(r) for r in differing_keys(source, target, "k").collect()] == [(1, 2, 2, [])]


def test_one_changed_value_is_located_in_one_range(spark):
    source = spark.range(50_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    target = source.withColumn("v", F.when(F.col("id") == 777, "new").otherwise(F.col("v"))).repartition(7)
    assert differing_ranges(source, target, "id").count() == 1
    assert [tuple(r) for r in differing_keys(source, target, "id").collect()] == [(777, 1, 1, ["v"])]
    assert same_contents(source, source.orderBy("v"), "id") and not same_contents(source, source.unionAll(source), "id")
    assert same_contents(source.where("false"), source.where("false"), "id")


def test_row_changes_equal_counting_rows(spark):
    before, after, old, new = _sides(spark, 2)
    added, removed = Counter(after) - Counter(before), Counter(before) - Counter(after)
    both = {r[0] for r in added} & {r[0] for r in removed} - {None}
    want = Counter({("update_after" if r[0] in both else "insert", *r): n for r, n in added.items()})
    want.update({("update_before" if r[0] in both else "delete", *r): n for r, n in removed.items()})
    assert Counter(map(tuple, row_changes(with_row_hashes(old), with_row_hashes(new), "k").collect())) == want


def test_a_change_feed_repeats_and_skips_nothing(spark):
    _, _, old, new = _sides(spark, 3)
    name = f"s_{uuid.uuid4().hex}"
    assert {r["change"] for r in capture_changes(spark, name, old, "k").collect()} == {"insert"}
    changes = capture_changes(spark, name, new, "k")
    rows = Counter(map(tuple, old.collect()))
    for change, *row in changes.collect():
        rows[tuple(row)] += 1 if change in ("insert", "update_after") else -1
    assert +rows == Counter(map(tuple, new.collect())) and min(rows.values()) >= 0
    assert capture_changes(spark, name, new, "k").count() == 0
    store_snapshot(spark, name, old)
    assert capture_changes(spark, name, new, "k").count() == changes.count()
