"""Upserts into bucketed targets: equal to any other upsert, and without shuffling the target."""

from __future__ import annotations

import random
import re
import uuid
from collections import Counter

import pytest

from stagekit.operators.merge import MissingKeys, upsert_by_key
from stagekit.sources.buckets import create_bucketed, merge_bucketed, upsert_bucketed


def test_bucketed_upserts(spark):
    rng = random.Random(1)

    def some(n: int, run: str):
        keys = [None, *range(50)]
        return spark.createDataFrame([(rng.choice(keys), rng.choice([None, 1, 2]), run) for _ in range(n)], "a long, b int, run string")

    name, old = f"b_{uuid.uuid4().hex}", some(600, "old").checkpoint()
    create_bucketed(spark, name, old, ["a", "b"], 4)
    want = old
    for run in ("first", "second"):
        batch = some(80, run).checkpoint()
        want = upsert_by_key(want, batch, ["a", "b"]).checkpoint()
        assert Counter(map(tuple, upsert_bucketed(spark, name, batch).collect())) == Counter(map(tuple, want.collect()))
    spark.sql(f"DROP TABLE {name}")


def test_the_target_is_not_shuffled(spark):
    name = f"b_{uuid.uuid4().hex}"
    create_bucketed(spark, name, spark.range(1000), ["id"], 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = merge_bucketed(spark, name, spark.range(990, 1010))._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # In the printed tree what feeds an exchange stands below it, deeper than it.
    lines = [(re.search(r"\w", line).start(), line) for line in plan.splitlines() if re.search(r"\w", line)]
    scan = next(k for k, (_, line) in enumerate(lines) if "FileScan parquet" in line and name in line)
    depth, above = lines[scan][0], []
    for own, line in reversed(lines[:scan]):
        if own < depth:
            depth = own
            above.append(line)
    assert any("Join" in line for line in above) and not any("Exchange" in line for line in above), plan
    with pytest.raises(MissingKeys):
        spark.range(3).createOrReplaceTempView("no_buckets")
        merge_bucketed(spark, "no_buckets", spark.range(3))
    spark.sql(f"DROP TABLE {name}")
