"""Versioned targets: deltas, rollback, stopped loads and compaction."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stagekit.operators.merge import MissingKeys, upsert_by_key
from stagekit.sources.versions import VersionedTable


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _size(folder: str) -> int:
    return sum(f.stat().st_size for f in Path(folder).rglob("*.parquet"))


@pytest.fixture()
def table(spark, scratch):
    first = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), (F.col("id") % 7).alias("Part"))
    first.write.parquet(f"{scratch}/first")
    name = f"t_{uuid.uuid4().hex}"
    yield VersionedTable.create(spark, name, f"{scratch}/first", run_id=1)
    spark.sql(f"DROP VIEW {name}")


def test_a_small_change_writes_little_and_equals_a_full_upsert(spark, table):
    before = table.read()
    batch = spark.range(100, 300).select("id", F.lit("new").alias("V"), F.lit(1).alias("part"))
    version = table.write_upsert(batch, ["ID"], run_id=2)
    assert _rows(spark.table(table.name)) == _rows(before)  # not published yet
    table.publish(version)
    assert _size(version.layers[1]) < 0.02 * _size(version.layers[0])
    assert _rows(spark.table(table.name)) == _rows(upsert_by_key(before, batch, ["id"]))
    merged = _rows(spark.table(table.name))
    table.compact()
    assert len(table.current.layers) == 1 and _rows(spark.table(table.name)) == merged


def test_many_layers_with_nulls_and_repeats_equal_upserts_in_turn(spark, scratch):
    rng = random.Random(2)

    def some(n: int, run: int):
        keys = [None, *range(12)]
        return spark.createDataFrame(
            [(rng.choice(keys), rng.choice(keys), run) for _ in range(n)], "a int, `b c` int, run int"
        )

    some(60, 0).write.parquet(f"{scratch}/first")
    table = VersionedTable.create(spark, f"t_{uuid.uuid4().hex}", f"{scratch}/first")
    want = table.read()
    for run, keys in enumerate([["a"], ["a"], ["a", "b c"], ["a", "b c"], ["a"]], 1):
        batch = some(15, run).checkpoint()
        want = upsert_by_key(want, batch, keys).checkpoint()
        table.publish(table.write_upsert(batch, keys, run))
        assert _rows(spark.table(table.name)) == _rows(want)
    table.publish(table.write_upsert(want.where("false"), ["a"]))
    assert _rows(spark.table(table.name)) == _rows(want)
    assert [v.number for v in table.versions()] == list(range(1, 8))
    with pytest.raises(MissingKeys):
        table.write_upsert(want, ["z"])


def test_rollback_keeps_every_version(spark, table):
    progress = dt.datetime(2027, 1, 5, 3)
    table.publish(table.write_upsert(table.read().limit(10), ["id"], 2, progress))
    table.publish(table.write_replacement(spark.range(3).select("id", F.lit("it's \\ odd").alias("v"), F.lit(0).alias("Part")), 3))
    stopped = table.write_replacement(table.read(), 4)
    table.roll_back(2)
    again = VersionedTable(spark, table.name)
    assert again.current.number == 2 and again.current.progress == progress and again.read().count() == 20_000
    assert again.read(3).count() == 3 and again.unpublished() == list(stopped.layers)
    again.roll_back(3)
    assert spark.table(table.name).count() == 3
    again.publish(again.write_upsert(again.read(1), ["id"], 5))
    assert again.current.number == 4 and spark.table(table.name).count() == 20_000
    with pytest.raises(ValueError):
        again.read(9)


def test_a_load_that_stops_after_its_switch_is_logged_later(spark, table, monkeypatch):
    version = table.write_replacement(table.read().limit(5), 2)
    monkeypatch.setattr("stagekit.sources.versions._log", lambda *a: None)
    table.publish(version)
    monkeypatch.undo()
    again = VersionedTable(spark, table.name)
    assert [v.number for v in again.versions()] == [1, 2] and again.unpublished() == []
    again.roll_back(1)
    assert [v.number for v in VersionedTable(spark, table.name).versions()] == [1, 2]


def test_a_plain_table_keeps_no_versions(spark, scratch):
    name = f"t_{uuid.uuid4().hex}"
    spark.range(3).write.option("path", f"{scratch}/t").saveAsTable(name)
    with pytest.raises(ValueError, match="does not keep versions"):
        VersionedTable(spark, name)
    assert VersionedTable.create(spark, name, f"{scratch}/t").read().count() == 3
