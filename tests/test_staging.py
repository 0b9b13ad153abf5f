"""Snapshot and incremental loads through catalog tables, publishing and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest

from stagekit.context import RunContext
from stagekit.operators.merge import MissingKeys
from stagekit.operators.quality import ReconciliationError
from stagekit.plans.catalog import SourceTableNotFound, source_descriptors
from stagekit.sources.tables import read_current, table_exists
from stagekit.sources.versions import VersionedTable
from stagekit.session import path_exists
from stagekit.staging import TableLoad, prepare_load, stage_many, stage_table
from stagekit.staging.stage import discard_load
from stagekit.staging.versioned import prepare_version, since_last_load, stage_version

CTX = RunContext.at(dt.datetime(2027, 1, 5, 3, 0, 0), "T")


def _source(spark):
    day = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(i, f"v{i}", day + dt.timedelta(days=i), True) for i in range(1, 101)],
        "id bigint, v string, changed timestamp_ntz, flag boolean",
    )


def test_snapshot_load_replaces_the_target(spark):
    src = _source(spark)
    published, report = stage_table(spark, TableLoad(src, "stg_snap"), CTX)
    assert report.reconciliation.passed and published.count() == 100
    assert published.columns[-4:] == ["etl_source_system_cd", "etl_row_create_dts", "etl_row_update_dts", "etl_run_id"]
    stage_table(spark, TableLoad(src.limit(99), "stg_snap"), CTX)
    assert read_current(spark, "stg_snap").count() == 99


def test_failed_reconciliation_keeps_the_old_target(spark):
    src = _source(spark)
    stage_table(spark, TableLoad(src, "stg_keep"), CTX)
    load = TableLoad(src, "stg_keep", date_fields=["changed"], from_date=dt.datetime(2020, 3, 1))
    with pytest.raises(ReconciliationError) as err:
        stage_table(spark, load, CTX)
    assert err.value.result.src_cnt == 100
    assert read_current(spark, "stg_keep").count() == 100


def test_incremental_load_upserts_and_needs_keys(spark):
    src = _source(spark)
    stage_table(spark, TableLoad(src, "stg_incr"), RunContext(CTX.start, 1))
    load = TableLoad(src, "stg_incr", incremental=True, key_fields=["id"], date_fields=["changed"],
                     from_date=dt.datetime(2020, 3, 1, 0, 0, 59))
    published, report = stage_table(spark, load, RunContext(CTX.start, 2))
    runs = {r.etl_run_id: r["count"] for r in published.groupBy("etl_run_id").count().collect()}
    assert runs == {1: 60, 2: 40}
    with pytest.raises(MissingKeys):
        prepare_load(spark, TableLoad(src, "stg_incr", incremental=True), CTX)


def test_a_stopped_load_is_invisible(spark):
    src = _source(spark)
    stage_table(spark, TableLoad(src.limit(10), "stg_stop", threshold=1.0), CTX)
    stopped = prepare_load(spark, TableLoad(src, "stg_stop"), CTX)
    assert read_current(spark, "stg_stop").count() == 10
    discard_load(spark, stopped)
    assert not path_exists(spark, stopped.version.location)


def test_stage_many_stops_at_the_first_failure(spark):
    catalog = spark.createDataFrame(
        [("dbo", "t", "id", 1, "bigint", None, 19, 0)],
        "table_schema string, table_name string, column_name string, ordinal_position int, "
        "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int",
    )
    src = _source(spark)
    loads = [
        lambda: TableLoad(src, "stg_many_1", descriptors=source_descriptors(catalog, "dbo.t")),
        lambda: TableLoad(src, "stg_many_2", descriptors=source_descriptors(catalog, "dbo.missing")),
        lambda: TableLoad(src, "stg_many_3"),
    ]
    with pytest.raises(SourceTableNotFound) as err:
        stage_many(spark, loads, CTX)
    assert len(err.value.reports) == 1
    assert table_exists(spark, "stg_many_1") and not table_exists(spark, "stg_many_3")
    assert read_current(spark, "stg_many_1").columns[0] == "id"


def test_stored_progress_neither_skips_nor_repeats_rows(spark):
    """Loads are stopped before publishing, and rows arrive two days late."""
    src = _source(spark)
    late = src.where("id % 10 = 0")
    target = "stg_progress"

    def load(day: int):
        seen = src.where(f"id <= {day} and id % 10 != 0").union(late.where(f"id <= {day - 2}"))
        options = {"key_fields": ["id"], "date_fields": ["changed"], "threshold": 0.0}
        return since_last_load(spark, TableLoad(seen, target, **options), dt.timedelta(days=3))

    for run, day in enumerate((30, 51, 52, 90, 100), 1):
        context = RunContext(dt.datetime(2020, 1, 1) + dt.timedelta(days=day), run)
        prepare_version(spark, load(day), context)
        rows, report = stage_version(spark, load(day), context)
        assert sorted(r["id"] for r in rows.collect()) == [k for k in range(1, day + 1) if k % 10 or k <= day - 2]
    assert report.reconciliation.diff == 0 and len(VersionedTable(spark, target).unpublished()) == 5
    before = VersionedTable(spark, target).current
    with pytest.raises(ReconciliationError):
        stage_version(spark, TableLoad(src, target, date_fields=["changed"], from_date=dt.datetime(2020, 3, 1)), CTX)
    assert VersionedTable(spark, target).current == before
    spark.sql(f"DROP VIEW {target}")
