"""Loads into targets that keep their versions: a batch is written by itself, not with the whole target."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stagekit.context import RunContext
from stagekit.operators.quality import reconcile
from stagekit.plans.columns import check_columns, target_schema
from stagekit.sources.tables import WrittenVersion, table_exists
from stagekit.sources.versions import Version, VersionedTable
from stagekit.staging.stage import (
    StageReport,
    TableLoad,
    check_keys,
    extract_batch,
    load_columns,
    pass_or_discard,
)


def prepare_version(
    spark: SparkSession, load: TableLoad, context: RunContext
) -> tuple[VersionedTable, Version, StageReport]:
    """Write and reconcile a new version of the target without publishing it.

    Validation, counts and rules are those of other loads. An incremental load writes only its
    batch. The target is created where there is none.
    """
    columns = load_columns(load)
    schema = target_schema(columns)
    if load.incremental:
        check_keys(load, columns)
    exists = table_exists(spark, load.target)
    table = VersionedTable(spark, load.target) if exists else VersionedTable.create_empty(spark, load.target, schema)
    batch = extract_batch(load, columns, context)
    if load.incremental:
        check_columns(schema, table.schema, raise_on_mismatch=True)
        version = table.write_upsert(batch, load.key_fields, context.run_id, context.start)
    else:
        version = table.write_replacement(batch, context.run_id, context.start)
    result = reconcile(load.source.count(), table.read(version).count(), load.threshold)
    written = WrittenVersion(version.layers[-1], result.tgt_cnt)
    report = StageReport(load.src_name or load.target, load.target, result, written, columns=columns, schema=schema)
    pass_or_discard(spark, report)
    return table, version, report


def stage_version(spark: SparkSession, load: TableLoad, context: RunContext) -> tuple[DataFrame, StageReport]:
    """Stage one table as a new version of its target and return the target's rows."""
    table, version, report = prepare_version(spark, load, context)
    table.publish(version)
    report.published = True
    return table.read(), report


def since_last_load(spark: SparkSession, load: TableLoad, late: dt.timedelta) -> TableLoad:
    """An incremental load that goes on where the last published one started, less the time rows may be late.

    The start of each load is stored with the version that it publishes, in one update, so a load that stops
    at any step neither skips rows nor moves the bound. Without an earlier load every row is taken.
    """
    last = VersionedTable(spark, load.target).current.progress if table_exists(spark, load.target) else None
    return replace(load, incremental=True, from_date=last and last - late)
