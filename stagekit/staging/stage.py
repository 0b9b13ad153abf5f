"""Stage a source table into a warehouse target, as a snapshot or as a keyed incremental load.

In Spark the load is: scan -> change filter -> select and rename -> conform types -> audit columns
-> (upsert against the current target) -> write a new version -> reconcile -> publish. Up to the
write a snapshot load is one stage with no shuffle; an incremental load adds one anti join. Rows
stay on the executors and only counts reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stagekit.context import RunContext
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.changes import filter_changed_rows
from stagekit.operators.merge import MissingKeys, write_upsert
from stagekit.operators.quality import DEFAULT_THRESHOLD, Reconciliation, ReconciliationError, reconcile
from stagekit.plans.catalog import ColumnDescriptor, descriptors_from_schema
from stagekit.plans.columns import (
    Selector,
    TargetColumn,
    check_columns,
    conform,
    select_columns,
    target_schema,
)
from stagekit.session import delete_own_dir, new_run_dir
from stagekit.sources.tables import (
    WrittenVersion,
    clone_table,
    publish,
    read_version,
    table_exists,
    write_version,
)


LOG = logging.getLogger("stagekit.staging")


@dataclass(frozen=True)
class TableLoad:
    """What to stage: a source, its descriptors, a target name and the load options."""

    source: DataFrame
    target: str
    descriptors: Sequence[ColumnDescriptor] | None = None
    selectors: Sequence[Selector] | None = None
    incremental: bool = False
    key_fields: Sequence[str] | None = None
    date_fields: Sequence[str] | None = None
    from_date: dt.datetime | None = None
    threshold: float = DEFAULT_THRESHOLD
    limit_unit: str = "bytes"
    src_name: str | None = None


@dataclass
class StageReport:
    """The outcome of one load: counts, verdict, the new version and, if incremental, its batch."""

    src_table: str
    tgt_table: str
    reconciliation: Reconciliation
    version: WrittenVersion
    published: bool = False
    columns: list[TargetColumn] = field(default_factory=list)
    schema: T.StructType | None = None
    batch: DataFrame | None = None

    def as_row(self) -> dict:
        r = self.reconciliation
        return {
            "src_table": self.src_table,
            "tgt_table": self.tgt_table,
            "src_cnt": r.src_cnt,
            "tgt_cnt": r.tgt_cnt,
            "diff": r.diff,
            "pct_diff": r.pct_diff,
            "passed": r.passed,
        }


def load_columns(load: TableLoad) -> list[TargetColumn]:
    descriptors = load.descriptors or descriptors_from_schema(load.source.schema)
    return select_columns(descriptors, load.selectors)


def check_keys(load: TableLoad, columns: Sequence[TargetColumn]) -> None:
    """Raise ``MissingKeys`` unless the load has keys and all are target columns."""
    if not load.key_fields:
        raise MissingKeys("an incremental load needs key fields")
    names = [tc.name.lower() for tc in columns]
    absent = [k for k in load.key_fields if k.lower() not in names]
    if absent:
        raise MissingKeys(f"key fields {absent} are not target columns")


def extract_batch(load: TableLoad, columns: Sequence[TargetColumn], context: RunContext) -> DataFrame:
    """The changed source rows in the target's columns, with the run's audit columns."""
    changed = filter_changed_rows(load.source, load.from_date, load.date_fields)
    return add_audit_columns(conform(changed, columns, limit_unit=load.limit_unit), context)


def prepare_load(spark: SparkSession, load: TableLoad, context: RunContext) -> StageReport:
    """Everything up to publishing: validate, count, extract, write a new version, reconcile.

    The existing target is not touched, so readers keep seeing it. Raises before any work when an
    incremental load has no keys or the target's columns differ from the conformed source, and
    raises ``ReconciliationError`` after removing its own unpublished version when the new version
    is short of the source by more than the threshold.
    """
    columns = load_columns(load)
    schema = target_schema(columns)
    if load.incremental:
        check_keys(load, columns)
        if clone_table(spark, load.target, schema, incremental=True) is False:
            check_columns(schema, spark.table(load.target).schema, raise_on_mismatch=True)

    written = None
    batch = extract_batch(load, columns, context)
    if load.incremental:
        current = spark.table(load.target)
        schema = current.schema
        location = new_run_dir(spark, f"tables/{load.target}")
        written = write_upsert(current, batch, list(load.key_fields), location)
    else:
        location = write_version(batch, load.target).location
    # The source and the written files are counted apart, so a row lost on the way shows.
    src_cnt = load.source.count()
    version = WrittenVersion(location, spark.read.parquet(location).count())
    result = reconcile(src_cnt, version.rows, load.threshold)

    report = StageReport(
        load.src_name or load.target, load.target, result, version, columns=columns
    )
    pass_or_discard(spark, report)
    report.schema, report.batch = schema, written
    return report


def pass_or_discard(spark: SparkSession, report: StageReport) -> None:
    """Log the counts; where they don't reconcile, discard what the load wrote and raise."""
    result = report.reconciliation
    LOG.info(
        "reconciled %s -> %s: src_cnt=%d tgt_cnt=%d diff=%d pct_diff=%s passed=%s",
        report.src_table, report.tgt_table, result.src_cnt, result.tgt_cnt, result.diff,
        result.pct_diff, result.passed,
    )
    if not result.passed:
        discard_load(spark, report)
        raise ReconciliationError(result)


def discard_load(spark: SparkSession, report: StageReport) -> None:
    """Remove what a prepared load of this run wrote, so that nothing of it remains."""
    if report.published:
        raise ValueError(f"{report.tgt_table} was published and can't be discarded")
    delete_own_dir(spark, report.version.location)


def publish_load(spark: SparkSession, report: StageReport) -> DataFrame:
    """Switch the target to the reconciled version and return its rows."""
    publish(spark, report.tgt_table, report.version, report.schema)
    report.published = True
    return read_version(spark, report.version, report.schema)


def stage_table(spark: SparkSession, load: TableLoad, context: RunContext) -> tuple[DataFrame, StageReport]:
    """Stage one table: prepare, then publish only after reconciliation passed."""
    report = prepare_load(spark, load, context)
    return publish_load(spark, report), report


def stage_many(
    spark: SparkSession,
    loads: Sequence[TableLoad | Callable[[], TableLoad]],
    context: RunContext,
) -> list[StageReport]:
    """Stage pairs in order under one shared run context, stopping at the first failure.

    A load may be given as a callable that builds it, so that a missing source surfaces as an
    error of its own position and no later pair runs. The error propagates; the reports of the
    pairs already published are attached to it as ``reports``.
    """
    reports: list[StageReport] = []
    for item in loads:
        try:
            load = item() if callable(item) else item
            reports.append(stage_table(spark, load, context)[1])
        except Exception as exc:
            exc.reports = reports
            raise
    return reports
