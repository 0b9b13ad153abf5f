"""Incremental loads that keep the old versions of the rows they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.context import RunContext
from stagekit.operators.merge import distinct_keys
from stagekit.plans.columns import AUDIT_COLUMNS
from stagekit.sources.tables import clone_table, read_current
from stagekit.staging.stage import TableLoad, prepare_load, publish_load


def replaced_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is in the batch while no batch row equals them, audit columns aside."""
    audit = {name for name, _ in AUDIT_COLUMNS}
    old, new = target.alias("old"), batch.alias("new")
    same = [F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")) for c in target.columns if c not in audit]
    met = old.join(distinct_keys(batch, keys), keys, "left_semi").select(*target.columns)
    return met.alias("old").join(new, same, "left_anti")


def stage_with_history(
    spark: SparkSession, load: TableLoad, context: RunContext, history: str, tracked: DataFrame
) -> DataFrame:
    """Run an incremental load and add the old versions it replaces to table ``history``.

    Only rows that match ``tracked`` on its columns keep a history. Returns this run's history rows: the
    target's columns, then ``replaced_dts`` and ``replaced_run_id``. Nothing changes unless the load
    passes reconciliation. History is written before the target is switched; a rerun of a stopped load
    adds only the rows that its first attempt did not, so none lands twice.
    """
    report = prepare_load(spark, load, context)
    old = replaced_rows(read_current(spark, load.target), report.batch, list(load.key_fields))
    old = old.join(tracked.distinct(), tracked.columns, "left_semi").select(
        *report.schema.fieldNames(),
        F.lit(context.start).cast("timestamp_ntz").alias("replaced_dts"),
        F.lit(context.run_id).cast("bigint").alias("replaced_run_id"),
    )
    clone_table(spark, history, old.schema, incremental=True)
    own = F.col("replaced_run_id") == context.run_id
    old.exceptAll(spark.table(history).where(own)).write.insertInto(history)
    publish_load(spark, report)
    return spark.table(history).where(own)
