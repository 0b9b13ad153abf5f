"""Bring a staging target back in line with its source, rewriting only keys that differ."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.context import RunContext
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.compare import SOURCE_BIT, TARGET_BIT
from stagekit.operators.merge import align_to, anti_join_keys
from stagekit.session import new_run_dir
from stagekit.sources.tables import read_current, replace_table

LOG = logging.getLogger("stagekit.staging")


def key_states(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Each non-NULL key with its state: kept, replaced, added or removed.

    A key is kept when both sides hold the same rows equally often, NULL equal to NULL, by the source's
    columns. Rows are first counted whole and then by key, both combined before the shuffle, so a key
    with a huge share of the rows stays cheap.
    """
    columns = [F.col(f"`{c}`") for c in source.columns]
    both = source.select(*columns, F.lit(1).alias("_more"), F.lit(SOURCE_BIT).alias("_side")).unionByName(
        target.select(*columns, F.lit(-1).alias("_more"), F.lit(TARGET_BIT).alias("_side"))
    )
    rows = both.where(F.col(key).isNotNull()).groupBy(*columns)
    rows = rows.agg(F.sum("_more").alias("_more"), F.bit_or("_side").alias("_side"))
    keys = rows.groupBy(key).agg(F.bit_or("_side").alias("_side"), F.max(F.col("_more") != 0).alias("_differs"))
    state = (
        F.when(~F.col("_differs"), "kept")
        .when(F.col("_side") == SOURCE_BIT, "added")
        .when(F.col("_side") == TARGET_BIT, "removed")
        .otherwise("replaced")
    )
    return keys.select(key, state.alias("state"))


def repair_table(spark: SparkSession, name: str, source: DataFrame, key: str, context: RunContext) -> DataFrame:
    """Make table ``name`` equal its conformed ``source`` and return the new rows.

    Keys that are right keep their target rows with the old audit columns. All other source rows,
    also those without a key, arrive with the audit columns of ``context``; all other target rows go.
    The source is read once, into the work folder, so rows that change meanwhile can't mix. Readers
    see the old table until the new one is complete.
    """
    work = new_run_dir(spark, f"repairs/{name}")
    source.write.parquet(f"{work}/source")
    source = spark.read.schema(source.schema).parquet(f"{work}/source")
    target = read_current(spark, name)
    key_states(source, target, key).write.parquet(f"{work}/keys")
    states = spark.read.parquet(f"{work}/keys")
    counts = {r["state"]: r["count"] for r in states.groupBy("state").count().collect()}
    LOG.info("repair of %s: %s", name, {s: counts.get(s, 0) for s in ("kept", "replaced", "added", "removed")})
    right = states.where("state = 'kept'").select(key)
    kept = target.join(right, key, "left_semi").select(*target.columns)
    fresh = add_audit_columns(anti_join_keys(source, right, [key]), context)
    return replace_table(spark, name, kept.unionByName(align_to(fresh, target)))[0]
