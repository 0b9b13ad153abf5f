"""Upsert a stream of changed source rows into a staging target, one micro-batch at a time.

Each micro-batch is filtered to rows changed after the bound, conformed, audited and upserted by
key into the target's current version; the result is written to a fresh attempt folder below the
micro-batch's folder and the table is switched to it. A micro-batch replayed after a restart finds
one of its attempts already published and does nothing, so no batch row lands twice; an attempt
stopped before publishing is never read, and nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stagekit.context import RunContext
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.changes import filter_changed_rows
from stagekit.operators.merge import write_upsert
from stagekit.plans.columns import TargetColumn, conform
from stagekit.sources.tables import WrittenVersion, publish, read_current, table_location


def _apply_batch(
    batch: DataFrame,
    batch_id: int,
    *,
    target: str,
    versions: str,
    columns: Sequence[TargetColumn],
    keys: Sequence[str],
    context: RunContext,
    from_date: dt.datetime | None,
    date_fields: Sequence[str] | None,
) -> None:
    spark = batch.sparkSession
    batch_folder = f"{versions.rstrip('/')}/batch={batch_id}"
    current_location = table_location(spark, target) or ""
    if f"{batch_folder.split(':', 1)[-1].lstrip('/')}/attempt=" in current_location:
        return
    location = f"{batch_folder}/attempt={uuid.uuid4().hex}"
    changed = filter_changed_rows(batch, from_date, date_fields)
    if changed.isEmpty():
        return
    rows = add_audit_columns(conform(changed, columns), context)
    current = read_current(spark, target)
    # What earlier micro-batches of this run added stays, as if all had come in one.
    own = F.col("etl_run_id").eqNullSafe(F.lit(context.run_id))
    write_upsert(current, rows, keys, location, kept=own)
    publish(spark, target, WrittenVersion(location, -1), current.schema)


def start_incremental_stream(
    spark: SparkSession,
    source_path: str,
    source_schema: T.StructType,
    *,
    target: str,
    versions: str,
    checkpoint: str,
    columns: Sequence[TargetColumn],
    keys: Sequence[str],
    context: RunContext,
    from_date: dt.datetime | None = None,
    date_fields: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files at ``source_path``; it stops when caught up."""
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(source_path)
    return (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda df, bid: _apply_batch(
                df, bid, target=target, versions=versions, columns=columns, keys=keys,
                context=context, from_date=from_date, date_fields=date_fields,
            )
        )
        .trigger(availableNow=True)
        .start()
    )
