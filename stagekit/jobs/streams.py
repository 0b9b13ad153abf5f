"""Streaming job: changed preference rows upserted into the staging target per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagekit.jobs.common import (
    NIGHTLY,
    PREFERENCES_DATE_FIELDS,
    PREFERENCES_FROM_DATE,
    PREFERENCES_KEY,
    descriptors,
)
from stagekit.plans.columns import select_columns
from stagekit.session import new_run_dir, read_table, table_path
from stagekit.sources.tables import read_current
from stagekit.streaming.incremental import start_incremental_stream

STREAM_TARGET = "stg_user_preferences_stream"


def stream_stage_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user_preferences' changed rows into the staging target, then restart once.

    The second start reads the same checkpoint, finds nothing new and changes nothing.
    """
    columns = select_columns(descriptors(spark, data_dir, "user_preferences"))
    schema = read_table(spark, data_dir, "user_preferences").schema
    versions = new_run_dir(spark, f"streams/{STREAM_TARGET}/versions")
    checkpoint = new_run_dir(spark, f"streams/{STREAM_TARGET}/checkpoint")
    # The file source watches a folder or a glob; the table is one file, named by a glob.
    source = table_path(data_dir, "user_preferences")[:-1] + "[t]"
    for _ in range(2):
        start_incremental_stream(
            spark,
            source,
            schema,
            target=STREAM_TARGET,
            versions=versions,
            checkpoint=checkpoint,
            columns=columns,
            keys=PREFERENCES_KEY,
            context=NIGHTLY,
            from_date=PREFERENCES_FROM_DATE,
            date_fields=PREFERENCES_DATE_FIELDS,
        ).awaitTermination()
    return read_current(spark, STREAM_TARGET)
