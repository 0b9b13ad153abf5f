"""Audit columns that say which run wrote each staged row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.context import RunContext


def add_audit_columns(df: DataFrame, context: RunContext) -> DataFrame:
    """Append etl_source_system_cd, etl_row_create_dts, etl_row_update_dts and etl_run_id.

    All rows of one run share the values: the source system code ('' when none), the run start
    as both create and update time, and the run id. They are literals, folded by the optimizer.
    """
    start = F.lit(context.start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return df.withColumns(
        {
            "etl_source_system_cd": F.lit(context.source_system).cast("string"),
            "etl_row_create_dts": start,
            "etl_row_update_dts": start,
            "etl_run_id": F.lit(context.run_id).cast("bigint"),
        }
    )
