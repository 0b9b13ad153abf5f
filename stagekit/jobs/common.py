"""Shared settings of the preference staging jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stagekit.context import RunContext
from stagekit.plans.catalog import source_descriptors
from stagekit.session import read_table

# The nightly run the preference jobs are pinned to, so that reruns stamp identical audit values.
NIGHTLY = RunContext.at(dt.datetime(2027, 1, 5, 3, 0, 0), "PREFS")

# The change bound of the incremental preference load; it floors to 2026-10-31 00:00:00.
PREFERENCES_FROM_DATE = dt.datetime(2026, 10, 31, 0, 0, 45)
PREFERENCES_DATE_FIELDS = ("created_on", "modified_on")
PREFERENCES_KEY = ("user_preference_id",)
PREFERENCES_TARGET = "stg_user_preferences"
PREFERENCES_HISTORY = "hist_user_preferences"
PREFERENCES_VERSIONS = "versioned_user_preferences"
PREFERENCES_BUCKETS = "bucketed_user_preferences"
PREFERENCES_SNAPSHOT = "snapshot_user_preferences"
# How late a changed row may reach the source.
LATE_ROWS = dt.timedelta(days=7)

CATALOG_TABLE = "source_columns"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_TABLE)


def descriptors(spark: SparkSession, data_dir: str, table: str):
    """Descriptors of ``dbo.<table>`` from the source catalog."""
    return source_descriptors(catalog(spark, data_dir), f"dbo.{table}")
