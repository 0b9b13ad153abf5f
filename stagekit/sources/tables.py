"""Staging targets as external Parquet tables that are switched, never rewritten in place.

Every load writes a complete new version of the target into a fresh folder, and publishing
points the catalog table at that folder. Readers see the old rows or the new rows, never a mix;
a run that stops before publishing leaves the old version in place, and overwriting a path that a
plan still reads can never happen.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.session import new_run_dir


def quote_name(name: str) -> str:
    """A table name quoted part by part for Spark SQL."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder (or file) an external table currently reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    headings = [k for k, r in enumerate(rows) if r.col_name == "# Detailed Table Information"]
    for r in rows[headings[-1] :] if headings else []:  # a column may be called Location too
        if r.col_name == "Location":
            return r.data_type
    return None


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Attach existing Parquet data as the external table ``name``, replacing any entry."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(f"CREATE TABLE {quote_name(name)} USING parquet LOCATION '{path}'")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create the external table ``name`` with ``schema`` at ``location``, dropping an old entry."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({_ddl(schema)}) USING parquet LOCATION '{location}'"
    )


def clone_table(
    spark: SparkSession, name: str, schema: T.StructType, *, incremental: bool = False
) -> bool:
    """Make an empty target with the given columns.

    A full clone drops and recreates the table; an incremental clone keeps an existing table, its
    columns and its rows. Returns True when a table was created.
    """
    if incremental and table_exists(spark, name):
        return False
    location = new_run_dir(spark, f"tables/{name}")
    spark.createDataFrame([], schema).write.parquet(location)
    create_table(spark, name, schema, location)
    return True


@dataclass(frozen=True)
class WrittenVersion:
    """A complete table version written to its own folder, not yet published."""

    location: str
    rows: int


def write_version(df: DataFrame, name: str) -> WrittenVersion:
    """Write ``df`` as a new version folder of table ``name`` and count its rows while writing."""
    spark = df.sparkSession
    location = new_run_dir(spark, f"tables/{name}")
    obs = Observation(f"write_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(location)
    return WrittenVersion(location, int(obs.get["rows"]))


def publish(spark: SparkSession, name: str, version: WrittenVersion, schema: T.StructType) -> None:
    """Point table ``name`` at a written version.

    With an unchanged definition this is one catalog update, ``ALTER TABLE ... SET LOCATION``. A
    new or changed definition drops and recreates the catalog entry.
    """
    if table_exists(spark, name):
        current = spark.table(name).schema
        if [(f.name, f.dataType) for f in current.fields] == [
            (f.name, f.dataType) for f in schema.fields
        ]:
            spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{version.location}'")
            spark.catalog.refreshTable(name)
            return
    create_table(spark, name, schema, version.location)


def read_version(spark: SparkSession, version: WrittenVersion, schema: T.StructType) -> DataFrame:
    """The rows of a written version, read straight from its folder."""
    return spark.read.schema(schema).parquet(version.location)


def replace_table(spark: SparkSession, name: str, df: DataFrame) -> tuple[DataFrame, WrittenVersion]:
    """Replace every row of table ``name`` with ``df``: write a new version, then switch to it.

    An empty ``df`` empties the table. Readers of the table see the old rows until the switch.
    """
    version = write_version(df, name)
    publish(spark, name, version, df.schema)
    return read_version(spark, version, df.schema), version


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """The rows table ``name`` holds now, read from its current location."""
    location = table_location(spark, name)
    schema = spark.table(name).schema
    return spark.read.schema(schema).parquet(location)
