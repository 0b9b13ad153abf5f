"""Changes of a source without change dates, found by comparing it with its last stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagekit.operators.contents import row_changes, with_row_hashes
from stagekit.session import new_run_dir
from stagekit.sources.tables import publish, read_current, read_version, replace_table, table_exists, write_version


def store_snapshot(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Store ``rows``, with a hash of each, as the snapshot ``name`` that the next state is compared with."""
    replace_table(spark, name, with_row_hashes(rows))


def capture_changes(spark: SparkSession, name: str, rows: DataFrame, key: str) -> DataFrame:
    """What was inserted, updated and deleted since snapshot ``name``; ``rows`` become the new snapshot.

    See ``row_changes`` for the result. The source is read once, into the new snapshot. The changes are written
    before the snapshot is switched, so a run that stops in between finds them again, and a later
    one doesn't repeat them. Without a snapshot every row is an insert.
    """
    hashed = with_row_hashes(rows)
    if not table_exists(spark, name):
        store_snapshot(spark, name, rows.where("false"))
    before = read_current(spark, name)
    version = write_version(hashed, name)
    changes = row_changes(before, read_version(spark, version, hashed.schema), key)
    folder = new_run_dir(spark, f"changes/{name}")
    changes.write.parquet(folder)
    publish(spark, name, version, hashed.schema)
    return spark.read.schema(changes.schema).parquet(folder)
