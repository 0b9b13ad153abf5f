"""Targets stored in buckets by key, so that an upsert never shuffles them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stagekit.operators.merge import MissingKeys, align_to
from stagekit.session import new_run_dir
from stagekit.sources.tables import quote_name


def _write(rows: DataFrame, name: str, keys: Sequence[str], buckets: int) -> str:
    location = new_run_dir(rows.sparkSession, "buckets")
    rows.write.bucketBy(buckets, *keys).option("path", location).saveAsTable(name)
    return location


def create_bucketed(spark: SparkSession, name: str, rows: DataFrame, keys: Sequence[str], buckets: int) -> None:
    """Store ``rows`` as the external table ``name`` in buckets by ``keys``, replacing any entry of that name.

    Rows with equal keys share a bucket, and so do those with a NULL in every key. That suits keys with few rows each;
    targets in which one key may hold much of the data are better kept as versions, whose
    upserts don't read them at all. Choose ``buckets`` so that one of them fits an executor.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    _write(rows.repartition(buckets, *keys), name, keys, buckets)


def bucket_spec(spark: SparkSession, name: str) -> tuple[list[str], int]:
    """The keys and the number of buckets of a table."""
    columns = [c.name for c in spark.catalog.listColumns(name) if c.isBucket]
    found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()}
    if not columns:
        raise MissingKeys(f"{name} is not stored in buckets")
    return columns, int(found["Num Buckets"])


def merge_bucketed(spark: SparkSession, name: str, batch: DataFrame) -> DataFrame:
    """What ``upsert_by_key`` gives for the bucketed table ``name`` and its keys.

    Only the batch is shuffled, into the buckets of the target, which is read bucket by bucket.
    """
    keys, buckets = bucket_spec(spark, name)
    target = spark.table(name)
    fresh = align_to(batch, target).repartition(buckets, *keys)
    return target.join(fresh.select(*keys), keys, "left_anti").select(*target.columns).unionAll(fresh)


def upsert_bucketed(spark: SparkSession, name: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the bucketed table ``name`` by its bucket keys and return the table's rows.

    The batch is written first and read back, so a source that changes meanwhile can't mix. The new table is
    complete before one catalog update switches to it; readers see the old rows until then.
    """
    keys, buckets = bucket_spec(spark, name)
    work = new_run_dir(spark, "batches")
    batch.write.parquet(work)
    written = spark.read.schema(batch.schema).parquet(work)
    following = f"next_{uuid.uuid4().hex}"
    location = _write(merge_bucketed(spark, name, written), following, keys, buckets)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    spark.sql(f"DROP TABLE {following}")  # an external table: its files stay
    return spark.table(name)
