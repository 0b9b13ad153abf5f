"""Partitioned reads of a relational source table over JDBC.

The source is read in parallel key ranges: the key's bounds come from one aggregate query that
the database answers, and Spark splits the range into ``num_partitions`` slices, each read by one
task with its own connection. Row fetches are batched; timestamps arrive without a zone. For SQL
Server sources the session can read without taking shared locks, as an extract of a live table
should.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip.
DEFAULT_FETCH_SIZE = 20000
# Reads committed and uncommitted rows without shared locks (SQL Server).
READ_WITHOUT_LOCKS = "SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED"


def jdbc_options(
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    without_locks: bool = False,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one table; credentials belong in ``extra`` or the cluster settings."""
    opts = {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs bounds and a partition count")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    if without_locks:
        opts["sessionInitStatement"] = READ_WITHOUT_LOCKS
    opts.update(extra or {})
    return opts


def key_bounds(spark: SparkSession, url: str, table: str, key: str, extra: Mapping[str, str] | None = None):
    """The least and greatest key, computed by the database in one query."""
    opts = {"url": url, "query": f"select min({key}) as lo, max({key}) as hi from {table}"}
    opts.update(extra or {})
    row = spark.read.format("jdbc").options(**opts).load().first()
    return row.lo, row.hi


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    key: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    without_locks: bool = False,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with its schema, split into key ranges when a numeric key is given.

    Rows whose key is NULL or outside the bounds are still read: Spark's first and last slices
    are open-ended and the first one also takes NULL keys, so the result never depends on the
    number of slices.
    """
    if key is None:
        opts = jdbc_options(url, table, fetch_size=fetch_size, without_locks=without_locks, extra=extra)
        return spark.read.format("jdbc").options(**opts).load()
    lo, hi = key_bounds(spark, url, table, key, extra)
    if lo is None:
        lo, hi = 0, 0
    opts = jdbc_options(
        url, table, partition_column=key, lower_bound=int(lo), upper_bound=int(hi) + 1,
        num_partitions=max(1, num_partitions), fetch_size=fetch_size,
        without_locks=without_locks, extra=extra,
    )
    return spark.read.format("jdbc").options(**opts).load()
