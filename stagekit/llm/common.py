"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that Spark hands to Python at once; a row holds a whole text.
BATCH_ROWS = 256


def use_small_batches() -> None:
    """Let the active session hand over few texts at a time, which bounds Python's memory.

    Spark's default of 10,000 rows suits short values. A smaller setting stays as it is.
    """
    spark, key = SparkSession.active(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back for testing: a quarter, chosen by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
