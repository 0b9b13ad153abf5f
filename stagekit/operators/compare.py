"""Key-by-key comparison of a conformed source with a staging target."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagekit.operators.changes import unchanged_since
from stagekit.operators.merge import anti_join_keys

SOURCE_BIT = 1
TARGET_BIT = 2


def compare_by_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Classify every non-NULL key as 'source_only', 'target_only', 'same' or 'changed'.

    'same' means the sets of distinct rows under the key are equal on both sides, NULLs equal to
    NULLs. The two sides are tagged and unioned; a first aggregate over whole rows records which
    sides hold each distinct row, and a second over the key combines those marks. Both aggregates
    are combined map-side, so repeated rows and a key with a huge share of rows stay cheap; no
    join is needed.
    """
    cols = source.columns
    tgt = target.select(*[F.col(f"`{c}`") for c in cols])
    tagged = source.withColumn("_side", F.lit(SOURCE_BIT)).unionByName(
        tgt.withColumn("_side", F.lit(TARGET_BIT))
    ).filter(F.col(key).isNotNull())
    per_row = tagged.groupBy(*cols).agg(F.bit_or("_side").alias("_mask"))
    per_key = per_row.groupBy(key).agg(
        F.bit_or("_mask").alias("_sides"), F.min("_mask").alias("_least")
    )
    status = (
        F.when(F.col("_sides") == SOURCE_BIT, F.lit("source_only"))
        .when(F.col("_sides") == TARGET_BIT, F.lit("target_only"))
        .when(F.col("_least") == SOURCE_BIT | TARGET_BIT, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(key, status.alias("status"))


def missed_late_rows(
    source: DataFrame,
    target: DataFrame,
    key: str,
    from_date: dt.datetime,
    date_fields: Sequence[str],
) -> DataFrame:
    """Source rows missing from the target that an incremental load from ``from_date`` skips.

    A row qualifies when its key equals no non-NULL target key (a NULL source key counts as
    missing) and none of its date fields is after the floored bound.
    """
    unchanged = source.filter(unchanged_since(source, from_date, date_fields))
    return anti_join_keys(unchanged, target.select(key), [key])
