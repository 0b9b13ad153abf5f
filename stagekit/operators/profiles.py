"""Profiles of tables before and after a load: text limits, distinct counts, keys and runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.text import NULL_SENTINEL, SCRUBBED_CHARACTERS

# Size of the distinct-count sketch: 2^14 buckets, a relative standard error of about 0.8%, so
# estimates stay well inside a 5% band. Each sketch is 16 KiB whatever the table size.
SKETCH_LG_K = 14
# Types the sketch hashes directly; others are hashed by their exact text form.
_SKETCHED_AS_IS = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)

_CONTROL_PATTERN = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in SCRUBBED_CHARACTERS) + "]"


def _unpivot(wide: DataFrame, names: Sequence[str], fields: Sequence[str], types: Mapping[str, str]):
    """Turn one wide row of per-column metrics into one row per column."""
    structs = [
        F.struct(
            F.lit(n).alias("column_name"),
            *[F.col(f"`{n}__{f}`").cast(types[f]).alias(f) for f in fields],
        )
        for n in names
    ]
    return wide.select(F.inline(F.array(*structs)))


def text_profile(df: DataFrame, limits: Mapping[str, int | None]) -> DataFrame:
    """One row per text column: rows, nulls, empties, sentinel texts, control characters, bytes.

    All columns are profiled by a single aggregate, so the table is read once and each task sends
    one partial row to the final merge.
    """
    aggs = []
    for n, limit in limits.items():
        c = F.col(f"`{n}`")
        size = F.octet_length(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{n}__rows"),
            F.count_if(c.isNull()).alias(f"{n}__nulls"),
            F.count_if(c == F.lit("")).alias(f"{n}__empties"),
            F.count_if(c == F.lit(NULL_SENTINEL)).alias(f"{n}__none_texts"),
            F.count_if(c.rlike(_CONTROL_PATTERN)).alias(f"{n}__with_controls"),
            F.max(size).alias(f"{n}__max_bytes"),
            F.lit(limit).alias(f"{n}__limit_bytes"),
            F.count_if(size > F.lit(limit)).alias(f"{n}__over_limit"),
        ]
    fields = ["rows", "nulls", "empties", "none_texts", "with_controls", "max_bytes", "limit_bytes", "over_limit"]
    types = {f: "bigint" for f in fields} | {"max_bytes": "int", "limit_bytes": "int"}
    return _unpivot(df.agg(*aggs), list(limits), fields, types)


def distinct_profile(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per column: exact rows and NULLs, and a sketch estimate of distinct values.

    The estimate is a HyperLogLog sketch built per task and merged, so memory is fixed whatever
    the table size. Text is hashed exactly (case and blanks count) and binary values by their
    bytes; other types by their exact text form.
    """
    aggs = []
    names = df.columns
    for f in df.schema.fields:
        n = f.name
        c = F.col(f"`{n}`")
        hashed = c if isinstance(f.dataType, _SKETCHED_AS_IS) else c.cast("string")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            # The sketch leaves empty values out, so every value gets a mark at its end.
            hashed = F.concat(F.hex(c) if isinstance(f.dataType, T.BinaryType) else c, F.lit("."))
        aggs += [
            F.count(F.lit(1)).alias(f"{n}__rows"),
            F.count_if(c.isNull()).alias(f"{n}__nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).alias(f"{n}__approx_distinct"),
        ]
    types = {"rows": "bigint", "nulls": "bigint", "approx_distinct": "double"}
    return _unpivot(df.agg(*aggs), names, ["rows", "nulls", "approx_distinct"], types)


def rows_by_run(
    target: DataFrame,
    *,
    key: str,
    created: str,
    run_col: str = "etl_run_id",
    system_col: str = "etl_source_system_cd",
    run_time_col: str = "etl_row_create_dts",
) -> DataFrame:
    """One row per (run id, source system) of a staging target with its rows and NULL keys."""
    return target.groupBy(run_col, system_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.min(created).alias(f"first_{created}"),
        F.max(created).alias(f"last_{created}"),
        F.min(run_time_col).alias("run_time"),
    )


def row_fingerprints(df: DataFrame) -> tuple:
    """Two independent hashes of every whole row, each with the row's NULL pattern mixed in.

    Hash functions skip NULL fields, so the positions of NULLs are hashed as well; otherwise
    ('x', NULL) and (NULL, 'x') would agree. Two rows with different values agree on both the
    64-bit and the 32-bit hash only by a chance of about 2^-96.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(nulls, *cols), F.hash(nulls, *cols)


def repeated_keys(target: DataFrame, key: str, run_col: str = "etl_run_id") -> DataFrame:
    """Keys held by two or more rows, plus the NULL key when NULL-key rows exist.

    ``identical`` is true when all rows of the key are equal in every column, which is tested by
    the least and greatest row fingerprints agreeing. Every aggregate keeps a fixed-width buffer,
    so Spark aggregates by hashing with map-side combining and never sorts the table; a key with
    a large share of the rows is reduced in every task before the shuffle.
    """
    wide, narrow = row_fingerprints(target)
    return (
        target.select(key, run_col, wide.alias("_h1"), narrow.alias("_h2"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(run_col).alias("runs"),
            F.min("_h1").alias("_lo1"),
            F.max("_h1").alias("_hi1"),
            F.min("_h2").alias("_lo2"),
            F.max("_h2").alias("_hi2"),
        )
        .filter((F.col("rows") >= 2) | F.col(key).isNull())
        .select(
            key,
            "rows",
            "runs",
            ((F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))).alias("identical"),
        )
    )
