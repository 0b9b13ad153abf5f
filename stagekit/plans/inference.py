"""Staging types of text columns that no catalog describes, inferred from all their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagekit.functions.text import NULL_SENTINEL
from stagekit.sources.delimited import INTEGER_FORM, TIMESTAMP_FORM

DECIMAL_FORM = r"^[+-]?([0-9]+)(\.([0-9]+))?\z"
MOST_DIGITS = 38


def _fits(value: Column, form: str, data_type: str) -> Column:
    return value.rlike(form) & value.try_cast(data_type).isNotNull()


def infer_types(lines: DataFrame, line: str, fields: int, delimiter: str = "\t") -> DataFrame:
    """(position, staging_type, max_bytes) for each field of delimited lines.

    The type is the first that holds every value: smallint, int, bigint, the smallest decimal, timestamp_ntz or
    string. Empty fields and NULL marks are no values; a position without any is a string with a NULL size.
    Lines with another number of fields are left out. What a value fits is combined by position within each
    task, so the order of lines doesn't matter and only some rows for each task are shuffled.
    """
    split = F.split(F.regexp_replace(F.col(line), "\r\\z", ""), f"\\Q{delimiter}\\E", -1)
    values = lines.select(split.alias("_fields")).where(F.size("_fields") == fields).select(F.posexplode("_fields").alias("at", "value"))
    value = F.col("value")
    values = values.where((value != "") & (value != NULL_SENTINEL))
    before = F.length(F.ltrim(F.regexp_extract(value, DECIMAL_FORM, 1), F.lit("0")))
    found = values.groupBy((F.col("at") + 1).alias("position")).agg(
        *[F.bool_and(_fits(value, INTEGER_FORM, t)).alias(t) for t in ("smallint", "int", "bigint")],
        F.bool_and(value.rlike(DECIMAL_FORM)).alias("decimal"),
        F.bool_and(_fits(value, TIMESTAMP_FORM, "timestamp_ntz")).alias("timestamp_ntz"),
        F.max(before).alias("before"),
        F.max(F.length(F.regexp_extract(value, DECIMAL_FORM, 3))).alias("after"),
        F.max(F.octet_length(value)).alias("max_bytes"),
    )
    digits = F.greatest(F.col("before") + F.col("after"), F.lit(1))
    narrowest = F.coalesce(
        *[F.when(F.col(t), t) for t in ("smallint", "int", "bigint")],
        F.when(F.col("decimal") & (digits <= MOST_DIGITS), F.format_string("decimal(%d,%d)", digits, "after")),
        F.when(F.col("timestamp_ntz"), "timestamp_ntz"),
        F.lit("string"),
    )
    positions = lines.sparkSession.range(1, fields + 1).select(F.col("id").cast("int").alias("position"))
    return positions.join(found, "position", "left").select("position", narrowest.alias("staging_type"), "max_bytes")
