"""Incremental extraction: keep rows changed after a point in time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def floor_to_minute(when: dt.datetime) -> dt.datetime:
    """The change bound in UTC: ``from_date`` with seconds and microseconds dropped."""
    if when.tzinfo:
        when = when.astimezone(dt.timezone.utc)
    return when.replace(second=0, microsecond=0, tzinfo=None)


def timestamp_literal(value: dt.datetime, data_type: T.DataType) -> Column:
    """A literal of the column's own timestamp type, so the column stays bare and the filter
    reaches the Parquet or JDBC scan."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(data_type, T.TimestampType):
        return F.lit(f"{text}+00:00").cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")


def changed_since(df: DataFrame, from_date: dt.datetime, date_fields: Sequence[str]) -> Column:
    """True where any date column is strictly after the floored bound.

    A NULL date never matches: the condition is then false or NULL, and a filter drops both. The
    bare disjunction of column comparisons is what the Parquet and JDBC scans accept as a pushed
    filter; negate it with ``unchanged_since``.
    """
    bound = floor_to_minute(from_date)
    types = {f.name.lower(): f for f in df.schema.fields}
    cond = None
    for name in date_fields:
        field = types.get(name.lower())
        if field is None:
            raise KeyError(f"date field {name!r} is not a column of the source")
        term = F.col(f"`{field.name}`") > timestamp_literal(bound, field.dataType)
        cond = term if cond is None else (cond | term)
    return cond


def unchanged_since(df: DataFrame, from_date: dt.datetime, date_fields: Sequence[str]) -> Column:
    """True where no date column is after the floored bound (NULL dates count as not after)."""
    return ~F.coalesce(changed_since(df, from_date, date_fields), F.lit(False))


def filter_changed_rows(
    df: DataFrame, from_date: dt.datetime | None, date_fields: Sequence[str] | None
) -> DataFrame:
    """Rows changed after ``from_date`` (floored to the minute) on any of ``date_fields``.

    Without a ``from_date`` or without date fields every row is kept. Apply it before projecting,
    since the date fields may be columns that are not staged.
    """
    if from_date is None or not date_fields:
        return df
    return df.filter(changed_since(df, from_date, date_fields))
