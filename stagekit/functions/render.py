"""Render typed values as the text of a headerless delimited file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.text import NULL_SENTINEL, scrub_whitespace



def utc_clock(c: Column) -> Column:
    """The zoneless UTC time of a zoned timestamp, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def render_timestamp(c: Column) -> Column:
    """A zoneless timestamp as ``YYYY-MM-DD HH:MM:SS``, then ``.`` and six digits unless they are 0."""
    text = c.cast("string")
    micros = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(F.instr(text, ".") > 0, F.concat(F.substring_index(text, ".", 1), F.lit("."), micros)).otherwise(text)


def render_value(c: Column, data_type: T.DataType) -> Column:
    """Text of one value by its Spark type; NULL stays NULL.

    Booleans become 1 or 0, binary values upper-case hex, timestamps the form above, dates
    ``YYYY-MM-DD``, lists, maps and structs JSON, and everything else Spark's own text.
    """
    if isinstance(data_type, T.BooleanType):
        return c.cast("smallint").cast("string")
    if isinstance(data_type, T.BinaryType):
        return F.hex(c)
    if isinstance(data_type, T.TimestampType):
        return render_timestamp(utc_clock(c))
    if isinstance(data_type, T.TimestampNTZType):
        return render_timestamp(c)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def render_text(c: Column, data_type: T.DataType, sentinel: str = NULL_SENTINEL) -> Column:
    """A value as it is written to a delimited file: rendered, scrubbed, NULL as the sentinel."""
    text = render_value(c, data_type)
    if isinstance(data_type, T.StringType):
        text = scrub_whitespace(text)
    return F.coalesce(text, F.lit(sentinel))
