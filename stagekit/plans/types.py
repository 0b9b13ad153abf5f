"""Staging type rules: which Spark type and text limit each source column type gets.

The rules are held once, as data, and turned either into a Python lookup for one table's
descriptors or into a Spark ``CASE`` expression that maps a whole catalog on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Character limits: a declared length from 0 to 65535 is kept, a larger one becomes 65535, and a
# negative length (MAX) or a missing one becomes 2000.
MAX_TEXT_LIMIT = 65535
DEFAULT_TEXT_LIMIT = 2000
# Bare decimals without a precision become decimal(18,0).
DEFAULT_DECIMAL = (18, 0)

# Source type names per rule, in rule order; the first matching rule wins, names compare in lower
# case. "kind" says how the staging type is built.
TYPE_RULES: list[tuple[str, tuple[str, ...], str | None, int | None]] = [
    # (kind, source type names, staging type, fixed text limit)
    ("fixed", ("datetime", "smalldatetime", "datetime2", "date",
               "timestamp with time zone", "timestamp without time zone"), "timestamp_ntz", None),
    ("fixed", ("uuid",), "string", 50),
    ("fixed", ("timestamp",), "string", 16),
    ("text", ("char", "varchar", "nchar", "nvarchar", "character", "bpchar",
              "character varying", "text"), "string", None),
    ("fixed", ("bit", "tinyint", "smallint", "int2"), "smallint", None),
    ("fixed", ("int", "integer", "int4"), "int", None),
    ("fixed", ("bigint", "int8"), "bigint", None),
    ("decimal", ("decimal", "numeric"), None, None),
    ("fixed", ("real", "float4"), "float", None),
    ("fixed", ("float", "double precision", "float8"), "double", None),
    ("fixed", ("boolean", "bool"), "boolean", None),
    ("fixed", ("uniqueidentifier",), "string", 36),
]
# Any other source type (time, money, xml, ntext, image, ...) is kept as text of at most 2000 bytes.
FALLBACK = ("string", DEFAULT_TEXT_LIMIT)

# Source types whose values are a binary row-version counter, staged as upper-case hex.
ROW_VERSION_TYPES = ("timestamp",)


@dataclass(frozen=True)
class StagingType:
    """A staging column type: a Spark SQL type name and, for text, a limit in UTF-8 bytes."""

    type_name: str
    byte_limit: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return T._parse_datatype_string(self.type_name)


def text_limit(length: int | None) -> int:
    """The staging limit for a character column of declared ``length``."""
    if length is None or length < 0:
        return DEFAULT_TEXT_LIMIT
    return min(length, MAX_TEXT_LIMIT)


def decimal_name(precision: int | None, scale: int | None) -> str:
    if precision is None:
        precision, scale = DEFAULT_DECIMAL
    precision = min(max(int(precision), 1), 38)
    scale = min(max(int(scale or 0), 0), precision)
    return f"decimal({precision},{scale})"


def map_type(
    data_type: str,
    char_length: int | None = None,
    precision: int | None = None,
    scale: int | None = None,
) -> StagingType:
    """The staging type of one source column, by the first matching rule."""
    name = (data_type or "").lower()
    for kind, names, staged, limit in TYPE_RULES:
        if name in names:
            if kind == "text":
                return StagingType("string", text_limit(char_length))
            if kind == "decimal":
                return StagingType(decimal_name(precision, scale))
            return StagingType(staged, limit)
    return StagingType(*FALLBACK)


def staging_type_expr(data_type: Column, length: Column, precision: Column, scale: Column) -> Column:
    """The staging type name as a Spark expression over catalog columns."""
    name = F.lower(data_type)
    prec = F.least(F.greatest(precision, F.lit(1)), F.lit(38))
    scl = F.least(F.greatest(F.coalesce(scale, F.lit(0)), F.lit(0)), prec)
    decimal = F.when(
        precision.isNull(), F.lit(decimal_name(None, None))
    ).otherwise(F.format_string("decimal(%d,%d)", prec, scl))
    expr = None
    for kind, names, staged, _ in TYPE_RULES:
        value = decimal if kind == "decimal" else F.lit(staged)
        cond = name.isin(*names)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(FALLBACK[0]))


def byte_limit_expr(data_type: Column, length: Column) -> Column:
    """The staging text limit as a Spark expression; NULL for non-text staging types."""
    name = F.lower(data_type)
    text = (
        F.when(length.isNull() | (length < 0), F.lit(DEFAULT_TEXT_LIMIT))
        .otherwise(F.least(length, F.lit(MAX_TEXT_LIMIT)))
    )
    expr = None
    for kind, names, _, limit in TYPE_RULES:
        value = text if kind == "text" else F.lit(limit).cast("int")
        cond = name.isin(*names)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(FALLBACK[1]))
