"""Source table descriptors read from a catalog of columns (``information_schema.columns`` style)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.plans.types import StagingType, map_type

DEFAULT_SCHEMA = "dbo"

DESCRIPTOR_COLUMNS = [
    "ordinal_position",
    "column_name",
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
]


class SourceTableNotFound(LookupError):
    """The catalog has no columns for the named source table."""


@dataclass(frozen=True)
class ColumnDescriptor:
    """One source column: name, source type name, declared length, precision and scale."""

    name: str
    data_type: str
    char_length: int | None = None
    precision: int | None = None
    scale: int | None = None
    override: StagingType | None = None

    @property
    def staging(self) -> StagingType:
        """The staging type: the type rules' answer unless one was fixed for this column."""
        if self.override is not None:
            return self.override
        return map_type(self.data_type, self.char_length, self.precision, self.scale)


def parse_table_name(name: str, default_schema: str = DEFAULT_SCHEMA) -> tuple[str, str]:
    """Split ``schema.table`` and drop brackets around either part: ``dbo.[t]`` gives (dbo, t)."""
    schema, _, table = name.rpartition(".")
    schema = schema or default_schema

    def unbracket(part: str) -> str:
        return part[1:-1] if len(part) >= 2 and part[0] == "[" and part[-1] == "]" else part

    return unbracket(schema), unbracket(table)


def source_schema(catalog: DataFrame, table_name: str, default_schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The catalog rows of one source table in ordinal order, values as stored.

    The filter on schema and table reaches the catalog scan. Raises ``SourceTableNotFound`` when
    the table has no columns, since a silent empty schema would stage nothing.
    """
    schema, table = parse_table_name(table_name, default_schema)
    rows = (
        catalog.filter((F.col("table_schema") == schema) & (F.col("table_name") == table))
        .select(*DESCRIPTOR_COLUMNS)
        .distinct()
        .orderBy("ordinal_position")
    )
    if rows.isEmpty():
        raise SourceTableNotFound(f"source table {table_name!r} has no columns in the catalog")
    return rows


def source_descriptors(
    catalog: DataFrame, table_name: str, default_schema: str = DEFAULT_SCHEMA
) -> list[ColumnDescriptor]:
    """Descriptors of one table's columns, in ordinal order.

    A table has at most a few thousand columns, so its descriptors are small metadata that the
    Spark driver holds to build the projection.
    """
    rows = source_schema(catalog, table_name, default_schema).collect()
    seen: dict[str, str] = {}
    out = []
    for r in rows:
        before = seen.setdefault(r.column_name.lower(), r.column_name)
        if before != r.column_name:
            raise ValueError(f"columns {before!r} and {r.column_name!r} of {table_name} differ only in letter case")
        if len(seen) == len(out):  # an exact repeat of a catalog row
            continue
        out.append(
            ColumnDescriptor(
                r.column_name,
                r.data_type,
                r.character_maximum_length,
                r.numeric_precision,
                r.numeric_scale,
            )
        )
    return out


def descriptors_from_schema(schema: T.StructType) -> list[ColumnDescriptor]:
    """Descriptors for a table that has no catalog rows, chosen from its Spark types.

    Byte and short integers stage as smallint, dates and timestamps as timestamp_ntz, other numbers
    and booleans unchanged, strings unchanged with no limit, and binary values, lists, maps and
    structs as text.
    """
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.ByteType, T.ShortType)):
            staged = StagingType("smallint")
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            staged = StagingType("timestamp_ntz")
        elif isinstance(t, (T.NumericType, T.BooleanType)):
            staged = StagingType(t.simpleString())
        else:
            staged = StagingType("string")
        out.append(ColumnDescriptor(f.name, t.simpleString(), override=staged))
    return out
