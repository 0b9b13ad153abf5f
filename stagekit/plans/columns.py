"""Target column plans: selection, renames, type conforming and the audit columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.functions.render import render_value, utc_clock
from stagekit.functions.text import scrub_whitespace, truncate_chars, truncate_utf8
from stagekit.plans.catalog import ColumnDescriptor
from stagekit.plans.types import StagingType, byte_limit_expr, staging_type_expr

# A selector is a column name, or a (source name, target name) pair.
Selector = str | tuple[str, str]

# A column with this name, in any case, is renamed with the prefix below, since the warehouse
# reserves the word.
RESERVED_NAME = "partition"
RESERVED_PREFIX = "v_"

# The audit columns appended to every staging target, in order, with their types and limits.
AUDIT_COLUMNS: list[tuple[str, StagingType]] = [
    ("etl_source_system_cd", StagingType("string", 50)),
    ("etl_row_create_dts", StagingType("timestamp_ntz")),
    ("etl_row_update_dts", StagingType("timestamp_ntz")),
    ("etl_run_id", StagingType("bigint")),
]


class NoColumnsSelected(ValueError):
    """A selection that matches no column of the source."""


@dataclass(frozen=True)
class TargetColumn:
    """One mapped column: where it comes from, what it is called and how it is staged."""

    source: ColumnDescriptor
    name: str

    @property
    def staging(self) -> StagingType:
        return self.source.staging


def target_name(name: str) -> str:
    """The target spelling of a column name: ``partition`` in any case gets the prefix v_."""
    return RESERVED_PREFIX + name if name.lower() == RESERVED_NAME else name


def select_columns(
    descriptors: Sequence[ColumnDescriptor], selectors: Sequence[Selector] | None = None
) -> list[TargetColumn]:
    """Pick and name target columns from source descriptors.

    Columns stay in source order. A selector matches a column whose whole name equals it ignoring
    case, and only the first selector naming a column counts. A plain selector keeps its own
    spelling; a pair gives the target name. Unknown selectors are ignored, an empty or missing list
    keeps every column, and a list that matches nothing raises ``NoColumnsSelected``.
    """
    if not selectors:
        return [TargetColumn(d, target_name(d.name)) for d in descriptors]
    wanted: dict[str, str] = {}
    for sel in selectors:
        src, tgt = (sel, sel) if isinstance(sel, str) else (sel[0], sel[1])
        wanted.setdefault(src.lower(), tgt)
    picked = [
        TargetColumn(d, target_name(wanted[d.name.lower()]))
        for d in descriptors
        if d.name.lower() in wanted
    ]
    if not picked:
        raise NoColumnsSelected(f"no source column matches the selection {list(selectors)!r}")
    return picked


def conform_column(
    c: Column,
    source_type: T.DataType,
    staging: StagingType,
    *,
    scrub: bool = True,
    limit_unit: str = "bytes",
) -> Column:
    """One value converted to its staging type.

    Text staging renders the source value as text (binary as hex, lists as JSON), replaces each
    newline, tab, carriage return and vertical tab with a space, then cuts it to the limit. Other
    staging types are casts; zoned timestamps become UTC times, text that should be a date and time but
    is none fails the load, and booleans become 1 or 0 where the staging type is a small integer.
    """
    if staging.type_name == "string":
        text = render_value(c, source_type)
        if scrub:
            text = scrub_whitespace(text)
        if staging.byte_limit is not None:
            text = (
                truncate_utf8(text, staging.byte_limit)
                if limit_unit == "bytes"
                else truncate_chars(text, staging.byte_limit)
            )
        return text
    if staging.type_name == "timestamp_ntz" and isinstance(source_type, T.StringType):
        parsed = c.try_cast("timestamp_ntz")
        wrong = F.raise_error(F.concat(F.lit("not a date and time: "), c))
        return F.when(c.isNotNull() & parsed.isNull(), wrong.cast("timestamp_ntz")).otherwise(parsed)
    if staging.type_name == "timestamp_ntz" and isinstance(source_type, T.TimestampType):
        return utc_clock(c)
    return c.cast(staging.type_name)


def conform(
    df: DataFrame,
    columns: Sequence[TargetColumn],
    *,
    scrub: bool = True,
    limit_unit: str = "bytes",
) -> DataFrame:
    """Project ``df`` onto the target columns in one ``select`` of Spark expressions."""
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    exprs = []
    for tc in columns:
        field = by_lower.get(tc.source.name.lower())
        if field is None:
            raise KeyError(f"source column {tc.source.name!r} is not in the input")
        exprs.append(
            conform_column(
                F.col(f"`{field.name}`"), field.dataType, tc.staging,
                scrub=scrub, limit_unit=limit_unit,
            ).alias(tc.name)
        )
    return df.select(*exprs)


def target_schema(columns: Sequence[TargetColumn]) -> T.StructType:
    """The staging target's schema: the mapped columns, then the audit columns."""
    fields = [T.StructField(tc.name, tc.staging.spark_type, True) for tc in columns]
    fields += [T.StructField(n, s.spark_type, True) for n, s in AUDIT_COLUMNS]
    return T.StructType(fields)


def map_catalog_types(catalog: DataFrame) -> DataFrame:
    """Every catalogued column with its staging type name and byte limit, computed on executors."""
    c = F.col
    return catalog.select(
        "table_schema",
        "table_name",
        "ordinal_position",
        "column_name",
        staging_type_expr(
            c("data_type"), c("character_maximum_length"), c("numeric_precision"), c("numeric_scale")
        ).alias("staging_type"),
        byte_limit_expr(c("data_type"), c("character_maximum_length")).alias("byte_limit"),
    )


def plan_catalog_targets(catalog: DataFrame) -> DataFrame:
    """The target columns of every catalogued table, all columns selected.

    Source columns come first, numbered 1, 2, ... in ordinal order, with the reserved-name rename;
    the four audit columns follow. A window numbers the columns of each table; a table has at most
    a few thousand columns, so no window partition grows with the data.
    """
    mapped = map_catalog_types(catalog.distinct())
    w = Window.partitionBy("table_schema", "table_name").orderBy("ordinal_position", "column_name")
    sources = mapped.select(
        "table_schema",
        "table_name",
        F.row_number().over(w).cast("int").alias("target_ordinal"),
        F.when(F.lower("column_name") == RESERVED_NAME, F.concat(F.lit(RESERVED_PREFIX), "column_name"))
        .otherwise(F.col("column_name"))
        .alias("target_column"),
        "staging_type",
        F.col("byte_limit").cast("int").alias("byte_limit"),
    )
    audit_rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("audit_no"),
            F.lit(n).alias("target_column"),
            F.lit(st.type_name).alias("staging_type"),
            F.lit(st.byte_limit).cast("int").alias("byte_limit"),
        )
        for i, (n, st) in enumerate(AUDIT_COLUMNS)
    ])
    per_table = mapped.groupBy("table_schema", "table_name").agg(F.count(F.lit(1)).alias("n"))
    audits = per_table.select("table_schema", "table_name", "n", F.inline(audit_rows)).select(
        "table_schema",
        "table_name",
        (F.col("n") + F.col("audit_no")).cast("int").alias("target_ordinal"),
        "target_column",
        "staging_type",
        "byte_limit",
    )
    return sources.unionByName(audits)


class TargetColumnsMismatch(ValueError):
    """An existing target's columns do not line up with the conformed source."""

    def __init__(self, rows: list[dict]):
        self.rows = rows
        bad = [r for r in rows if r["status"] != "ok"]
        super().__init__(f"target columns differ from the source at positions {bad}")


def check_columns(
    expected: T.StructType, actual: T.StructType, *, raise_on_mismatch: bool = False
) -> list[dict]:
    """Compare two column lists by position.

    Status per position: 'ok' when names match ignoring case and types are equal, 'type' when only
    the types differ, 'name' when the names differ, 'missing' when one list is shorter.
    """
    rows = []
    for i in range(max(len(expected.fields), len(actual.fields))):
        e = expected.fields[i] if i < len(expected.fields) else None
        a = actual.fields[i] if i < len(actual.fields) else None
        if e is None or a is None:
            status = "missing"
        elif e.name.lower() != a.name.lower():
            status = "name"
        elif e.dataType != a.dataType:
            status = "type"
        else:
            status = "ok"
        rows.append(
            {
                "ordinal": i + 1,
                "expected_column": e.name if e else None,
                "expected_type": e.dataType.simpleString() if e else None,
                "actual_column": a.name if a else None,
                "actual_type": a.dataType.simpleString() if a else None,
                "status": status,
            }
        )
    if raise_on_mismatch and any(r["status"] != "ok" for r in rows):
        raise TargetColumnsMismatch(rows)
    return rows
