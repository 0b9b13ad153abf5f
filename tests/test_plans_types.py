"""Staging type rules, catalog names, selection and column checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.plans.catalog import ColumnDescriptor, descriptors_from_schema, parse_table_name
from stagekit.plans.columns import (
    NoColumnsSelected,
    TargetColumnsMismatch,
    check_columns,
    map_catalog_types,
    select_columns,
    target_schema,
)
from stagekit.plans.types import map_type


@pytest.mark.parametrize(
    "length,limit", [(10, 10), (-1, 2000), (70000, 65535), (None, 2000), (0, 0)]
)
def test_character_limits(length, limit):
    assert map_type("varchar", length) .byte_limit == limit
    assert map_type("NVARCHAR", length).type_name == "string"


@pytest.mark.parametrize(
    "source,staged,limit",
    [
        ("datetime", "timestamp_ntz", None),
        ("date", "timestamp_ntz", None),
        ("uuid", "string", 50),
        ("timestamp", "string", 16),
        ("bit", "smallint", None),
        ("tinyint", "smallint", None),
        ("int", "int", None),
        ("bigint", "bigint", None),
        ("real", "float", None),
        ("float", "double", None),
        ("boolean", "boolean", None),
        ("uniqueidentifier", "string", 36),
        ("money", "string", 2000),
        ("time", "string", 2000),
        ("xml", "string", 2000),
    ],
)
def test_type_rules(source, staged, limit):
    st = map_type(source)
    assert (st.type_name, st.byte_limit) == (staged, limit)


def test_decimal_rules():
    assert map_type("decimal", None, 12, 3).type_name == "decimal(12,3)"
    assert map_type("numeric").type_name == "decimal(18,0)"


def test_catalog_expression_agrees_with_python_rules(spark):
    names = ["datetime", "uuid", "timestamp", "VarChar", "text", "bit", "int", "bigint", "decimal",
             "numeric", "real", "float", "boolean", "uniqueidentifier", "money", "Time"]
    rows = [("s", "t", i + 1, f"c{i}", n, ln, p, sc)
            for i, (n, ln, p, sc) in enumerate(
                [(n, 70000 if n == "text" else (None if n == "VarChar" else 40), 12 if n == "decimal" else None,
                  3 if n == "decimal" else None) for n in names])]
    df = spark.createDataFrame(
        rows,
        "table_schema string, table_name string, ordinal_position int, column_name string, "
        "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int",
    )
    got = {r.column_name: (r.staging_type, r.byte_limit) for r in map_catalog_types(df).collect()}
    for r in rows:
        st = map_type(r[4], r[5], r[6], r[7])
        assert got[r[3]] == (st.type_name, st.byte_limit), r


def test_table_names():
    assert parse_table_name("dbo.[user_preferences]") == ("dbo", "user_preferences")
    assert parse_table_name("orders") == ("dbo", "orders")
    assert parse_table_name("[sales].[x]") == ("sales", "x")


def _descs(*names):
    return [ColumnDescriptor(n, "int") for n in names]


def test_selection_keeps_source_order_and_selector_spelling():
    cols = select_columns(_descs("A1", "B1", "C1"), ["c1", "a1", "zz"])
    assert [c.name for c in cols] == ["a1", "c1"]


def test_selection_matches_whole_names_only():
    cols = select_columns(_descs("a", "amount"), ["amount"])
    assert [c.name for c in cols] == ["amount"]


def test_rename_first_pair_wins_and_partition_is_prefixed():
    cols = select_columns(_descs("x", "partition", "y"), [("X", "first"), ("x", "second"), ("Partition", "Partition")])
    assert [c.name for c in cols] == ["first", "v_Partition"]
    assert [c.name for c in select_columns(_descs("Partition"))] == ["v_Partition"]


def test_empty_selection_keeps_all_and_no_match_is_an_error():
    assert len(select_columns(_descs("a", "b"), [])) == 2
    with pytest.raises(NoColumnsSelected):
        select_columns(_descs("a", "b"), ["zz"])


def test_target_schema_ends_with_audit_columns():
    schema = target_schema(select_columns(descriptors_from_schema(T.StructType([T.StructField("a", T.ByteType())]))))
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("a", "smallint"),
        ("etl_source_system_cd", "string"),
        ("etl_row_create_dts", "timestamp_ntz"),
        ("etl_row_update_dts", "timestamp_ntz"),
        ("etl_run_id", "bigint"),
    ]


def test_column_check_statuses():
    exp = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                        T.StructField("c", T.IntegerType())])
    act = T.StructType([T.StructField("A", T.LongType()), T.StructField("b", T.IntegerType())])
    assert [r["status"] for r in check_columns(exp, act)] == ["ok", "type", "missing"]
    with pytest.raises(TargetColumnsMismatch):
        check_columns(exp, act, raise_on_mismatch=True)
    act2 = T.StructType([T.StructField("z", T.LongType())])
    assert check_columns(T.StructType(exp.fields[:1]), act2)[0]["status"] == "name"
