"""Column-shaping jobs: the per-value rules of staging applied to whole source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.functions import (
    bool_to_int as bool_to_int_expr,
    decode_null_sentinel as decode_expr,
    encode_null_sentinel as encode_expr,
    remove_quotes as remove_quotes_expr,
    scrub_whitespace as scrub_expr,
    truncate_utf8,
)
from stagekit.functions.render import render_timestamp
from stagekit.jobs.common import (
    NIGHTLY,
    PREFERENCES_DATE_FIELDS,
    PREFERENCES_FROM_DATE,
    catalog,
    descriptors,
)
from stagekit.jobs.sqltext import conformed_preferences_sql
from stagekit.operators.audit import add_audit_columns as audit_columns
from stagekit.operators.changes import filter_changed_rows as changed_rows
from stagekit.plans.catalog import descriptors_from_schema, source_schema
from stagekit.plans.columns import (
    check_columns,
    conform,
    map_catalog_types,
    plan_catalog_targets,
    select_columns,
    target_schema,
)
from stagekit.session import read_table

# Byte limit of the demonstration cut of preference values.
DEMO_BYTE_LIMIT = 40


def _prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_preferences")


def scrub_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference values with newline, tab, carriage return and vertical tab made spaces."""
    return _prefs(spark, data_dir).select(
        "user_preference_id", scrub_expr("preference_value").alias("preference_value")
    )


def bool_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference-type flags as small integers 1 and 0, NULL kept."""
    return read_table(spark, data_dir, "preference_types").select(
        "user_preference_type_id",
        bool_to_int_expr("is_maintain_history").alias("is_maintain_history"),
        bool_to_int_expr("is_active").alias("is_active"),
    )


def encode_null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """User columns as delimited-file text, NULL written as the sentinel None."""
    return read_table(spark, data_dir, "app_users").select(
        "user_id",
        encode_expr("email").alias("email"),
        encode_expr("locale").alias("locale"),
        encode_expr(render_timestamp(F.col("modified_on"))).alias("modified_on"),
    )


def decode_null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference values with the exact text None read as NULL."""
    return _prefs(spark, data_dir).select(
        "user_preference_id", decode_expr("preference_value").alias("preference_value")
    )


def truncate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference values cut to 40 UTF-8 bytes on a character boundary."""
    return _prefs(spark, data_dir).select(
        "user_preference_id",
        truncate_utf8("preference_value", DEMO_BYTE_LIMIT).alias("preference_value"),
    )


def remove_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference values with one surrounding pair of matching quotes stripped."""
    return _prefs(spark, data_dir).select(
        "user_preference_id", remove_quotes_expr("preference_value").alias("preference_value")
    )


def hex_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User row versions as 16 upper-case hex digits."""
    return read_table(spark, data_dir, "app_users").select(
        "user_id", F.hex("row_version").alias("row_version")
    )


def render_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """User role lists as JSON array text, NULL kept."""
    return read_table(spark, data_dir, "app_users").select("user_id", F.to_json("roles").alias("roles"))


def conform_types_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every preference column in its staging type and text limit, per the source catalog."""
    cols = select_columns(descriptors(spark, data_dir, "user_preferences"))
    return conform(_prefs(spark, data_dir), cols)


def read_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog rows of dbo.[user_preferences] in ordinal order."""
    return source_schema(catalog(spark, data_dir), "dbo.[user_preferences]")


def map_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging type and byte limit of every catalogued source column."""
    return map_catalog_types(catalog(spark, data_dir)).withColumn(
        "byte_limit", F.col("byte_limit").cast("int")
    )


def plan_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging target's columns for every catalogued source table."""
    return plan_catalog_targets(catalog(spark, data_dir))


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected preference columns in source order, spelled as the selectors."""
    prefs = _prefs(spark, data_dir)
    selectors = ["PREFERENCE_VALUE", "user_preference_id", "no_such_column", "Created_On"]
    cols = select_columns(descriptors_from_schema(prefs.schema), selectors)
    return prefs.select(*[F.col(tc.source.name).alias(tc.name) for tc in cols])


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference columns renamed by pairs, with a column named partition prefixed v_."""
    prefs = _prefs(spark, data_dir)
    pairs = [
        ("preference_value", "value_text"),
        ("user_preference_id", "pref_id"),
        ("USER_PREFERENCE_ID", "other"),
        ("is_active", "Partition"),
    ]
    cols = select_columns(descriptors_from_schema(prefs.schema), pairs)
    return prefs.select(*[F.col(tc.source.name).alias(tc.name) for tc in cols])


def check_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed preference columns plus audit columns against the staged target, by position."""
    cols = select_columns(descriptors(spark, data_dir, "user_preferences"))
    expected = target_schema(cols)
    actual = read_table(spark, data_dir, "staged_user_preferences").schema
    rows = check_columns(expected, actual)
    return spark.createDataFrame(
        rows,
        "ordinal int, expected_column string, expected_type string, actual_column string, "
        "actual_type string, status string",
    )


def truncate_to_mapped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference-type text cut to its catalogued byte limits, with a flag for cut rows."""
    types = read_table(spark, data_dir, "preference_types")
    limits = {
        d.name: d.staging.byte_limit
        for d in descriptors(spark, data_dir, "preference_types")
        if d.staging.type_name == "string"
    }
    names = ["preference_name", "preference_value_data_type", "created_by", "modified_by"]
    cut = {n: truncate_utf8(n, limits[n]) for n in names}
    changed = None
    for n in names:
        term = F.coalesce(F.octet_length(n) > F.lit(limits[n]), F.lit(False))
        changed = term if changed is None else changed | term
    return types.select(
        "user_preference_type_id", *[cut[n].alias(n) for n in names], changed.alias("truncated")
    )


def filter_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference rows created or modified after 2026-10-31 00:00:45 floored to the minute."""
    return changed_rows(_prefs(spark, data_dir), PREFERENCES_FROM_DATE, PREFERENCES_DATE_FIELDS)


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference categories with the nightly run's four audit columns."""
    return audit_columns(read_table(spark, data_dir, "preference_categories"), NIGHTLY)


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the jobs above
# whose result plain SQL can state.

SCRUBBED_VALUES_SQL = """
select user_preference_id,
       translate(preference_value, chr(10) || chr(9) || chr(13) || chr(11), '    ') as preference_value
from user_preferences
"""

FLAGS_AS_INTEGERS_SQL = """
select user_preference_type_id,
       cast(is_maintain_history as smallint) as is_maintain_history,
       cast(is_active as smallint) as is_active
from preference_types
"""

NULL_SENTINEL_TEXT_SQL = """
select user_id,
       coalesce(email, 'None') as email,
       coalesce(locale, 'None') as locale,
       coalesce(case when microsecond(modified_on) % 1000000 = 0
                     then strftime(modified_on, '%Y-%m-%d %H:%M:%S')
                     else strftime(modified_on, '%Y-%m-%d %H:%M:%S.%f') end, 'None') as modified_on
from app_users
"""

DECODED_SENTINEL_SQL = """
select user_preference_id, nullif(preference_value, 'None') as preference_value
from user_preferences
"""

VALUES_CUT_TO_40_BYTES_SQL = """
select user_preference_id,
       case when strlen(preference_value) <= 40 then preference_value
            else left(preference_value,
                      len(list_filter(range(1, 41), lambda i: strlen(left(preference_value, i)) <= 40)))
       end as preference_value
from user_preferences
"""

UNQUOTED_VALUES_SQL = """
select user_preference_id,
       case when length(preference_value) >= 2
             and left(preference_value, 1) in ('"', '''')
             and right(preference_value, 1) = left(preference_value, 1)
            then substr(preference_value, 2, length(preference_value) - 2)
            else preference_value end as preference_value
from user_preferences
"""

HEX_ROW_VERSIONS_SQL = "select user_id, upper(hex(row_version)) as row_version from app_users"

ROLES_AS_JSON_SQL = "select user_id, to_json(roles)::varchar as roles from app_users"

CHANGED_PREFERENCES_SQL = """
select * from user_preferences
where created_on > timestamp '2026-10-31 00:00:00' or modified_on > timestamp '2026-10-31 00:00:00'
"""

AUDITED_CATEGORIES_SQL = """
select *, 'PREFS' as etl_source_system_cd,
       timestamp '2027-01-05 03:00:00' as etl_row_create_dts,
       timestamp '2027-01-05 03:00:00' as etl_row_update_dts,
       cast(1799118000 as bigint) as etl_run_id
from preference_categories
"""

SELECTED_FIELDS_SQL = """
select user_preference_id, preference_value as "PREFERENCE_VALUE", created_on as "Created_On"
from user_preferences
"""

RENAMED_FIELDS_SQL = """
select user_preference_id as pref_id, preference_value as value_text, is_active as "v_Partition"
from user_preferences
"""

PREFERENCES_SOURCE_SCHEMA_SQL = """
select distinct ordinal_position, column_name, data_type, character_maximum_length,
       numeric_precision, numeric_scale
from source_columns where table_schema = 'dbo' and table_name = 'user_preferences'
"""

STAGING_TYPES_SQL = """
with c as (select *, lower(data_type) as t from source_columns)
select table_schema, table_name, ordinal_position, column_name,
  case
    when t in ('datetime','smalldatetime','datetime2','date','timestamp with time zone',
               'timestamp without time zone') then 'timestamp_ntz'
    when t = 'uuid' then 'string'
    when t = 'timestamp' then 'string'
    when t in ('char','varchar','nchar','nvarchar','character','bpchar','character varying','text')
      then 'string'
    when t in ('bit','tinyint','smallint','int2') then 'smallint'
    when t in ('int','integer','int4') then 'int'
    when t in ('bigint','int8') then 'bigint'
    when t in ('decimal','numeric') then
      case when numeric_precision is null then 'decimal(18,0)'
           else 'decimal(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')' end
    when t in ('real','float4') then 'float'
    when t in ('float','double precision','float8') then 'double'
    when t in ('boolean','bool') then 'boolean'
    when t = 'uniqueidentifier' then 'string'
    else 'string' end as staging_type,
  cast(case
    when t in ('datetime','smalldatetime','datetime2','date','timestamp with time zone',
               'timestamp without time zone') then null
    when t = 'uuid' then 50
    when t = 'timestamp' then 16
    when t in ('char','varchar','nchar','nvarchar','character','bpchar','character varying','text')
      then case when character_maximum_length is null or character_maximum_length < 0 then 2000
                when character_maximum_length > 65535 then 65535
                else character_maximum_length end
    when t in ('bit','tinyint','smallint','int2','int','integer','int4','bigint','int8','decimal',
               'numeric','real','float4','float','double precision','float8','boolean','bool') then null
    when t = 'uniqueidentifier' then 36
    else 2000 end as int) as byte_limit
from c
"""

TYPE_FLAGS_CUT_SQL = """
with t as (
  select *,
    case when strlen(preference_name) <= 100 then preference_name else left(preference_name,
      len(list_filter(range(1, 101), lambda i: strlen(left(preference_name, i)) <= 100))) end as pn,
    case when strlen(preference_value_data_type) <= 50 then preference_value_data_type else
      left(preference_value_data_type, len(list_filter(range(1, 51),
        lambda i: strlen(left(preference_value_data_type, i)) <= 50))) end as pv,
    case when strlen(created_by) <= 50 then created_by else left(created_by,
      len(list_filter(range(1, 51), lambda i: strlen(left(created_by, i)) <= 50))) end as cb,
    case when strlen(modified_by) <= 50 then modified_by else left(modified_by,
      len(list_filter(range(1, 51), lambda i: strlen(left(modified_by, i)) <= 50))) end as mb
  from preference_types)
select user_preference_type_id, pn as preference_name, pv as preference_value_data_type,
       cb as created_by, mb as modified_by,
       coalesce(strlen(preference_name) > 100, false) or coalesce(strlen(preference_value_data_type) > 50, false)
         or coalesce(strlen(created_by) > 50, false) or coalesce(strlen(modified_by) > 50, false) as truncated
from t
"""

CONFORMED_PREFERENCES_SQL = conformed_preferences_sql()

TARGET_COLUMN_PLAN_SQL = """
with m as (""" + STAGING_TYPES_SQL + """),
d as (select distinct * from m),
s as (
  select table_schema, table_name,
         cast(row_number() over (partition by table_schema, table_name
                                 order by ordinal_position, column_name) as int) as target_ordinal,
         case when lower(column_name) = 'partition' then 'v_' || column_name else column_name end
           as target_column,
         staging_type, byte_limit
  from d),
n as (select table_schema, table_name, count(*) as n from d group by all),
a as (select * from (values (1, 'etl_source_system_cd', 'string', 50),
                            (2, 'etl_row_create_dts', 'timestamp_ntz', null),
                            (3, 'etl_row_update_dts', 'timestamp_ntz', null),
                            (4, 'etl_run_id', 'bigint', null)) as a(k, c, t, l))
select * from s
union all
select table_schema, table_name, cast(n + k as int), c, t, cast(l as int) from n, a
"""
