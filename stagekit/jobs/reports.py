"""Report jobs over the source and the staging target: runs, repeats, gaps, profiles, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.jobs.common import (
    PREFERENCES_DATE_FIELDS,
    PREFERENCES_FROM_DATE,
    descriptors,
)
from stagekit.jobs.sqltext import PREFERENCE_COLUMNS, conformed_preferences_sql
from stagekit.operators.compare import compare_by_key, missed_late_rows as late_rows
from stagekit.operators.contents import differing_keys
from stagekit.operators.profiles import distinct_profile, repeated_keys, rows_by_run, text_profile
from stagekit.operators.quality import reconcile_frames, table_counts
from stagekit.plans.columns import AUDIT_COLUMNS, conform, select_columns
from stagekit.session import read_table

COUNTED_TABLES = (
    "app_users",
    "user_preferences",
    "staged_user_preferences",
    "extract_lines",
    "manifests",
    "source_columns",
    "sql_jobs",
)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_user_preferences")


def staged_rows_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging target summarised by the run and source system that wrote each row."""
    return rows_by_run(_staged(spark, data_dir), key="user_preference_id", created="created_on")


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target keys held by several rows, and the NULL key, with their runs and sameness."""
    return repeated_keys(_staged(spark, data_dir), "user_preference_id")


def reconcile_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each preference key whose rows differ between source and target, and the columns that do.

    The target passes only if there is none.
    """
    columns = select_columns(descriptors(spark, data_dir, "user_preferences"))
    source = conform(read_table(spark, data_dir, "user_preferences"), columns)
    return differing_keys(source, _staged(spark, data_dir), "user_preference_id")


def missed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows the target lacks that an incremental load from 2026-10-31 can never bring."""
    source = read_table(spark, data_dir, "user_preferences")
    missing = late_rows(
        source, _staged(spark, data_dir), "user_preference_id",
        PREFERENCES_FROM_DATE, PREFERENCES_DATE_FIELDS,
    )
    return missing.select("user_preference_id", "created_on", "modified_on")


def column_byte_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text column of the source profiled against its catalogued staging limit."""
    source = read_table(spark, data_dir, "user_preferences")
    staged = {d.name.lower(): d.staging for d in descriptors(spark, data_dir, "user_preferences")}
    text_cols = [f.name for f in source.schema.fields if f.dataType.simpleString() == "string"]
    limits = {n: staged[n.lower()].byte_limit if n.lower() in staged else None for n in text_cols}
    return text_profile(source, limits)


def compare_source_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key classified as same, changed, source_only or target_only against the target."""
    cols = select_columns(descriptors(spark, data_dir, "user_preferences"))
    source = conform(read_table(spark, data_dir, "user_preferences"), cols)
    audit = {n for n, _ in AUDIT_COLUMNS}
    target = _staged(spark, data_dir)
    target = target.select(*[c for c in target.columns if c not in audit])
    return compare_by_key(source, target, "user_preference_id")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every source column."""
    return distinct_profile(read_table(spark, data_dir, "user_preferences"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of each staging-related table, ignoring any change filter."""
    return table_counts(spark, {t: read_table(spark, data_dir, t) for t in COUNTED_TABLES})


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target counts with the one-sided 1% shortfall verdict for three pairs."""
    prefs = read_table(spark, data_dir, "user_preferences")
    staged = _staged(spark, data_dir)
    users = read_table(spark, data_dir, "app_users")
    types = read_table(spark, data_dir, "preference_types")
    return reconcile_frames(
        {
            "staged": (prefs, staged),
            "self": (users, users),
            "active_types": (types, types.filter(F.col("is_active"))),
        }
    ).select("pair", "src_cnt", "tgt_cnt", "diff", "pct_diff", "passed")


# Reference SQL (DuckDB dialect) for the reports above.

RUN_SUMMARY_SQL = """
select etl_run_id, etl_source_system_cd, count(*) as rows,
       count(*) filter (where user_preference_id is null) as null_keys,
       min(created_on) as first_created_on, max(created_on) as last_created_on,
       min(etl_row_create_dts) as run_time
from staged_user_preferences group by all
"""

REPEATED_TARGET_KEYS_SQL = """
select user_preference_id, count(*) as rows, count(distinct etl_run_id) as runs,
       count(distinct (user_preference_id, user_id, user_preference_type_id, preference_value,
             numeric_value, is_active, created_on, modified_on, created_by, modified_by, row_version,
             reminder_time, etl_source_system_cd, etl_row_create_dts, etl_row_update_dts,
             etl_run_id)) = 1 as identical
from staged_user_preferences group by all
having count(*) >= 2 or user_preference_id is null
"""

LATE_ROWS_SQL = """
select user_preference_id, created_on, modified_on from user_preferences s
where coalesce(created_on <= timestamp '2026-10-31 00:00:00', true)
  and coalesce(modified_on <= timestamp '2026-10-31 00:00:00', true)
  and (user_preference_id is null or not exists (
        select 1 from staged_user_preferences t where t.user_preference_id = s.user_preference_id))
"""

TEXT_PROFILE_SQL = """
with u as (
  select unnest([
    {'c': 'preference_value', 'v': preference_value, 'l': 2000},
    {'c': 'created_by', 'v': created_by, 'l': 50},
    {'c': 'modified_by', 'v': modified_by, 'l': 50},
    {'c': 'reminder_time', 'v': reminder_time, 'l': 2000}]) as x
  from user_preferences)
select x.c as column_name, count(*) as rows, count(*) filter (where x.v is null) as nulls,
       count(*) filter (where x.v = '') as empties,
       count(*) filter (where x.v = 'None') as none_texts,
       count(*) filter (where regexp_matches(x.v, '[\\n\\t\\r\\x0b]')) as with_controls,
       cast(max(strlen(x.v)) as int) as max_bytes, cast(max(x.l) as int) as limit_bytes,
       count(*) filter (where strlen(x.v) > x.l) as over_limit
from u group by 1
"""

COMPARE_BY_KEY_SQL = """
with s as (select distinct * from (""" + conformed_preferences_sql() + """) where user_preference_id is not null),
t as (select distinct user_preference_id, user_id, user_preference_type_id, preference_value,
        numeric_value, is_active, created_on, modified_on, created_by, modified_by, row_version,
        reminder_time from staged_user_preferences where user_preference_id is not null),
sk as (select user_preference_id, count(*) as n from s group by 1),
tk as (select user_preference_id, count(*) as n from t group by 1),
both_rows as (select s.user_preference_id, count(*) as n from s join t
        on s.user_preference_id = t.user_preference_id
       and s.user_id is not distinct from t.user_id
       and s.user_preference_type_id is not distinct from t.user_preference_type_id
       and s.preference_value is not distinct from t.preference_value
       and s.numeric_value is not distinct from t.numeric_value
       and s.is_active is not distinct from t.is_active
       and s.created_on is not distinct from t.created_on
       and s.modified_on is not distinct from t.modified_on
       and s.created_by is not distinct from t.created_by
       and s.modified_by is not distinct from t.modified_by
       and s.row_version is not distinct from t.row_version
       and s.reminder_time is not distinct from t.reminder_time
       group by 1)
select coalesce(sk.user_preference_id, tk.user_preference_id) as user_preference_id,
       case when tk.n is null then 'source_only' when sk.n is null then 'target_only'
            when coalesce(b.n, 0) = sk.n and sk.n = tk.n then 'same' else 'changed' end as status
from sk full join tk on sk.user_preference_id = tk.user_preference_id
left join both_rows b on b.user_preference_id = coalesce(sk.user_preference_id, tk.user_preference_id)
"""

DIFFERING_KEYS_SQL = f"""
with rows as (select *, true as s from ({conformed_preferences_sql()})
  union all select {", ".join(PREFERENCE_COLUMNS)}, false from staged_user_preferences),
keys as (select user_preference_id, count(*) filter (s) as source_rows, count(*) filter (not s) as target_rows,
  list(row({", ".join(PREFERENCE_COLUMNS)}) order by {", ".join(PREFERENCE_COLUMNS)}) filter (s) as a,
  list(row({", ".join(PREFERENCE_COLUMNS)}) order by {", ".join(PREFERENCE_COLUMNS)}) filter (not s) as b,
  list_filter([{", ".join(
      f"case when list({c} order by {c}) filter (s) is distinct from list({c} order by {c}) filter (not s) then '{c}' end"
      for c in PREFERENCE_COLUMNS)}], lambda c: c is not null) as changed_columns
  from rows group by 1)
select user_preference_id, source_rows, target_rows, changed_columns from keys where a is distinct from b
"""

TABLE_COUNTS_SQL = " union all ".join(
    f"select '{t}' as table_name, count(*) as rows from {t}" for t in COUNTED_TABLES
)

PAIR_RECONCILIATION_SQL = """
with c as (
  select 'staged' as pair, (select count(*) from user_preferences) as src_cnt,
         (select count(*) from staged_user_preferences) as tgt_cnt
  union all select 'self', (select count(*) from app_users), (select count(*) from app_users)
  union all select 'active_types', (select count(*) from preference_types),
         (select count(*) from preference_types where is_active))
select pair, src_cnt, tgt_cnt, src_cnt - tgt_cnt as diff,
       (src_cnt - tgt_cnt) / (case when src_cnt = 0 then 1 else src_cnt end)::double as pct_diff,
       (src_cnt - tgt_cnt) / (case when src_cnt = 0 then 1 else src_cnt end)::double <= 0.01 as passed
from c
"""
