"""Staging jobs: snapshot and incremental loads of the preference tables and shared tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.context import RunContext
from stagekit.jobs.common import (
    LATE_ROWS,
    NIGHTLY,
    PREFERENCES_BUCKETS,
    PREFERENCES_DATE_FIELDS,
    PREFERENCES_FROM_DATE,
    PREFERENCES_HISTORY,
    PREFERENCES_KEY,
    PREFERENCES_SNAPSHOT,
    PREFERENCES_TARGET,
    PREFERENCES_VERSIONS,
    catalog,
    descriptors,
)
from stagekit.jobs.sqltext import (
    NIGHTLY_AUDIT_SQL,
    PREFERENCE_COLUMNS,
    conformed_preferences_sql,
    cut_sql,
    scrub_sql,
)
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.merge import upsert_by_key as upsert
from stagekit.operators.quality import ReconciliationError
from stagekit.plans.catalog import source_descriptors
from stagekit.plans.columns import conform, select_columns, target_schema
from stagekit.session import read_table
from stagekit.sources.buckets import upsert_bucketed
from stagekit.sources.tables import (
    clone_table,
    read_current,
    replace_table,
    table_exists,
)
from stagekit.sources.versions import VersionedTable
from stagekit.sqljobs import run_job
from stagekit.staging import TableLoad, stage_many, stage_table
from stagekit.staging.history import stage_with_history
from stagekit.staging.repair import repair_table
from stagekit.staging.snapshots import capture_changes
from stagekit.staging.versioned import since_last_load, stage_version

# Orders staged in two runs: everything undated or before 1999 first, then orders changed after the bound.
ORDERS_SEED_BEFORE = "1999-01-01 00:00:00"
ORDERS_FROM_DATE = dt.datetime(1998, 1, 1, 0, 0, 45)

REPORT_SCHEMA = (
    "src_table string, tgt_table string, src_cnt bigint, tgt_cnt bigint, diff bigint, "
    "pct_diff double, passed boolean"
)


PREFERENCE_USAGE_SCRIPT = """
create table if not exists preference_usage (
  category_id int, category_name string, created_month date, preferences bigint, users bigint, batch_no int
) using parquet;
insert overwrite table preference_usage
select c.category_id, max(c.category_name), cast(trunc(p.created_on, 'MM') as date),
       count(distinct p.user_preference_id), count(distinct p.user_id), $[?batch_no]
from stg_user_preferences p
left join stg_preference_types t on t.user_preference_type_id = p.user_preference_type_id
left join stg_preference_categories c on c.category_id = t.user_preference_category_id
where p.created_on is not null
group by c.category_id, cast(trunc(p.created_on, 'MM') as date);
select * from preference_usage"""


def incremental_orders_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an orders target as run 1, upsert changed orders as run 2, count rows per run id.

    Run 1 loads all orders but those dated 1999 or later into an empty target. Run 2 extracts orders dated after
    1998-01-01 00:00:45 floored to the minute and upserts them on o_orderkey. The two counts add up
    to the source count, so run 2's reconciliation of whole source against whole target passes.
    """
    orders = read_table(spark, data_dir, "orders")
    target = "stg_orders"
    ordered = F.col("o_orderdate")
    seed = orders.filter(ordered.isNull() | (ordered < F.lit(ORDERS_SEED_BEFORE).cast("timestamp_ntz")))
    run1 = RunContext(NIGHTLY.start, 1, None)
    run2 = RunContext(NIGHTLY.start, 2, None)
    stage_table(spark, TableLoad(seed, target, src_name="orders"), run1)
    published, _ = stage_table(
        spark,
        TableLoad(
            orders,
            target,
            incremental=True,
            key_fields=["o_orderkey"],
            date_fields=["o_orderdate"],
            from_date=ORDERS_FROM_DATE,
            src_name="orders",
        ),
        run2,
    )
    return published.groupBy("etl_run_id").agg(F.count(F.lit(1)).alias("rows"))


def preferences_load(
    spark: SparkSession, data_dir: str, *, source: DataFrame | None = None, target: str = PREFERENCES_TARGET, **options
) -> TableLoad:
    return TableLoad(
        source or read_table(spark, data_dir, "user_preferences"),
        target,
        descriptors=descriptors(spark, data_dir, "user_preferences"),
        src_name="user_preferences",
        **options,
    )


def stage_full_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-load user_preferences into stg_user_preferences and return the published rows."""
    published, _ = stage_table(spark, preferences_load(spark, data_dir), NIGHTLY)
    return published


def stage_incremental_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert preference rows changed since 2026-10-31 into the existing target by key."""
    load = preferences_load(
        spark,
        data_dir,
        incremental=True,
        key_fields=PREFERENCES_KEY,
        date_fields=PREFERENCES_DATE_FIELDS,
        from_date=PREFERENCES_FROM_DATE,
    )
    published, _ = stage_table(spark, load, NIGHTLY)
    return published


def stage_incremental_as_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental preference load into a target that keeps versions: only the batch is written."""
    load = preferences_load(
        spark,
        data_dir,
        target=PREFERENCES_VERSIONS,
        incremental=True,
        key_fields=PREFERENCES_KEY,
        date_fields=PREFERENCES_DATE_FIELDS,
        from_date=PREFERENCES_FROM_DATE,
    )
    return stage_version(spark, load, NIGHTLY)[0]


def upsert_bucketed_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 1's conformed preferences upserted into the target stored in buckets by (id, type id)."""
    return upsert_bucketed(spark, PREFERENCES_BUCKETS, conformed_batch(spark, data_dir, F.col("user_id") == 1))


def stage_from_progress(spark: SparkSession, data_dir: str, source: DataFrame, context: RunContext) -> DataFrame:
    """Load what reached ``source``, the preferences, since the last load; rows may be a week late."""
    load = preferences_load(
        spark, data_dir, source=source, target=PREFERENCES_VERSIONS, key_fields=PREFERENCES_KEY, date_fields=PREFERENCES_DATE_FIELDS
    )
    return stage_version(spark, since_last_load(spark, load, LATE_ROWS), context)[0]


def stage_incremental_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental preference load, keeping replaced rows of the types that maintain history."""
    load = preferences_load(
        spark,
        data_dir,
        incremental=True,
        key_fields=PREFERENCES_KEY,
        date_fields=PREFERENCES_DATE_FIELDS,
        from_date=PREFERENCES_FROM_DATE,
    )
    types = read_table(spark, data_dir, "preference_types").where("is_maintain_history")
    tracked = types.select("user_preference_type_id")
    return stage_with_history(spark, load, NIGHTLY, PREFERENCES_HISTORY, tracked)


def stage_incremental_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert preference rows changed since 2026-10-31 keyed on (id, type id) and publish them.

    A target row goes only when both key columns equal a batch row's; a NULL in either column
    never matches, so such rows stay. Reconciliation is the same whole-source check as the
    single-key load.
    """
    load = preferences_load(
        spark,
        data_dir,
        incremental=True,
        key_fields=["user_preference_id", "user_preference_type_id"],
        date_fields=PREFERENCES_DATE_FIELDS,
        from_date=PREFERENCES_FROM_DATE,
    )
    published, _ = stage_table(spark, load, NIGHTLY)
    return published


def stage_full_reconcile_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A filtered snapshot load that fails reconciliation; the old target is returned unchanged."""
    load = preferences_load(
        spark, data_dir, date_fields=PREFERENCES_DATE_FIELDS, from_date=PREFERENCES_FROM_DATE
    )
    try:
        stage_table(spark, load, NIGHTLY)
    except ReconciliationError:
        return read_current(spark, PREFERENCES_TARGET)
    raise RuntimeError("the filtered snapshot load was expected to fail reconciliation")


def version_run_counts(table: VersionedTable) -> DataFrame:
    """Rows of each published version by the run that wrote them: (version, is_current, etl_run_id, rows)."""
    counts = [
        table.read(v).groupBy("etl_run_id").agg(F.count("*").alias("rows")).select(
            F.lit(v.number).alias("version"), F.lit(v == table.current).alias("is_current"), "etl_run_id", "rows"
        )
        for v in table.versions()
    ]
    return reduce(DataFrame.unionAll, counts)


def conformed_batch(spark: SparkSession, data_dir: str, rows: Column) -> DataFrame:
    """The staged form of the preferences for which the condition ``rows`` holds."""
    cols = select_columns(descriptors(spark, data_dir, "user_preferences"))
    prefs = read_table(spark, data_dir, "user_preferences").filter(rows)
    return add_audit_columns(conform(prefs, cols), NIGHTLY)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 1's conformed preferences upserted into the target on (id, type id)."""
    target = read_table(spark, data_dir, "staged_user_preferences")
    batch = conformed_batch(spark, data_dir, F.col("user_id") == 1)
    return upsert(target, batch, ["user_preference_id", "user_preference_type_id"])


def replace_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target replaced by the conformed inactive preferences; returns the new contents."""
    batch = conformed_batch(spark, data_dir, F.col("is_active") == F.lit(False))
    replaced, _ = replace_table(spark, PREFERENCES_TARGET, batch)
    return replaced


def clone_target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and row counts of the target after an incremental clone and after a full one."""
    cols = select_columns(descriptors(spark, data_dir, "user_preferences"))
    schema = target_schema(cols)
    rows = []
    for run in ("incremental", "full"):
        clone_table(spark, PREFERENCES_TARGET, schema, incremental=run == "incremental")
        table = read_current(spark, PREFERENCES_TARGET)
        n = table.count()
        rows += [
            (run, i + 1, f.name, f.dataType.simpleString(), n)
            for i, f in enumerate(table.schema.fields)
        ]
    return spark.createDataFrame(
        rows, "run string, ordinal int, column_name string, data_type string, table_rows bigint"
    )


def _conformed_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = select_columns(descriptors(spark, data_dir, "user_preferences"))
    return conform(read_table(spark, data_dir, "user_preferences"), columns)


def capture_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference rows added, changed and removed since the stored snapshot, whatever their dates say."""
    current = _conformed_preferences(spark, data_dir)
    return capture_changes(spark, PREFERENCES_SNAPSHOT, current, PREFERENCES_KEY[0])


def repair_staging_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the preference target in line with its source, keeping keys that are already right."""
    return repair_table(spark, PREFERENCES_TARGET, _conformed_preferences(spark, data_dir), PREFERENCES_KEY[0], NIGHTLY)


def build_preference_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the preference tables, then build monthly usage per category from them.

    The script runs only after all three loads passed reconciliation and were published.
    """
    loads = [
        lambda t=t: _catalog_load(spark, data_dir, t, f"stg_{t}")
        for t in ("preference_categories", "preference_types", "user_preferences")
    ]
    stage_many(spark, loads, NIGHTLY)
    return run_job(spark, PREFERENCE_USAGE_SCRIPT, batch_id=42, strict=True)


def _report_frame(spark: SparkSession, reports) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_SCHEMA)


def _catalog_load(spark: SparkSession, data_dir: str, table: str, target: str, **options) -> TableLoad:
    found = source_descriptors(catalog(spark, data_dir), f"dbo.{table}")
    return TableLoad(
        read_table(spark, data_dir, table), target, descriptors=found, src_name=table, **options
    )


def stage_many_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage categories, types and users in order under one run context; one report per pair."""
    loads = [
        lambda t=t: _catalog_load(spark, data_dir, t, f"stg_{t}")
        for t in ("preference_categories", "preference_types", "app_users")
    ]
    return _report_frame(spark, stage_many(spark, loads, NIGHTLY))


def stage_full_app_users_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-load selected, renamed user columns into stg_app_users."""
    selectors = [
        ("user_id", "user_id"),
        ("login", "user_login"),
        ("display_name", "name"),
        ("roles", "roles"),
        ("is_active", "partition"),
        ("row_guid", "row_guid"),
    ]
    load = _catalog_load(spark, data_dir, "app_users", "stg_app_users", selectors=selectors)
    published, _ = stage_table(spark, load, NIGHTLY)
    return published


def stage_many_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage nation, supplier and customer in order, typed from their own schemas."""
    loads = [
        lambda t=t: TableLoad(read_table(spark, data_dir, t), f"stg_{t}", src_name=t)
        for t in ("nation", "supplier", "customer")
    ]
    return _report_frame(spark, stage_many(spark, loads, NIGHTLY))


def stage_many_stops_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three pairs whose second source is missing; report passed, failed and not_run."""
    pairs = [
        ("preference_categories", "stg_cat_ok"),
        ("dbo.no_such_table", "stg_missing"),
        ("app_users", "stg_users_later"),
    ]
    loads = [
        (lambda s=s, t=t: _catalog_load(spark, data_dir, s.split(".")[-1], t))
        for s, t in pairs
    ]
    done = 0
    try:
        done = len(stage_many(spark, loads, NIGHTLY))
    except Exception as exc:
        done = len(getattr(exc, "reports", []))
    rows = []
    for i, (src, tgt) in enumerate(pairs):
        if i < done:
            status = "passed"
        elif i == done:
            status = "failed"
        else:
            status = "not_run" if not table_exists(spark, tgt) else "ran"
        rows.append((i + 1, src, status))
    return spark.createDataFrame(rows, "position int, src_table string, status string")


# Reference SQL (DuckDB dialect) for the staging jobs whose rows SQL can state.

ORDERS_RUN_COUNTS_SQL = """
with seeded as (select o_orderkey, 1 as etl_run_id from orders
                where o_orderdate is null or o_orderdate < timestamp '1999-01-01 00:00:00'),
batch as (select o_orderkey, 2 as etl_run_id from orders
          where o_orderdate > timestamp '1998-01-01 00:00:00')
select cast(etl_run_id as bigint) as etl_run_id, count(*) as rows from (
  select * from seeded s where not exists (select 1 from batch b where b.o_orderkey = s.o_orderkey)
  union all select * from batch) group by 1
"""

STAGED_PREFERENCES_SQL = f"""
select *, {NIGHTLY_AUDIT_SQL} from ({conformed_preferences_sql()})
"""

INCREMENTAL_PREFERENCES_SQL = f"""
with batch as (
  select *, {NIGHTLY_AUDIT_SQL}
  from ({conformed_preferences_sql()})
  where created_on > timestamp '2026-10-31 00:00:00' or modified_on > timestamp '2026-10-31 00:00:00')
select * from staged_user_preferences t
where t.user_preference_id is null
   or not exists (select 1 from batch b where b.user_preference_id = t.user_preference_id)
union all
select * from batch
"""

SAME_PREFERENCE_SQL = " and ".join(f"b.{c} is not distinct from t.{c}" for c in PREFERENCE_COLUMNS)

REPLACED_PREFERENCES_SQL = f"""
with batch as (
  select * from ({conformed_preferences_sql()})
  where created_on > timestamp '2026-10-31 00:00:00' or modified_on > timestamp '2026-10-31 00:00:00')
select t.*, timestamp '2027-01-05 03:00:00' as replaced_dts, cast(1799118000 as bigint) as replaced_run_id
from staged_user_preferences t
where user_preference_id in (select user_preference_id from batch where user_preference_id is not null)
  and user_preference_type_id in (select user_preference_type_id from preference_types where is_maintain_history)
  and not exists (select 1 from batch b where {SAME_PREFERENCE_SQL})
"""

COMPOSITE_KEY_INCREMENTAL_SQL = f"""
with batch as (
  select *, {NIGHTLY_AUDIT_SQL}
  from ({conformed_preferences_sql()})
  where created_on > timestamp '2026-10-31 00:00:00' or modified_on > timestamp '2026-10-31 00:00:00')
select * from staged_user_preferences t
where not exists (select 1 from batch b where b.user_preference_id = t.user_preference_id
                  and b.user_preference_type_id = t.user_preference_type_id)
union all
select * from batch
"""

UPSERTED_USER_ONE_SQL = f"""
with batch as (
  select *, {NIGHTLY_AUDIT_SQL}
  from ({conformed_preferences_sql()}) where user_id = 1)
select * from staged_user_preferences t
where not exists (select 1 from batch b where b.user_preference_id = t.user_preference_id
                  and b.user_preference_type_id = t.user_preference_type_id)
union all
select * from batch
"""

REPLACED_WITH_INACTIVE_SQL = f"""
select *, {NIGHTLY_AUDIT_SQL}
from ({conformed_preferences_sql()}) where is_active = 0
"""

SNAPSHOT_CHANGES_SQL = f"""
with s as (select * from ({conformed_preferences_sql()})),
t as (select {", ".join(PREFERENCE_COLUMNS)} from staged_user_preferences),
added as (select * from s except all select * from t), removed as (select * from t except all select * from s),
updated as (select user_preference_id as k from added intersect select user_preference_id from removed)
select case when user_preference_id in (select k from updated where k is not null) then 'update_after' else 'insert' end as change, *
from added
union all
select case when user_preference_id in (select k from updated where k is not null) then 'update_before' else 'delete' end, *
from removed
"""

REPAIRED_PREFERENCES_SQL = f"""
with s as (select * from ({conformed_preferences_sql()})),
t as (select * exclude (etl_source_system_cd, etl_row_create_dts, etl_row_update_dts, etl_run_id)
      from staged_user_preferences),
off as (select distinct user_preference_id as k from
        (select * from ((select * from s) except all (select * from t))
         union all select * from ((select * from t) except all (select * from s))))
select * from staged_user_preferences x
where user_preference_id is not null and not exists (select 1 from off where k = x.user_preference_id)
union all
select *, {NIGHTLY_AUDIT_SQL} from s
where user_preference_id is null or exists (select 1 from off where k = s.user_preference_id)
"""

PREFERENCE_USAGE_SQL = f"""
select c.category_id, max({cut_sql(scrub_sql("c.category_name"), 2000)}) as category_name,
       cast(date_trunc('month', p.created_on) as date) as created_month,
       count(distinct p.user_preference_id) as preferences, count(distinct p.user_id) as users,
       42 as batch_no
from user_preferences p left join preference_types t using (user_preference_type_id)
left join preference_categories c on c.category_id = t.user_preference_category_id
where p.created_on is not null group by 1, 3
"""

UNCHANGED_TARGET_SQL = "select * from staged_user_preferences"

SHARED_TABLE_REPORT_SQL = """
select 'nation' as src_table, 'stg_nation' as tgt_table, count(*) as src_cnt, count(*) as tgt_cnt,
       0::bigint as diff, 0.0::double as pct_diff, true as passed from nation
union all select 'supplier', 'stg_supplier', count(*), count(*), 0, 0.0, true from supplier
union all select 'customer', 'stg_customer', count(*), count(*), 0, 0.0, true from customer
"""

REFERENCE_TABLE_REPORT_SQL = """
select 'preference_categories' as src_table, 'stg_preference_categories' as tgt_table,
       count(*) as src_cnt, count(*) as tgt_cnt, 0::bigint as diff, 0.0::double as pct_diff,
       true as passed from preference_categories
union all select 'preference_types', 'stg_preference_types', count(*), count(*), 0, 0.0, true
  from preference_types
union all select 'app_users', 'stg_app_users', count(*), count(*), 0, 0.0, true from app_users
"""

SELECTED_USERS_SQL = f"""
select user_id,
       {cut_sql(scrub_sql("login"), 120)} as user_login,
       {cut_sql(scrub_sql("display_name"), 200)} as name,
       to_json(roles)::varchar as roles,
       cast(is_active as smallint) as v_partition,
       {cut_sql(scrub_sql("row_guid"), 36)} as row_guid,
       {NIGHTLY_AUDIT_SQL}
from app_users
"""
