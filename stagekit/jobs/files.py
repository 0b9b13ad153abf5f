"""File jobs: export the preference table, check for delimiter clashes, load extract files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.jobs.common import NIGHTLY, PREFERENCES_KEY, PREFERENCES_TARGET, descriptors
from stagekit.jobs.sqltext import NIGHTLY_AUDIT_SQL, PREFERENCE_COLUMNS, conformed_preferences_sql, scrub_sql
from stagekit.operators.audit import add_audit_columns
from stagekit.plans.columns import AUDIT_COLUMNS, select_columns, target_schema
from stagekit.plans.inference import infer_types
from stagekit.session import new_run_dir, path_exists, read_table
from stagekit.sources.delimited import (
    DelimitedFormat,
    DelimiterConflict,
    LoadResult,
    default_location,
    delimiter_conflicts,
    export_delimited,
    load_delimited,
    read_loaded,
    LINE_SEPARATOR,
)
from stagekit.sources.manifests import (
    ManifestRows,
    load_manifests,
    manifest_coverage as coverage,
    manifest_documents,
    read_manifests,
    upsert_manifests,
)
from stagekit.sources.tables import read_current
from stagekit.sources.verified import check_files

LOG = logging.getLogger("stagekit.files")

# The warehouse environment and target name that key the default extract location.
EXPORT_ENVIRONMENT = "prod"
EXPORT_TARGET = "stg.user_preferences"
COMMA = ","


def preference_target(spark: SparkSession, data_dir: str) -> tuple[T.StructType, dict[str, int | None]]:
    """The staged preference columns and their UTF-8 byte limits, from the source catalog."""
    cols = select_columns(descriptors(spark, data_dir, "user_preferences"))
    schema = target_schema(cols)
    limits = {tc.name: tc.staging.byte_limit for tc in cols}
    limits.update({n: s.byte_limit for n, s in AUDIT_COLUMNS})
    return schema, limits


def export_preferences(spark: SparkSession, data_dir: str, fmt: DelimitedFormat = DelimitedFormat()) -> str:
    """Write user_preferences with the nightly audit fields to the default extract location."""
    rows = add_audit_columns(read_table(spark, data_dir, "user_preferences"), NIGHTLY)
    root = new_run_dir(spark, "exports")
    return export_delimited(rows, default_location(root, EXPORT_ENVIRONMENT, EXPORT_TARGET), fmt)


def export_user_preferences_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user_preferences as gzip tab-delimited text and return the written lines."""
    path = export_preferences(spark, data_dir)
    return spark.read.option("lineSep", LINE_SEPARATOR).text(path).withColumnRenamed("value", "line")


def find_delimiter_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, column) pairs whose exported text would contain a comma delimiter."""
    return delimiter_conflicts(
        read_table(spark, data_dir, "user_preferences"), "user_preference_id", COMMA
    )


def load_preference_extracts(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str],
    *,
    fmt: DelimitedFormat = DelimitedFormat(),
    max_errors: int | None = 0,
    target: str | None = PREFERENCES_TARGET,
    keys: Sequence[str] | None = None,
) -> tuple[DataFrame, LoadResult]:
    """Load extract files into the preference target's 16 columns and return the target's rows.

    The files replace the target's rows, or with ``keys`` only those whose key arrives. A load that
    fails leaves the target as it was.
    """
    schema, limits = preference_target(spark, data_dir)
    result = load_delimited(
        spark, paths, schema, target=target, keys=keys, limits=limits, fmt=fmt, max_errors=max_errors
    )
    return read_loaded(spark, result, schema), result


def load_verified_extracts(
    spark: SparkSession,
    data_dir: str,
    recorded: DataFrame,
    paths: Sequence[str],
    *,
    name_of: Callable[[Column], Column] | None = None,
    max_errors: int | None = 0,
) -> DataFrame:
    """Load extract files only if all are as ``record_files`` recorded them; return the target's rows.

    Raises ``DamagedFiles``, which names those that aren't, before the target changes.
    """
    check_files(spark, recorded, paths, name_of)
    return load_preference_extracts(spark, data_dir, paths, max_errors=max_errors)[0]


def load_preference_manifests(
    spark: SparkSession,
    data_dir: str,
    entries: DataFrame,
    folder: str,
    *,
    url_of: Callable[[Column], Column],
    max_errors: int | None = 0,
) -> ManifestRows:
    """Rows of all complete manifests in the preference columns; a missing file fails its manifest."""
    schema, limits = preference_target(spark, data_dir)
    return load_manifests(spark, entries, folder, schema, url_of=url_of, limits=limits, max_errors=max_errors)


def upsert_preference_manifests(
    spark: SparkSession, data_dir: str, documents: str, folder: str, *, url_of: Callable[[Column], Column]
) -> DataFrame:
    """Upsert the files that stored manifest documents list into the target; returns its rows.

    Incomplete manifests change nothing. Rejected lines are set aside and don't stop a load.
    """
    loaded = load_preference_manifests(
        spark, data_dir, read_manifests(spark, documents), folder, url_of=url_of, max_errors=None
    )
    upsert_manifests(spark, loaded, PREFERENCES_TARGET, PREFERENCES_KEY)
    return read_current(spark, PREFERENCES_TARGET)


def export_comma_delimited_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try a comma-delimited export: conflicting values, whether it failed, and the lines written."""
    conflicts = find_delimiter_conflicts(spark, data_dir).count()
    root = new_run_dir(spark, "exports")
    path = default_location(root, EXPORT_ENVIRONMENT, EXPORT_TARGET)
    rows = add_audit_columns(read_table(spark, data_dir, "user_preferences"), NIGHTLY)
    failed = False
    try:
        export_delimited(rows, path, DelimitedFormat(delimiter=COMMA))
    except DelimiterConflict as exc:
        LOG.warning("export to %s failed: %s", path, exc)
        failed = True
    lines = spark.read.option("lineSep", LINE_SEPARATOR).text(path).count() if path_exists(spark, path) else 0
    return spark.createDataFrame([(conflicts, failed, lines)], "conflicts bigint, failed boolean, lines bigint")


def export_load_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user_preferences, load the files back with no rejects allowed, return the rows."""
    path = export_preferences(spark, data_dir)
    loaded, _ = load_preference_extracts(spark, data_dir, [path], max_errors=0, target=None)
    return loaded


def build_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest rendered as the JSON document a loader reads."""
    return manifest_documents(read_table(spark, data_dir, "manifests"))


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging type of each field of the extract files, from all their lines."""
    return infer_types(read_table(spark, data_dir, "extract_lines"), "line", len(PREFERENCE_COLUMNS) + len(AUDIT_COLUMNS))


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest: entries, distinct urls, listed files that exist, and whether it can load."""
    files = read_table(spark, data_dir, "extract_lines").select(F.col("file_name").alias("url"))
    return coverage(read_table(spark, data_dir, "manifests"), files).select(
        "manifest_id", "entries", "distinct_urls", "found", "missing", "loadable"
    )


# Reference SQL (DuckDB dialect).

COMMA_EXPORT_SQL = """
with c as (select count(*) as n from (select distinct user_preference_id, x.c from (
  select user_preference_id, unnest([
    {'c': 'preference_value', 'v': preference_value}, {'c': 'created_by', 'v': created_by},
    {'c': 'modified_by', 'v': modified_by}, {'c': 'reminder_time', 'v': reminder_time}]) as x
  from user_preferences) where contains(x.v, ',')))
select n as conflicts, n > 0 as failed,
       case when n > 0 then 0 else (select count(*) from user_preferences) end as lines from c
"""

MANIFEST_COVERAGE_SQL = """
with f as (select distinct file_name from extract_lines)
select manifest_id, count(*) as entries, count(distinct url) as distinct_urls,
       count(f.file_name) as found, count(*) - count(f.file_name) as missing,
       count(*) = count(f.file_name) as loadable
from manifests m left join f on m.url = f.file_name
group by manifest_id
"""

COMMA_CONFLICTS_SQL = """
select distinct user_preference_id, x.c as column_name from (
  select user_preference_id, unnest([
    {'c': 'preference_value', 'v': coalesce(preference_value, 'None')},
    {'c': 'numeric_value', 'v': coalesce(cast(numeric_value as varchar), 'None')},
    {'c': 'created_by', 'v': coalesce(created_by, 'None')},
    {'c': 'modified_by', 'v': coalesce(modified_by, 'None')},
    {'c': 'reminder_time', 'v': coalesce(reminder_time, 'None')}]) as x
  from user_preferences) where contains(x.v, ',')
"""


def _ts_text_sql(c: str) -> str:
    return (
        f"coalesce(case when microsecond({c}) % 1000000 = 0 then strftime({c}, '%Y-%m-%d %H:%M:%S') "
        f"else strftime({c}, '%Y-%m-%d %H:%M:%S.%f') end, 'None')"
    )


EXPORTED_LINES_SQL = f"""
select concat_ws(chr(9),
  coalesce(cast(user_preference_id as varchar), 'None'),
  coalesce(cast(user_id as varchar), 'None'),
  coalesce(cast(user_preference_type_id as varchar), 'None'),
  coalesce({scrub_sql('preference_value')}, 'None'),
  coalesce(cast(numeric_value as varchar), 'None'),
  coalesce(cast(cast(is_active as integer) as varchar), 'None'),
  {_ts_text_sql('created_on')},
  {_ts_text_sql('modified_on')},
  coalesce({scrub_sql('created_by')}, 'None'),
  coalesce({scrub_sql('modified_by')}, 'None'),
  coalesce(upper(hex(row_version)), 'None'),
  coalesce({scrub_sql('reminder_time')}, 'None'),
  'PREFS', '2027-01-05 03:00:00', '2027-01-05 03:00:00', '1799118000') as line
from user_preferences
"""

ROUND_TRIP_ROWS_SQL = f"""
select user_preference_id, user_id, user_preference_type_id, nullif(preference_value, 'None') as preference_value,
       numeric_value, is_active, created_on, modified_on, nullif(created_by, 'None') as created_by,
       nullif(modified_by, 'None') as modified_by, nullif(row_version, 'None') as row_version,
       nullif(reminder_time, 'None') as reminder_time, {NIGHTLY_AUDIT_SQL}
from ({conformed_preferences_sql()})
"""

EXTRACT_TYPES_SQL = r"""
with parts as (select string_split(regexp_replace(line, '\r$', ''), chr(9)) as f from extract_lines),
v as (select i as position, f[i] as v from parts, range(1, 17) r(i) where len(f) = 16 and f[i] not in ('', 'None')),
t as (select position, max(strlen(v)) as max_bytes,
  bool_and(regexp_full_match(v, '[+-]?[0-9]+') and try_cast(v as smallint) is not null) as s,
  bool_and(regexp_full_match(v, '[+-]?[0-9]+') and try_cast(v as int) is not null) as i,
  bool_and(regexp_full_match(v, '[+-]?[0-9]+') and try_cast(v as bigint) is not null) as b,
  bool_and(regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')) as d,
  bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
           and try_cast(v as timestamp) is not null) as ts,
  max(len(ltrim(regexp_extract(v, '^[+-]?([0-9]+)', 1), '0'))) as pre,
  max(len(regexp_extract(v, '[.]([0-9]+)$', 1))) as post from v group by 1)
select cast(r.i as int) as position,
  case when s then 'smallint' when t.i then 'int' when b then 'bigint'
       when d and greatest(pre + post, 1) <= 38 then 'decimal(' || greatest(pre + post, 1) || ',' || post || ')'
       when ts then 'timestamp_ntz' else 'string' end as staging_type, cast(max_bytes as int) as max_bytes
from range(1, 17) r(i) left join t on t.position = r.i
"""
