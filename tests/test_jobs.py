"""Every job over the test tables, against reference SQL or a brute-force check."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from stagekit.jobs import columns, files, reports, staging, streams
from stagekit.sources.tables import register_table
from tests.oracle import assert_same_rows, duckdb_rows

WITH_SQL = [
    (reports.staged_rows_by_run, reports.RUN_SUMMARY_SQL),
    (reports.duplicate_target_keys, reports.REPEATED_TARGET_KEYS_SQL),
    (reports.missed_late_rows, reports.LATE_ROWS_SQL),
    (reports.column_byte_profile, reports.TEXT_PROFILE_SQL),
    (reports.compare_source_target_rows, reports.COMPARE_BY_KEY_SQL),
    (reports.reconcile_by_content, reports.DIFFERING_KEYS_SQL),
    (files.infer_extract_types, files.EXTRACT_TYPES_SQL),
    (reports.count_rows, reports.TABLE_COUNTS_SQL),
    (reports.reconcile_counts, reports.PAIR_RECONCILIATION_SQL),
    (files.export_user_preferences_delimited, files.EXPORTED_LINES_SQL),
    (files.find_delimiter_conflicts, files.COMMA_CONFLICTS_SQL),
    (files.export_comma_delimited_fails, files.COMMA_EXPORT_SQL),
    (files.export_load_round_trip, files.ROUND_TRIP_ROWS_SQL),
    (files.manifest_coverage, files.MANIFEST_COVERAGE_SQL),
    (columns.filter_changed_rows, columns.CHANGED_PREFERENCES_SQL),
    (columns.add_audit_columns, columns.AUDITED_CATEGORIES_SQL),
    (columns.scrub_whitespace, columns.SCRUBBED_VALUES_SQL),
    (columns.bool_to_int, columns.FLAGS_AS_INTEGERS_SQL),
    (columns.encode_null_sentinel, columns.NULL_SENTINEL_TEXT_SQL),
    (columns.decode_null_sentinel, columns.DECODED_SENTINEL_SQL),
    (columns.truncate_strings, columns.VALUES_CUT_TO_40_BYTES_SQL),
    (columns.remove_quotes, columns.UNQUOTED_VALUES_SQL),
    (columns.hex_row_versions, columns.HEX_ROW_VERSIONS_SQL),
    (columns.render_nested_values, columns.ROLES_AS_JSON_SQL),
    (columns.conform_types_user_preferences, columns.CONFORMED_PREFERENCES_SQL),
    (columns.read_source_schema, columns.PREFERENCES_SOURCE_SCHEMA_SQL),
    (columns.map_source_types, columns.STAGING_TYPES_SQL),
    (columns.plan_target_columns, columns.TARGET_COLUMN_PLAN_SQL),
    (columns.select_fields, columns.SELECTED_FIELDS_SQL),
    (columns.rename_fields, columns.RENAMED_FIELDS_SQL),
    (columns.truncate_to_mapped_limits, columns.TYPE_FLAGS_CUT_SQL),
    (staging.incremental_orders_run_counts, staging.ORDERS_RUN_COUNTS_SQL),
    (staging.upsert_by_key, staging.UPSERTED_USER_ONE_SQL),
    (staging.replace_target_table, staging.REPLACED_WITH_INACTIVE_SQL),
    (staging.stage_full_user_preferences, staging.STAGED_PREFERENCES_SQL),
    (staging.stage_incremental_user_preferences, staging.INCREMENTAL_PREFERENCES_SQL),
    (staging.stage_incremental_composite_key, staging.COMPOSITE_KEY_INCREMENTAL_SQL),
    (staging.repair_staging_target, staging.REPAIRED_PREFERENCES_SQL),
    (staging.build_preference_mart, staging.PREFERENCE_USAGE_SQL),
    (staging.stage_many_reference_tables, staging.REFERENCE_TABLE_REPORT_SQL),
    (staging.stage_full_app_users_selected, staging.SELECTED_USERS_SQL),
    (staging.stage_full_reconcile_failure, staging.UNCHANGED_TARGET_SQL),
    (staging.stage_many_shared_tables, staging.SHARED_TABLE_REPORT_SQL),
    (streams.stream_stage_incremental, staging.INCREMENTAL_PREFERENCES_SQL),
]


@pytest.fixture(autouse=True)
def existing_targets(spark, sf001, request):
    """The incremental jobs meet a target with rows, as an earlier run left it."""
    folder = request.getfixturevalue(request.node.callspec.params.get("folder", "sf001")) if hasattr(
        request.node, "callspec"
    ) else sf001
    for name in ("stg_user_preferences", streams.STREAM_TARGET):
        register_table(spark, name, f"{folder}/staged_user_preferences.parquet")


@pytest.mark.parametrize("job,reference", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), reference, data_dir, json_cols=("roles",))


def test_orders_run_counts_at_small_scale(spark, sf0001):
    got = {r.etl_run_id: r.rows for r in staging.incremental_orders_run_counts(spark, sf0001).collect()}
    assert got == {1: 679, 2: 821}


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = {r.column_name: r for r in reports.approx_column_profile(spark, sf001).collect()}
    con = duckdb.connect()
    path = f"{sf001}/user_preferences.parquet"
    cols = [d[0] for d in con.execute(f"select * from '{path}' limit 0").description]
    assert sorted(got) == sorted(cols)
    for c in cols:
        rows, nulls, exact = con.execute(
            f'select count(*), count(*) - count("{c}"), count(distinct "{c}") from \'{path}\''
        ).fetchone()
        assert (got[c].rows, got[c].nulls) == (rows, nulls)
        assert abs(got[c].approx_distinct - exact) <= 0.05 * exact, c


def test_manifest_documents_match_json_rendering(spark, odd):
    got = {r.manifest_id: r.manifest for r in files.build_manifests(spark, odd).collect()}
    _, entries = duckdb_rows("select manifest_id, entry_no, url from manifests order by 1, 2", odd)
    want: dict[int, list] = {}
    for mid, _, url in entries:
        want.setdefault(mid, []).append({"url": url, "mandatory": True})
    assert got == {m: json.dumps({"entries": e}) for m, e in want.items()}


def test_target_columns_line_up(spark, sf001):
    assert {r.status for r in columns.check_target_columns(spark, sf001).collect()} == {"ok"}


def test_clone_runs(spark, sf001):
    rows = staging.clone_target_table(spark, sf001).collect()
    full = [r for r in rows if r.run == "full"]
    incr = [r for r in rows if r.run == "incremental"]
    assert len(full) == len(incr) == 16 and {r.table_rows for r in full} == {0}
    (n,) = duckdb_rows("select count(*) from staged_user_preferences", sf001)[1][0]
    assert {r.table_rows for r in incr} == {n}
    assert [r.data_type for r in full] == [r.data_type for r in incr]


def test_stage_many_stops_at_missing_source(spark, sf001):
    got = [(r.position, r.status) for r in staging.stage_many_stops_at_failure(spark, sf001).orderBy("position").collect()]
    assert got == [(1, "passed"), (2, "failed"), (3, "not_run")]
