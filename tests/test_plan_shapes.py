"""Physical plan checks: pushed filters, pruned columns, no needless shuffles, no Python."""

from __future__ import annotations

from stagekit.jobs import columns, common, reports, staging
from stagekit.operators.audit import add_audit_columns
from stagekit.operators.changes import filter_changed_rows
from stagekit.operators.merge import upsert_by_key
from stagekit.plans.columns import conform, select_columns
from stagekit.session import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_load_is_one_stage_without_python(spark, sf001):
    text = plan(columns.conform_types_user_preferences(spark, sf001))
    assert "Exchange" not in text
    assert "WholeStageCodegen" in text or "*(" in text
    assert not any(n in text for n in PYTHON_NODES)


def test_incremental_batch_filter_reaches_the_scan(spark, sf001):
    source = read_table(spark, sf001, "user_preferences")
    batch = filter_changed_rows(source, common.PREFERENCES_FROM_DATE, common.PREFERENCES_DATE_FIELDS)
    assert "PushedFilters: [Or(GreaterThan(created_on," in plan(batch)


def test_reports_read_only_the_columns_they_use(spark, sf001):
    text = plan(reports.staged_rows_by_run(spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "preference_value" not in schema and "row_version" not in schema


def test_repeat_check_hashes_and_never_sorts(spark, sf001):
    text = plan(reports.duplicate_target_keys(spark, sf001))
    assert "SortAggregate" not in text and "Sort [" not in text
    assert "HashAggregate" in text


def test_key_comparison_needs_no_join(spark, sf001):
    text = plan(reports.compare_source_target_rows(spark, sf001))
    assert "Join" not in text and "SortAggregate" not in text


def test_upsert_routes_null_keys_around_the_join(spark, sf001):
    target = read_table(spark, sf001, "staged_user_preferences")
    cols = select_columns(common.descriptors(spark, sf001, "user_preferences"))
    batch = add_audit_columns(conform(read_table(spark, sf001, "user_preferences"), cols), common.NIGHTLY)
    text = plan(upsert_by_key(target, batch, ["user_preference_id"]))
    assert "LeftAnti" in text
    assert "Filter isnull(user_preference_id" in text
    assert not any(n in text for n in PYTHON_NODES)


def test_no_query_plan_evaluates_python(spark, sf001):
    for job in (reports.column_byte_profile, reports.approx_column_profile, reports.missed_late_rows,
                staging.upsert_by_key, columns.truncate_to_mapped_limits):
        text = plan(job(spark, sf001))
        assert not any(n in text for n in PYTHON_NODES), job.__name__


def test_upsert_splits_a_hot_key(spark):
    # Made-up rows: key 0 holds a third of the target and every batch key is in the target.
    target = spark.range(60000).selectExpr("if(id % 3 = 0, 0, id) as k", "id as v").repartition(8)
    batch = spark.range(0, 60000, 7).selectExpr("id as k", "-id as v").repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = upsert_by_key(target, batch, ["k"])
        got = sorted(tuple(r) for r in out.collect())
        assert "skew=true" in plan(out)
    finally:
        for k in settings:
            spark.conf.unset(k)
    batch_keys = {r.k for r in batch.collect()}
    expected = sorted([tuple(r) for r in target.collect() if r.k not in batch_keys] + [tuple(r) for r in batch.collect()])
    assert got == expected
