"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shiftproof.jobs import discover_jobs
from shiftproof.jobs.order_system import CUSTOMERS, ORDERS, OrderSystem
from shiftproof.operators.mapping import map_loadable_rows
from shiftproof.operators.profile import length_quantiles
from shiftproof.operators.reconcile import pair_checks
from shiftproof.plans.watermarks import filter_after_watermark
from shiftproof.session import run_concurrently
from tests.support import initial_plan

JOBS = discover_jobs()


@pytest.fixture
def system(spark, sample_tables):
    return OrderSystem(spark, sample_tables)


def test_results_and_writes_avoid_cross_joins_and_python_udfs(
    spark, awkward_tables, monkeypatch
):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        write_plans.append(initial_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    results = run_concurrently(
        spark, lambda job: job(spark, awkward_tables), JOBS.values(), at_once=8
    )
    result_plans = map(initial_plan, results)
    forbidden = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")
    assert [
        name for name, plan in zip(JOBS, result_plans) if forbidden.search(plan)
    ] == []
    assert len(write_plans) > 50 and list(filter(forbidden.search, write_plans)) == []


@pytest.mark.parametrize(
    "name",
    [
        "apply_column_mapping",
        "clean_cells",
        "code_review_advice",
        "code_risk_scan",
        "code_translation",
        "confidence_bands",
        "explain_failures",
        "narrowing_review",
        "normalize_target_types",
        "out_of_range_dates",
        "redacted_export",
        "run_verdict",
        "type_mapping",
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, sample_tables, name):
    assert "Exchange" not in initial_plan(JOBS[name](spark, sample_tables))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("approx_distinct_compare", 2),
        ("column_profile", 3),
        ("constraint_violations", 2),
        ("key_range_checksums", 2),
        ("numeric_profile", 2),
        ("row_diff", 2),
        ("table_checksum", 4),
        ("type_risk_from_data", 3),
    ],
)
def test_profiles_and_comparisons_scan_each_table_once(
    spark, sample_tables, name, tables
):
    plan = initial_plan(JOBS[name](spark, sample_tables))
    assert plan.count("FileScan") == tables and "Join" not in plan


def test_full_reconciliation_scans_source_and_target_twice(system):
    assert initial_plan(pair_checks(system.pair(ORDERS))).count("FileScan") == 4


def test_watermark_predicate_is_pushed_down(system):
    delta_df = filter_after_watermark(system.source(ORDERS), "row_scn", "9000000000")
    assert "GreaterThan(row_scn,9000000000)" in initial_plan(delta_df)


def test_quantile_sketch_prunes_unused_columns(system):
    plan = initial_plan(length_quantiles(system.source(ORDERS), ["notes"]))
    assert "ReadSchema: struct<notes:string>" in plan and "Coalesce" in plan


def test_load_prunes_unmapped_columns(system):
    plan = initial_plan(
        map_loadable_rows(system.source(CUSTOMERS), CUSTOMERS.columns[:2])
    )
    assert "ReadSchema: struct<customer_id:bigint,customer_name:string>" in plan
