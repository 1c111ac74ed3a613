import threading
from dataclasses import replace

import pytest

from shiftproof.operators.load_history import replay_control_table
from shiftproof.operators.mapping import ColumnMapping
from shiftproof.operators.run_reports import compute_run_verdicts, find_tables_to_retry
from shiftproof.plans.migration import load_tables, migrate
from shiftproof.plans.repair import reload_mismatched
from shiftproof.plans.run_report import run_reports, summarize_table_outcomes
from shiftproof.plans.spec import LoadMode, MigrationPlan, TablePlan
from shiftproof.plans.validation import (
    run_quick_validation,
    reconcile_tables,
    validation_results,
)
from shiftproof.sources.interfaces import ForeignKey
from shiftproof.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows, table

ROW_SCHEMA = "id int, ref int"


def planned(name, *parents):
    columns = [ColumnMapping("id"), ColumnMapping("ref")]
    return TablePlan(
        name, name, columns, ["id"], [ForeignKey(["ref"], parent) for parent in parents]
    )


def make_migration_plan(*table_plans):
    return MigrationPlan("shop", table_plans, LoadMode.TRUNCATE_RELOAD)


@pytest.fixture
def rows(spark):
    return table(spark, ROW_SCHEMA, [(1, 2), (2, None)])


def make_table_opener(df, unreachable=()):
    def open_table(table_plan):
        if table_plan.name in unreachable:
            raise ConnectionError("no route to the source")
        return df

    return open_table


def test_loads_parents_first_and_cyclic_tables_concurrently(warehouse, rows):
    cycle = [planned("a", "b"), planned("b", "a", "root")]
    plan = make_migration_plan(planned("leaf", "a"), *cycle, planned("root", "root"))
    written_before = {}
    cycle_barrier = threading.Barrier(2, timeout=60)

    def open_source(current_plan):
        names = [table_plan.name for table_plan in plan.tables]
        written_before[current_plan.name] = [
            name for name in names if warehouse.table(name).exists()
        ]
        if current_plan.name in ("a", "b"):
            cycle_barrier.wait()
        return rows

    results = load_tables(warehouse, plan, open_source)

    assert {result.status for result in results} == {"SUCCESS"}
    assert written_before == {
        "root": [],
        "a": ["root"],
        "b": ["root"],
        "leaf": ["a", "b", "root"],
    }


def test_failure_blocks_only_child_tables_and_resume_retries_only_failed_loads(
    warehouse, rows
):
    plan = make_migration_plan(
        planned("parent"), planned("child", "parent"), planned("other")
    )

    first = migrate(warehouse, plan, make_table_opener(rows, unreachable=["parent"]))
    restarted_warehouse = Warehouse(warehouse.spark, warehouse.root.path)
    second = migrate(restarted_warehouse, plan, make_table_opener(rows), resume=True)

    statuses = {load.table_name: load.status for load in first.loads}
    assert statuses == {"parent": "FAILED", "child": "FAILED", "other": "SUCCESS"}
    assert [load.table_name for load in second.loads] == ["parent", "child"]
    reports_df = run_reports(warehouse)
    verdicts_df = compute_run_verdicts(reports_df).select("run_id", "verdict")
    assert_rows_equal(verdicts_df, [(first.run.id, "FAIL"), (second.run.id, "PASS")])
    retries_df = find_tables_to_retry(reports_df).select("table_name", "mended")
    assert_rows_equal(retries_df, [("PARENT", True), ("CHILD", True)])
    assert (first.run.started_at,) in collect_rows(reports_df.select("started_at"))


def test_resume_ignores_successes_from_older_runs(warehouse, rows):
    plan = make_migration_plan(planned("parent"), planned("child", "parent"))
    load_tables(warehouse, plan, make_table_opener(rows))

    def interrupt_on_child(table_plan):
        if table_plan.name == "child":
            raise KeyboardInterrupt
        return rows

    with pytest.raises(KeyboardInterrupt):
        load_tables(warehouse, plan, interrupt_on_child)
    resumed_results = load_tables(warehouse, plan, make_table_opener(rows), resume=True)

    assert [result.table_name for result in resumed_results] == ["child"]


def test_migration_writes_nothing_if_any_table_lacks_approved_mapping(warehouse, rows):
    unapproved_plan = TablePlan("b", "b", [ColumnMapping("id", approved=False)])
    with pytest.raises(ValueError, match="approved"):
        migrate(
            warehouse,
            make_migration_plan(planned("a"), unapproved_plan),
            make_table_opener(rows),
        )
    assert not warehouse.root.exists()


def test_upsert_plan_rejects_keyless_table_without_load_mode_override(warehouse, rows):
    keyless_plan = replace(planned("log"), keys=[])
    with pytest.raises(ValueError, match="needs key columns"):
        load_tables(
            warehouse,
            MigrationPlan("shop", [keyless_plan], LoadMode.UPSERT),
            make_table_opener(rows),
        )

    table_plans = [planned("a"), replace(keyless_plan, load_mode=LoadMode.FULL)]
    results = load_tables(
        warehouse,
        MigrationPlan("shop", table_plans, LoadMode.UPSERT),
        make_table_opener(rows),
    )
    assert [(result.load_mode, result.target_rows) for result in results] == [
        ("upsert", 2),
        ("full", 2),
    ]


def test_orphan_rows_fail_validation(spark, warehouse):
    migrate(
        warehouse,
        make_migration_plan(planned("a", "a")),
        make_table_opener(table(spark, ROW_SCHEMA, [(1, 1), (2, 9)])),
    )
    outcome = summarize_table_outcomes(run_reports(warehouse)).first()
    assert (outcome.orphan_rows, outcome.load_status, outcome.validation) == (
        1,
        "SUCCESS",
        "FAIL",
    )


def test_reconciliation_reports_rows_rejected_by_last_load(warehouse, rows):
    strict_plan = TablePlan("a", "a", [ColumnMapping("ref", required=True)])
    load_tables(warehouse, make_migration_plan(strict_plan), make_table_opener(rows))

    findings = reconcile_tables(
        warehouse, [strict_plan], make_table_opener(rows), make_table_opener(rows)
    )

    assert [(check.check_name, check.target_value) for check in findings.failures] == [
        ("Rejected Rows", "1")
    ]


def test_unreadable_table_fails_run_without_blocking_other_tables(warehouse, rows):
    table_plans = [planned("sound"), planned("gone")]
    findings = reconcile_tables(
        warehouse,
        table_plans,
        make_table_opener(rows),
        make_table_opener(rows, unreachable=["gone"]),
    )

    assert findings.mismatched_tables == ["gone"]
    assert "no route" in findings.warnings[0]
    statuses_df = validation_results(warehouse).select(
        "table_name", "table_status", "run_status"
    )
    expected = [
        ("sound", "PASS", "FAIL"),
        ("gone", "FAIL", "FAIL"),
        ("_SUMMARY", "FAIL", "FAIL"),
    ]
    assert_rows_equal(statuses_df.distinct(), expected)


def test_missing_target_column_warns_and_other_checks_still_run(warehouse, rows):
    findings = reconcile_tables(
        warehouse,
        [planned("a")],
        make_table_opener(rows),
        make_table_opener(rows.drop("ref")),
    )

    assert [(check.check_name, check.column_name) for check in findings.failures] == [
        ("Validation Warnings", "ref")
    ]
    assert not findings.passed and len(findings.checks) > 10


@pytest.mark.parametrize(
    ("leniency", "source", "target"),
    [
        ("empty_is_null", [(1, "")], [(1, None)]),
        (
            "key_faults_inherited",
            [(None, "a"), (1, "a"), (1, "a")],
            [(1, "a")] * 2 + [(None, "a")],
        ),
    ],
)
def test_plan_can_tolerate_known_differences(
    spark, warehouse, leniency, source, target
):
    openers = [
        make_table_opener(table(spark, "id int, ref string", data))
        for data in (source, target)
    ]
    assert not reconcile_tables(warehouse, [planned("a")], *openers).passed
    assert reconcile_tables(
        warehouse, [replace(planned("a"), **{leniency: True})], *openers
    ).passed


def test_quick_validation_reports_target_types_and_requires_no_key(warehouse, rows):
    open_duplicated = make_table_opener(rows.union(rows))
    report = run_quick_validation(
        warehouse, [replace(planned("a"), keys=[])], open_duplicated, open_duplicated
    ).first()
    assert report.passed and report.target_types == {"id": "int", "ref": "int"}


def test_reload_mismatched_skips_matching_targets(warehouse, rows):
    warehouse.table("sound").replace(rows)
    warehouse.table("short").replace(rows.limit(1))
    original_files = warehouse.table("sound").read().inputFiles()

    report_df = reload_mismatched(
        warehouse, [planned("sound"), planned("short")], make_table_opener(rows)
    )

    failed_df = report_df.filter("status = 'FAIL'").select("table_name", "stage")
    assert_rows_equal(failed_df, [("short", "before")])
    assert warehouse.table("sound").read().inputFiles() == original_files


def test_control_table_matches_replay_from_run_reports(warehouse, rows):
    plan = make_migration_plan(planned("never"), planned("once"))
    for unreachable in (["never"], ["never", "once"]):
        migrate(warehouse, plan, make_table_opener(rows, unreachable))

    columns = ["last_status", "last_mode", "last_failed_rows"]
    expected = [("FAILED", "truncate_reload", 2), ("FAILED", "truncate_reload", 1)]
    assert_rows_equal(warehouse.control.read().select(columns), expected)
    assert_rows_equal(
        replay_control_table(run_reports(warehouse)).select(columns), expected
    )
