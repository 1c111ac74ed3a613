"""Multi-table migrations: load in dependency order, validate the targets, and write a report."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shiftproof.operators import check_names
from shiftproof.operators.differences import copy_summary
from shiftproof.operators.integrity import summarize_orphans
from shiftproof.operators.small_graphs import compute_load_groups
from shiftproof.plans.loading import LoadFailed, LoadResult, load_table, record_failure
from shiftproof.plans.run_report import write_run_report
from shiftproof.plans.spec import MigrationPlan, TableReader, TablePlan
from shiftproof.plans.validation import (
    CheckResult,
    Findings,
    check_tables,
    check_last_load_rejections,
    build_expected_pair,
    build_run_level_checks,
)
from shiftproof.session import run_concurrently
from shiftproof.sources.interfaces import ForeignKey, Source
from shiftproof.sources.warehouse import Run, Warehouse
from shiftproof.statuses import FAILED


@dataclass(frozen=True)
class MigrationResult:
    """Load results and validation findings of a migration run."""

    run: Run
    loads: list[LoadResult]
    findings: Findings


def migrate(
    warehouse: Warehouse,
    plan: MigrationPlan,
    source: Source | TableReader,
    resume: bool = False,
) -> MigrationResult:
    """Run a migration and write its run report. An incomplete plan fails before any load starts."""
    run = Run()
    load_results = load_tables(warehouse, plan, source, run, resume)
    read_source = (
        source if callable(source) else partial(TablePlan.source_in, source=source)
    )
    findings = check_tables(
        warehouse,
        plan.tables,
        lambda table: _validate_table(warehouse, plan, table, read_source(table)),
    )
    findings += build_run_level_checks(findings.checks, len(plan.tables))
    load_errors = [
        f"{result.table_name}: {result.error_text}"
        for result in load_results
        if result.error_text
    ]
    findings += Findings(warnings=load_errors)
    write_run_report(warehouse, plan, run, load_results, findings)
    return MigrationResult(run, load_results, findings)


def load_tables(
    warehouse: Warehouse,
    plan: MigrationPlan,
    source: Source | TableReader,
    run: Run | None = None,
    resume: bool = False,
) -> list[LoadResult]:
    """Load the plan's tables in dependency order, running independent loads concurrently.

    A failed load is recorded and blocks only its dependent tables. With `resume`, tables completed
    in the plan's previous pass are skipped, regardless of how that pass ended.
    """
    plan.require_complete()
    run = run or Run()
    pass_start_run_id = warehouse.control.open_pass(plan.schema_name, run.id, resume)
    states = {table.name: warehouse.control.state(table.name) for table in plan.tables}
    pending_tables = [
        table
        for table in plan.tables
        if not states[table.name].finished_since(pass_start_run_id)
    ]
    results: dict[str, LoadResult] = {}

    def try_load_table(table: TablePlan) -> LoadResult:
        try:
            for parent in table.parents & results.keys():
                if results[parent].status == FAILED:
                    raise RuntimeError(f"Its parent table {parent} was not loaded")
            table_source = source(table) if callable(source) else source
            return load_table(warehouse, table, table_source, plan.mode_of(table), run)
        except LoadFailed as failure:
            return failure.result
        except Exception as error:
            return record_failure(warehouse, table, plan.mode_of(table), run, error)

    for wave in _order_by_dependency(pending_tables):
        wave_results = run_concurrently(
            warehouse.spark, try_load_table, wave, plan.tables_at_once
        )
        results.update({result.table_name: result for result in wave_results})
    return list(results.values())


def _order_by_dependency(tables: Sequence[TablePlan]) -> Iterator[list[TablePlan]]:
    """Yield load waves in topological order, parents first. Tables in a cycle share a wave."""
    tables_by_name = {table.name: table for table in tables}
    load_groups = compute_load_groups(
        {
            name: table.parents & tables_by_name.keys()
            for name, table in tables_by_name.items()
        }
    )
    for wave in sorted({wave for _, wave in load_groups.values()}):
        yield [table for table in tables if load_groups[table.name][1] == wave]


def _validate_table(
    warehouse: Warehouse, plan: MigrationPlan, table: TablePlan, source: DataFrame
) -> Findings:
    target_df = table.target_in(warehouse).read()
    summary_tasks = [
        partial(copy_summary, build_expected_pair(table, source, target_df)),
        *(
            _count_orphans(warehouse, plan, target_df, key).first
            for key in table.foreign_keys
        ),
    ]
    diff_summary, *orphan_summaries = run_concurrently(
        warehouse.spark, lambda task: task(), summary_tasks
    )
    orphan_count = sum(summary.orphan_rows for summary in orphan_summaries)
    check_specs = [
        (
            check_names.ROW_COUNT,
            check_names.COMPLETENESS,
            diff_summary.source_rows,
            diff_summary.target_rows,
        ),
        (check_names.CHANGED_ROWS, check_names.ACCURACY, 0, diff_summary.changed_rows),
        (check_names.ORPHAN_ROWS, check_names.INTEGRITY, 0, orphan_count),
    ]
    checks = [CheckResult.of_counts(table.name, *spec) for spec in check_specs]
    return Findings(checks) + check_last_load_rejections(warehouse, table)


def _count_orphans(
    warehouse: Warehouse,
    plan: MigrationPlan,
    child_df: DataFrame,
    foreign_key: ForeignKey,
) -> DataFrame:
    parent = next(table for table in plan.tables if table.name == foreign_key.parent)
    return summarize_orphans(
        child_df, foreign_key.columns, parent.target_in(warehouse).read(), parent.keys
    )
