"""Validate a migration's targets against their sources and report an overall status."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import FAIL, PASS
from shiftproof.operators import check_names
from shiftproof.operators.mapping import apply_lossless_mapping
from shiftproof.operators.pairs import TablePair
from shiftproof.operators.reconcile import load_gate, pair_checks
from shiftproof.plans.loading import summarize_error
from shiftproof.plans.spec import TableReader, TablePlan
from shiftproof.session import run_concurrently
from shiftproof.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

_VALIDATION_SCHEMA = """
    run_id bigint, run_status string, mismatched_tables array<string>, warnings array<string>,
    checks array<struct<
        table_name: string, check_name: string, column_name: string, category: string,
        source_value: string, target_value: string, status: string, table_status: string>>
"""
_GATE_SCHEMA = """
    run_id bigint, table_name string, source_rows bigint, target_rows bigint,
    row_difference bigint, null_mismatches string, duplicate_groups bigint, duplicate_rows bigint,
    target_columns int, passed boolean, target_types map<string, string>
"""


def status_of(passed: bool) -> str:
    """Return 'PASS' if `passed` is true, otherwise 'FAIL'."""
    return PASS if passed else FAIL


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. A table produces at most a few per column."""

    table_name: str
    check_name: str
    column_name: str
    category: str
    source_value: str | None
    target_value: str | None
    status: str

    @classmethod
    def of_counts(
        cls, table_name: str, check_name: str, category: str, expected: int, found: int
    ) -> "CheckResult":
        """Build a table-level result that passes if the two counts are equal."""
        values = str(expected), str(found), status_of(expected == found)
        return cls(table_name, check_name, check_names.TABLE_SCOPE, category, *values)


@dataclass(frozen=True)
class Findings:
    """Check results, plus warnings for anything that could not be checked."""

    checks: list[CheckResult] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)

    def __add__(self, other: "Findings") -> "Findings":
        return Findings(self.checks + other.checks, self.warnings + other.warnings)

    @property
    def failures(self) -> list[CheckResult]:
        """The checks that did not pass."""
        return [check for check in self.checks if check.status != PASS]

    @property
    def mismatched_tables(self) -> list[str]:
        """The tables with a failed check."""
        return sorted(
            {check.table_name for check in self.failures} - {check_names.RUN_SCOPE}
        )

    @property
    def passed(self) -> bool:
        """Whether all checks ran and passed. A check that could not run counts as a failure."""
        return not self.warnings and not self.failures


def build_expected_pair(
    plan: TablePlan, source: DataFrame, target: DataFrame
) -> TablePair:
    """Pair the target with its expected contents: the source after a lossless mapping."""
    pair = TablePair.of(apply_lossless_mapping(source, plan.columns), target, plan.keys)
    return pair.with_empty_as_null() if plan.empty_is_null else pair


def check_tables(
    warehouse: Warehouse,
    plans: Sequence[TablePlan],
    check_table: Callable[[TablePlan], Findings],
) -> Findings:
    """Check tables concurrently. An error in one becomes a warning and does not stop the others."""

    def try_check_table(plan: TablePlan) -> Findings:
        try:
            return check_table(plan)
        except Exception as error:
            warning = f"{plan.name} could not be checked: {summarize_error(error)}"
            log.warning(warning)
            return Findings(
                [_missing_column_result(plan, check_names.TABLE_SCOPE)], [warning]
            )

    return sum(run_concurrently(warehouse.spark, try_check_table, plans), Findings())


def reconcile_tables(
    warehouse: Warehouse,
    plans: Sequence[TablePlan],
    read_source: TableReader,
    read_target: TableReader,
    per_column: bool = True,
    run: Run | None = None,
) -> Findings:
    """Reconcile each target with its source, add run-level checks and write the report."""

    def reconcile_table(plan: TablePlan) -> Findings:
        pair = build_expected_pair(plan, read_source(plan), read_target(plan))
        results = pair_checks(pair, per_column, plan.key_faults_inherited).collect()
        checks = [CheckResult(plan.name, **result.asDict()) for result in results]
        return (
            Findings(checks)
            + check_last_load_rejections(warehouse, plan)
            + _check_missing_columns(plan, pair)
        )

    findings = check_tables(warehouse, plans, reconcile_table)
    findings += build_run_level_checks(findings.checks, len(plans))
    _write_validation(warehouse, run or Run(), findings)
    return findings


def check_last_load_rejections(warehouse: Warehouse, plan: TablePlan) -> Findings:
    """Check that the table's last load rejected no rows. Skipped if no load has been recorded."""
    state = warehouse.control.state(plan.name)
    if state.last_status is None:
        return Findings()
    check_args = plan.name, check_names.REJECTED_ROWS, check_names.COMPLETENESS
    return Findings(
        [CheckResult.of_counts(*check_args, expected=0, found=state.last_failed_rows)]
    )


def build_run_level_checks(checks: Sequence[CheckResult], table_count: int) -> Findings:
    """Check the total row counts and the ratio of tables whose row counts match."""
    row_count_checks = [
        check for check in checks if check.check_name == check_names.ROW_COUNT
    ]
    total_rows_check = CheckResult.of_counts(
        check_names.RUN_SCOPE,
        check_names.TOTAL_ROW_COUNT,
        check_names.COMPLETENESS,
        expected=sum(int(check.source_value) for check in row_count_checks),
        found=sum(int(check.target_value) for check in row_count_checks),
    )
    match_count = sum(check.status == PASS for check in row_count_checks)
    match_ratio_check = CheckResult(
        check_names.RUN_SCOPE,
        check_names.MATCH_RATIO,
        check_names.TABLE_SCOPE,
        check_names.COMPLETENESS,
        source_value=f"{match_count}/{table_count}",
        target_value="1.00",
        status=status_of(match_count == table_count),
    )
    return Findings([total_rows_check, match_ratio_check])


def validation_results(warehouse: Warehouse) -> DataFrame:
    """Return one row per check from all validation reports, with its table and run status."""
    reports_df = warehouse.reports("validations", _VALIDATION_SCHEMA)
    return reports_df.select("run_id", F.inline("checks"), "run_status")


def run_quick_validation(
    warehouse: Warehouse,
    plans: Sequence[TablePlan],
    read_source: TableReader,
    read_target: TableReader,
) -> DataFrame:
    """Run row count, null and duplicate checks; write and return the report, one row per table."""
    run = Run()

    def validate_table(plan: TablePlan) -> dict[str, object]:
        target_df = read_target(plan)
        pair = build_expected_pair(plan, read_source(plan), target_df)
        return {
            "run_id": run.id,
            "table_name": plan.name,
            **load_gate(pair).first().asDict(),
            "target_columns": len(target_df.columns),
            "target_types": dict(target_df.dtypes),
        }

    warehouse.write_report(
        "gates", run.stamp, run_concurrently(warehouse.spark, validate_table, plans)
    )
    return warehouse.reports("gates", _GATE_SCHEMA).filter(F.col("run_id") == run.id)


def _check_missing_columns(plan: TablePlan, pair: TablePair) -> Findings:
    compared_columns = {name.lower() for name in pair.columns}
    missing_columns = [
        name for name in plan.target_columns if name.lower() not in compared_columns
    ]
    return Findings(
        [_missing_column_result(plan, name) for name in missing_columns],
        [
            f"{plan.name}.{name} could not be checked: the target lacks it"
            for name in missing_columns
        ],
    )


def _missing_column_result(plan: TablePlan, column_name: str) -> CheckResult:
    check_name = check_names.WARNINGS
    category = check_names.COMPLETENESS
    return CheckResult(plan.name, check_name, column_name, category, None, None, FAIL)


def _write_validation(warehouse: Warehouse, run: Run, findings: Findings) -> None:
    failed_tables = {check.table_name for check in findings.failures}
    report = {
        "run_id": run.id,
        "run_status": status_of(findings.passed),
        "mismatched_tables": findings.mismatched_tables,
        "warnings": findings.warnings,
        "checks": [
            {
                **asdict(check),
                "table_status": status_of(check.table_name not in failed_tables),
            }
            for check in findings.checks
        ],
    }
    warehouse.write_report("validations", run.stamp, [report])
