"""Migration run reports: table metrics, check results and warnings."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import PASS, first_matching_label, pass_or_fail
from shiftproof.operators import check_names
from shiftproof.operators.run_reports import RUN_REPORT_SCHEMA, explode_report_entries
from shiftproof.plans.loading import LoadResult
from shiftproof.plans.spec import MigrationPlan
from shiftproof.plans.validation import Findings
from shiftproof.sources.warehouse import Run, Warehouse, utc_now
from shiftproof.statuses import FAILED, PARTIAL, SUCCESS

_REPORT_KIND = "runs"


def write_run_report(
    warehouse: Warehouse,
    plan: MigrationPlan,
    run: Run,
    load_results: Sequence[LoadResult],
    findings: Findings,
) -> None:
    """Write the run report. Both metrics and checks identify tables by their source name."""
    source_by_target = {table.name: table.source for table in plan.tables}
    metrics = [
        {
            **asdict(result),
            "source_table": source_by_target[result.table_name],
            "target_table": result.table_name,
            "max_scn": int(result.new_mark) if (result.new_mark or "").isdigit() else 0,
        }
        for result in load_results
    ]
    checks = [
        {
            **asdict(check),
            "table_name": source_by_target.get(check.table_name, check.table_name),
        }
        for check in findings.checks
    ]
    report = {
        "run_id": run.id,
        "plan_id": plan.plan_id,
        "schema_name": plan.schema_name,
        "load_mode": plan.load_mode,
        "started_at": run.started_at.isoformat(),
        "completed_at": utc_now().isoformat(),
        "table_metrics": metrics,
        "check_results": checks,
        "warning_texts": findings.warnings,
    }
    warehouse.write_report(_REPORT_KIND, run.stamp, [report])


def run_reports(warehouse: Warehouse) -> DataFrame:
    """Read all migration run reports with the schema that `operators.run_reports` expects."""
    return warehouse.reports(_REPORT_KIND, RUN_REPORT_SCHEMA)


def summarize_table_outcomes(reports_df: DataFrame) -> DataFrame:
    """Return row counts, load status and validation status for each run and loaded table."""

    def get_check_value(check_name: str) -> Column:
        return F.max(
            F.when(
                F.col("check_name") == check_name, F.col("target_value").cast("long")
            )
        )

    checks_df = (
        explode_report_entries(reports_df, "check_results", "run_id")
        .groupBy("run_id", F.col("table_name").alias("source_table"))
        .agg(
            get_check_value(check_names.CHANGED_ROWS).alias("changed_rows"),
            get_check_value(check_names.ORPHAN_ROWS).alias("orphan_rows"),
            F.bool_and(F.col("status") == PASS).alias("passed"),
        )
    )
    status_conditions = {
        FAILED: F.col("error_text").isNotNull(),
        PARTIAL: F.col("failed_rows") > 0,
    }
    return (
        explode_report_entries(reports_df, "table_metrics", "run_id")
        .join(checks_df, ["run_id", "source_table"], "left")
        .select(
            "run_id",
            F.col("target_table").alias("table_name"),
            "rows_read",
            "rows_written",
            "failed_rows",
            "changed_rows",
            "orphan_rows",
            first_matching_label(status_conditions, SUCCESS).alias("load_status"),
            pass_or_fail(F.col("passed") & ~status_conditions[FAILED]).alias(
                "validation"
            ),
        )
    )
