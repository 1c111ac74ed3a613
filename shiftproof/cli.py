"""Command-line interface to plan, run and validate a migration, or run a built-in job."""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.functions.logic import PASS
from shiftproof.functions.naming import CONVENTIONS
from shiftproof.jobs import discover_jobs
from shiftproof.operators.differences import key_differences, filter_mismatched_buckets
from shiftproof.operators.failure_guidance import get_guidance
from shiftproof.plans.drafting import (
    NamingRules,
    draft_table_plans,
    resolve_table_names,
    infer_primary_key,
)
from shiftproof.plans.from_mappings import build_plans_from_mappings
from shiftproof.plans.migration import migrate
from shiftproof.plans.precheck import dry_run
from shiftproof.plans.repair import reload_mismatched
from shiftproof.plans.run_report import run_reports, summarize_table_outcomes
from shiftproof.plans.spec import LoadMode, MigrationPlan, TablePlan
from shiftproof.plans.validation import (
    Findings,
    build_expected_pair,
    reconcile_tables,
    status_of,
)
from shiftproof.plans.watermarks import bootstrap_watermark
from shiftproof.session import build_session
from shiftproof.sources.folder import Folder
from shiftproof.sources.interfaces import Source
from shiftproof.sources.jdbc import Database
from shiftproof.sources.warehouse import Run, Warehouse

_SOURCE_HELP = (
    "a folder of Parquet tables, or a database's connection file ending in .json"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a target fails validation, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shiftproof", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], int]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_command_with_plan(
        name: str, handler: Callable[[Namespace], int]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "plan", type=Path, help="the migration plan, a JSON file"
        )
        subparser.add_argument("--source", required=True, help=_SOURCE_HELP)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of targets and reports"
        )
        subparser.add_argument(
            "--target", type=Path, help="the target database's connection file"
        )
        return subparser

    plan_parser = add_command("plan", _run_plan)
    plan_parser.add_argument("name", help="what reports will call this set of tables")
    plan_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    plan_parser.add_argument(
        "--tables", nargs="+", help="the tables to move; by default all"
    )
    plan_parser.add_argument("--exclude", nargs="+", default=[], metavar="TABLE.COLUMN")
    plan_parser.add_argument("--naming", choices=CONVENTIONS, default="preserve")
    plan_parser.add_argument(
        "--prefix", default="", help="put before every target table's name"
    )
    plan_parser.add_argument(
        "--mappings", help="a Parquet table of reviewed mappings to follow instead"
    )
    plan_parser.add_argument(
        "--mode", choices=list(map(str, LoadMode)), default=LoadMode.APPEND
    )

    add_command_with_plan("check", _run_check)
    migrate_parser = add_command_with_plan("migrate", _run_migrate)
    migrate_parser.add_argument(
        "--resume", action="store_true", help="skip finished tables"
    )
    migrate_parser.add_argument(
        "--bootstrap",
        action="store_true",
        help="take filled targets without a mark to be current",
    )
    add_command_with_plan("validate", _run_validate)
    add_command_with_plan("diff", _run_diff)
    add_command_with_plan("repair", _run_repair)
    add_command("status", _show_status).add_argument("--warehouse", required=True)

    add_command("jobs", _list_jobs)
    job_parser = add_command("run", _run_job)
    job_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    job_parser.add_argument("--source", required=True, help="the folder of tables")
    job_parser.add_argument(
        "--output", help="a new folder for the result; otherwise show its first rows"
    )
    return parser


def _run_plan(options: Namespace) -> int:
    """Print a plan for review, from a source's tables and keys or from approved mappings."""
    spark = build_session()
    build_table_plans = (
        _plan_tables_from_mappings if options.mappings else _discover_tables
    )
    tables = build_table_plans(spark, _open_source(spark, options.source), options)
    plan = MigrationPlan(options.name, tables, LoadMode(options.mode))
    print(json.dumps(plan.to_json(), indent=2, ensure_ascii=False))
    return 0


def _discover_tables(
    spark: SparkSession, source: Source, options: Namespace
) -> list[TablePlan]:
    table_names = (
        resolve_table_names(source, options.tables)
        if options.tables
        else source.table_names()
    )
    if not table_names:
        raise SystemExit(f"Found no table to move in {options.source}")
    naming_rules = NamingRules(options.naming, options.prefix)
    return draft_table_plans(spark, source, table_names, naming_rules, options.exclude)


def _plan_tables_from_mappings(
    spark: SparkSession, source: Source, options: Namespace
) -> list[TablePlan]:
    def get_primary_key(table: str) -> list[str]:
        return source.primary_key(table) or infer_primary_key(source.read(table))

    try:
        return build_plans_from_mappings(
            spark.read.parquet(options.mappings), options.name, get_primary_key
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _run_check(options: Namespace) -> int:
    """Count source and target rows and predict rejected rows without writing anything."""
    context = _Sides.of(options)
    context.show(dry_run(context.plan.tables, context.open_source, context.find_target))
    return 0


def _run_migrate(options: Namespace) -> int:
    """Load all tables of a plan, validate them and write a run report."""
    context = _Sides.of(options)
    for table in context.plan.tables:
        if options.bootstrap and table.mark_column:
            source_df = context.open_source(table)
            target_df = context.find_target(table)
            bootstrap_watermark(context.warehouse.control, table, source_df, target_df)
    result = migrate(context.warehouse, context.plan, context.source, options.resume)
    report_df = run_reports(context.warehouse).filter(F.col("run_id") == result.run.id)
    context.show(summarize_table_outcomes(report_df))
    return _get_exit_code(result.findings)


def _run_validate(options: Namespace) -> int:
    """Reconcile every target with its source, column by column."""
    context = _Sides.of(options)
    tables = context.plan.tables
    return _get_exit_code(
        reconcile_tables(
            context.warehouse, tables, context.open_source, context.open_target
        )
    )


def _run_diff(options: Namespace) -> int:
    """Write the missing, extra, changed and duplicate keys of every table that has a key."""
    context = _Sides.of(options)
    run = Run()
    has_differences = False
    for table in context.plan.tables:
        if not table.keys:
            print(f"{table.name}: not compared, as it has no key")
            continue
        pair = build_expected_pair(
            table, context.open_source(table), context.open_target(table)
        )
        path = context.warehouse.path(f"differences/{table.name}/{run.stamp}")
        key_differences(filter_mismatched_buckets(pair)).write.parquet(path)
        diff_counts = (
            context.warehouse.spark.read.parquet(path)
            .groupBy("diff_type")
            .count()
            .collect()
        )
        summary = ", ".join(
            f"{count} {diff_type}" for diff_type, count in sorted(diff_counts)
        )
        print(
            f"{table.name}: {summary}; see {path}"
            if summary
            else f"{table.name}: no differences"
        )
        has_differences |= bool(summary)
    return int(has_differences)


def _run_repair(options: Namespace) -> int:
    """Reload the targets that differ from their source, then revalidate them."""
    context = _Sides.of(options)
    report_df = reload_mismatched(
        context.warehouse, context.plan.tables, context.open_source
    )
    post_repair_df = report_df.filter(F.col("stage") == "after").drop("stage")
    context.show(post_repair_df)
    return 0 if post_repair_df.filter(F.col("status") != PASS).isEmpty() else 1


def _show_status(options: Namespace) -> int:
    """Show each table's watermark and last load status."""
    control_df = Warehouse(build_session(), options.warehouse).control.read()
    control_df.orderBy("table_name").show(control_df.count(), truncate=False)
    return 0


def _list_jobs(_options: Namespace) -> int:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:26} {job.__doc__.splitlines()[0]}")
    return 0


def _run_job(options: Namespace) -> int:
    """Run a built-in job."""
    result_df = discover_jobs()[options.job](build_session(), options.source)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


@dataclass(frozen=True)
class _Sides:
    """The migration plan, source and warehouse specified on the command line."""

    plan: MigrationPlan
    source: Source
    warehouse: Warehouse

    @classmethod
    def of(cls, options: Namespace) -> "_Sides":
        with _open_json(options.plan) as plan_json:
            plan = MigrationPlan.from_json(plan_json)
            plan.require_complete()
        spark = build_session()
        target = options.target and _open_database(spark, options.target)
        warehouse = Warehouse(spark, options.warehouse, target)
        return cls(plan, _open_source(spark, options.source), warehouse)

    def open_source(self, table: TablePlan) -> DataFrame:
        return table.source_in(self.source)

    def open_target(self, table: TablePlan) -> DataFrame:
        return table.target_in(self.warehouse).read()

    def find_target(self, table: TablePlan) -> DataFrame | None:
        return (
            self.open_target(table)
            if table.target_in(self.warehouse).exists()
            else None
        )

    def show(self, summary_df: DataFrame) -> None:
        summary_df.drop("run_id").orderBy("table_name").show(
            len(self.plan.tables), truncate=False
        )


def _open_source(spark: SparkSession, location: str) -> Source:
    return (
        _open_database(spark, Path(location))
        if location.endswith(".json")
        else Folder(spark, location)
    )


def _open_database(spark: SparkSession, connection_file: Path) -> Database:
    """Create a Database from a connection file.

    Environment variables in connection properties are expanded, so secrets can stay out of the file.
    """
    with _open_json(connection_file) as config:
        raw_properties = config.pop("properties", {})
        properties = {
            name: Template(value).substitute(os.environ)
            for name, value in raw_properties.items()
        }
        return Database(spark, properties=properties, **config)


@contextmanager
def _open_json(path: Path) -> Iterator[Any]:
    try:
        yield json.loads(path.read_text(encoding="utf-8"))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise SystemExit(f"{path} is not usable: {error!r}") from error


def _get_exit_code(findings: Findings) -> int:
    for check in findings.failures:
        print(
            f"{check.table_name}.{check.column_name}: {check.check_name} failed",
            f"(expected {check.source_value}, found {check.target_value})",
        )
    for name in dict.fromkeys(check.check_name for check in findings.failures):
        print(f"{name}: {get_guidance(name)}")
    for warning in findings.warnings:
        print(f"Warning: {warning}")
    print(f"Verdict: {status_of(findings.passed)}")
    return 0 if findings.passed else 1
