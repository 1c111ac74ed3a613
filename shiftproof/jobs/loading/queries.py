"""Load jobs for the order system. Each job runs against its own copy of the target tables.

The target orders table stores amounts as decimal(10,2) and limits notes to 200 characters. Amounts
are rounded to the target scale. Orders that still exceed either limit are rejected and quarantined.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.functions.cleaning import (
    exact_number_text,
    interval_text,
    oversize_number,
)
from shiftproof.functions.logic import pass_or_fail
from shiftproof.functions.numbers import finite_or_null
from shiftproof.jobs.order_system import (
    CUSTOMERS,
    EMPLOYEES,
    LAST_LOAD_SCN,
    LAST_LOAD_TIME,
    ORDER_CHANGES,
    ORDERS,
    OrderSystem,
)
from shiftproof.operators.mapping import (
    BAD_COLUMNS,
    ColumnMapping,
    apply_mapping,
    find_invalid_columns,
)
from shiftproof.operators.merge import INSERTED
from shiftproof.operators.shapes import union_with_labels, union_all
from shiftproof.plans.from_mappings import build_plans_from_mappings
from shiftproof.plans.loading import read_load_reports, load_table
from shiftproof.plans.migration import migrate
from shiftproof.plans.precheck import dry_run
from shiftproof.plans.recovery import recover_rejected
from shiftproof.plans.run_report import run_reports, summarize_table_outcomes
from shiftproof.plans.spec import LoadMode, MigrationPlan
from shiftproof.plans.staging import load_via_staging, append_or_quarantine
from shiftproof.plans.watermarks import (
    bootstrap_watermark,
    summarize_pending_delta,
    replay_daily_loads,
)
from shiftproof.scratch import materialize
from shiftproof.session import run_concurrently
from shiftproof.sources.folder import Folder, read_table
from shiftproof.sources.key_ranges import copy_in_ranges
from shiftproof.sources.warehouse import new_warehouse

_TYPED_CUSTOMER_COLUMNS = [
    ColumnMapping("customer_id"),
    ColumnMapping("customer_name", target="full_name"),
    ColumnMapping("credit_limit", data_type="decimal(10,2)"),
    ColumnMapping("birth_date", target="born_on", data_type="date"),
    ColumnMapping("is_active", data_type="boolean"),
    ColumnMapping("loyalty_points", target="points", data_type="int"),
    # Casting a postal code to int would drop its leading zeros.
    ColumnMapping("postal_code", data_type="int", approved=False),
]

# Approved mappings for a subset of the order system's columns, keyed by table. Each tuple is
# (source_column, source_type, target_column, target_type, is_nullable).
_MINIMAL_MAPPINGS = {
    "customers": [
        ("customer_id", "NUMBER(18)", "customer_id", "BIGINT", "N"),
        ("customer_name", "VARCHAR2(4000)", "full_name", "NVARCHAR(50)", "Y"),
        ("email", "CLOB", "email", "NVARCHAR(MAX)", "N"),
    ],
    "orders": [
        ("order_id", "NUMBER(18)", "order_id", "BIGINT", "N"),
        ("quantity", "NUMBER(10)", "quantity", "SMALLINT", "N"),
        ("total_amount", "NUMBER(18,4)", "total_amount", "DECIMAL(10,2)", "Y"),
    ],
    "employees": [
        ("employee_id", "NUMBER(18)", "employee_id", "BIGINT", "N"),
        ("review_score", "BINARY_DOUBLE", "review_score", "FLOAT", "Y"),
        ("annual_bonus", "NUMBER", "annual_bonus", "FLOAT", "Y"),
        ("notice_seconds", "INTERVAL DAY TO SECOND", "notice_text", "VARCHAR(50)", "Y"),
    ],
}
_MAPPING_COLUMNS = """
    mapping_id schema_name source_table target_table source_column source_type target_column
    target_type is_nullable approved
""".split()


def migrate_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate customers, employees and orders to empty targets, validate and report per table."""
    warehouse = new_warehouse(spark, "migration")
    plan = MigrationPlan(
        "order_system", [CUSTOMERS, EMPLOYEES, ORDERS], LoadMode.TRUNCATE_RELOAD
    )
    migrate(warehouse, plan, OrderSystem(spark, data_dir).source)
    return summarize_table_outcomes(run_reports(warehouse)).drop("run_id")


def mapping_driven_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and validate using approved mappings, returning both loaded and rejected rows."""
    warehouse = new_warehouse(spark, "mapped-migration")
    source = Folder(spark, data_dir)
    table_plans = build_plans_from_mappings(
        _build_minimal_mappings(spark),
        "order_system",
        key_of=lambda name: source.read(name).columns[:1],
    )
    plan = MigrationPlan("order_system", table_plans, LoadMode.TRUNCATE_RELOAD)
    mismatched_tables = migrate(warehouse, plan, source).findings.mismatched_tables

    def read_loaded_and_rejected(name: str) -> DataFrame:
        (key_mapping,) = next(
            table for table in table_plans if table.name == name
        ).key_mappings
        loaded_df = (
            warehouse.table(name).read().withColumnRenamed(key_mapping.name, "row_key")
        )
        loaded_df = loaded_df.select(
            "row_key", F.lit("").alias(BAD_COLUMNS), *loaded_df.drop("row_key").columns
        )
        if rejected_df := warehouse.quarantined(name):
            rejected_df = rejected_df.select(
                F.col(key_mapping.source).alias("row_key"), BAD_COLUMNS
            )
            return union_all([loaded_df, rejected_df])
        return loaded_df

    dfs_by_table = {name: read_loaded_and_rejected(name) for name in _MINIMAL_MAPPINGS}
    result_df = union_with_labels("table_name", dfs_by_table)
    return result_df.withColumn(
        "validation", pass_or_fail(~F.col("table_name").isin(mismatched_tables))
    )


def pre_migration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the migration: report source and target counts, expected rejects and a batch size."""
    system = OrderSystem(spark, data_dir)
    return dry_run([CUSTOMERS, ORDERS, EMPLOYEES], system.source, system.find_target)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target orders unless the source is empty, and return the target."""
    system = OrderSystem(spark, data_dir)
    warehouse = system.rehearsal("full-load", [ORDERS])
    load_table(warehouse, ORDERS, system.source(ORDERS), LoadMode.FULL)
    return warehouse.table(ORDERS.name).read()


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first valid version of each order not yet in the target, and return the target."""
    system = OrderSystem(spark, data_dir)
    warehouse = system.rehearsal("append-load", [ORDERS])
    load_table(warehouse, ORDER_CHANGES, system.source(ORDER_CHANGES), LoadMode.APPEND)
    return warehouse.table(ORDERS.name).read_with_actions()


def upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source orders, preserving target-only columns, and return the target."""
    system = OrderSystem(spark, data_dir)
    warehouse = system.rehearsal("upsert-load", [ORDERS])
    load_table(warehouse, ORDERS, system.source(ORDERS), LoadMode.UPSERT)
    return warehouse.table(ORDERS.name).read_with_actions()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order changes after the stored SCN, and return the target with the new watermark."""
    system = OrderSystem(spark, data_dir)
    warehouse = system.rehearsal("incremental-load", [ORDERS])
    warehouse.control.update(ORDERS.name, last_mark=LAST_LOAD_SCN)
    load_table(
        warehouse, ORDER_CHANGES, system.source(ORDER_CHANGES), LoadMode.INCREMENTAL
    )
    new_watermark = F.lit(warehouse.control.state(ORDERS.name).last_mark).cast("long")
    return (
        warehouse.table(ORDERS.name)
        .read_with_actions()
        .withColumn("new_watermark", new_watermark)
    )


def delta_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders modified since the last run in insert and upsert modes; return both targets."""
    system = OrderSystem(spark, data_dir)
    plan = replace(ORDERS, mark_column="last_modified")
    modes = {"insert": LoadMode.INCREMENTAL_APPEND, "upsert": LoadMode.INCREMENTAL}

    def run_load(mode: LoadMode) -> DataFrame:
        warehouse = system.rehearsal("delta-window-load", [plan])
        warehouse.control.update(plan.name, last_mark=LAST_LOAD_TIME)
        load_table(warehouse, plan, system.source(plan), mode)
        return warehouse.table(plan.name).read()

    target_dfs = run_concurrently(spark, run_load, modes.values())
    return union_with_labels("write_action", dict(zip(modes, target_dfs)))


def daily_delta_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly watermark loads, reporting copied and missed late-arriving rows per run."""
    changes_df = read_table(spark, data_dir, ORDER_CHANGES.source)
    warehouse = new_warehouse(spark, "daily-deltas")
    return replay_daily_loads(
        warehouse,
        ORDERS.name,
        changes_df,
        "last_modified",
        "landed_at",
        change_id="change_id",
    )


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all order changes, adding `sales_channel` to the schema, and return the target."""
    system = OrderSystem(spark, data_dir)
    warehouse = system.rehearsal("schema-evolution", [ORDERS])
    column_mappings = [*ORDERS.columns, ColumnMapping("sales_channel")]
    plan = replace(ORDER_CHANGES, columns=column_mappings, keys=[])
    load_table(
        warehouse, plan, materialize(system.source(plan).distinct()), LoadMode.APPEND
    )
    origin = F.when(F.col("origin") == INSERTED, "appended").otherwise("existing")
    return (
        warehouse.table(plan.name)
        .read_with_actions("origin")
        .withColumn("origin", origin)
    )


def load_mode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders in each of the four main modes and compare row counts and throughput."""
    system = OrderSystem(spark, data_dir)

    def run_load(mode: LoadMode) -> DataFrame:
        warehouse = system.rehearsal("load-modes", [ORDERS])
        warehouse.control.update(ORDERS.name, last_mark=LAST_LOAD_SCN)
        load_table(warehouse, ORDERS, system.source(ORDERS), mode)
        return read_load_reports(warehouse)

    modes = [
        LoadMode.APPEND,
        LoadMode.TRUNCATE_RELOAD,
        LoadMode.UPSERT,
        LoadMode.INCREMENTAL,
    ]
    loaded_rows = F.col("rows_written") + F.col("rows_updated")
    return union_all(run_concurrently(spark, run_load, modes)).select(
        "load_mode",
        "rows_read",
        "rows_written",
        "rows_updated",
        "duplicates_skipped",
        "failed_rows",
        "target_rows",
        "status",
        "duration_sec",
        (loaded_rows / F.col("duration_sec")).alias("rows_per_sec"),
    )


def watermark_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the starting watermark with and without a stored watermark or a populated target."""
    system = OrderSystem(spark, data_dir)
    source_df = system.source(ORDERS)
    populated_target_df = system.target(ORDERS)

    def run_scenario(
        target_df: DataFrame | None, stored_watermark: str | None = None
    ) -> DataFrame:
        control = new_warehouse(spark, "bootstrap").control
        if stored_watermark:
            control.update(ORDERS.name, last_mark=stored_watermark)
        start_point = bootstrap_watermark(control, ORDERS, source_df, target_df)
        return summarize_pending_delta(
            source_df, ORDERS.mark_column, start_point.mark or "0"
        ).select(
            F.lit(start_point.bootstrapped).alias("bootstrapped"),
            F.col("start_mark").alias("start_scn"),
            "delta_rows",
            F.col("new_mark").alias("new_scn"),
        )

    scenarios = {
        "filled_no_mark": run_scenario(populated_target_df),
        "empty_no_mark": run_scenario(target_df=None),
        "filled_with_mark": run_scenario(populated_target_df, LAST_LOAD_SCN),
    }
    return union_with_labels("scenario", scenarios)


def range_partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the target orders by key range, including null keys, and summarize each partition."""
    path = new_warehouse(spark, "ranged-copy").path("orders_by_range")
    return copy_in_ranges(
        read_table(spark, data_dir, "tgt_orders"), path, "order_id"
    ).ranges()


def staged_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers losslessly through delimited staging files, and return the target."""
    warehouse = new_warehouse(spark, "staged-load")
    load_via_staging(
        warehouse, CUSTOMERS.name, read_table(spark, data_dir, CUSTOMERS.source)
    )
    return warehouse.table(CUSTOMERS.name).read()


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split order changes into valid and rejected rows, and return the quarantined rows."""
    warehouse = new_warehouse(spark, "quarantine")
    append_or_quarantine(
        warehouse, ORDER_CHANGES, read_table(spark, data_dir, ORDER_CHANGES.source)
    )
    return warehouse.quarantined(ORDERS.name).select(
        "table_name", "change_id", "order_id", "total_amount", "notes", "bad_columns"
    )


def recover_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, widen target columns to fit rejected rows and reload those from quarantine."""
    warehouse = new_warehouse(spark, "recovery")
    load_report = load_table(
        warehouse, ORDERS, Folder(spark, data_dir), LoadMode.TRUNCATE_RELOAD
    )
    recovery = recover_rejected(warehouse, ORDERS, load_report)
    if recovery.missing_rows:
        raise RuntimeError(
            f"{recovery.missing_rows} of {load_report.rows_read} orders are still missing"
        )
    orders_df = warehouse.table(ORDERS.name).read_with_actions("row_origin")
    is_recovered = (F.col("row_origin") == INSERTED) & F.lit(
        load_report.failed_rows > 0
    )
    max_lengths = {column.name: column.max_length for column in recovery.plan.columns}
    return orders_df.withColumns(
        {
            "total_amount": F.col("total_amount").cast("decimal(18,2)"),
            "row_origin": F.when(is_recovered, "recovered").otherwise("first_load"),
            "notes_length": F.lit(max_lengths["notes"]),
            "amount_precision": F.lit(
                orders_df.schema["total_amount"].dataType.precision
            ),
        }
    )


def apply_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast customer string columns to their target types, listing the failed columns per row."""
    customers_df = read_table(spark, data_dir, CUSTOMERS.source)
    failed_columns = find_invalid_columns(customers_df, _TYPED_CUSTOMER_COLUMNS).alias(
        "failed_columns"
    )
    return apply_mapping(customers_df, _TYPED_CUSTOMER_COLUMNS, failed_columns)


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize employees' non-finite scores, oversized bonuses, intervals and binary badges."""
    bonus = F.col("annual_bonus")
    return read_table(spark, data_dir, EMPLOYEES.source).select(
        "employee_id",
        finite_or_null(F.col("review_score")).alias("review_score"),
        exact_number_text(bonus).alias("bonus_exact"),
        oversize_number(bonus).alias("bonus_float"),
        interval_text(F.col("notice_seconds")).alias("notice_text"),
        F.lower(F.hex("badge")).alias("badge_hex"),
    )


def _build_minimal_mappings(spark: SparkSession) -> DataFrame:
    mappings = [
        (f"src_{name}", name, *spec)
        for name, specs in _MINIMAL_MAPPINGS.items()
        for spec in specs
    ]
    rows = [
        (mapping_id, "order_system", *mapping, True)
        for mapping_id, mapping in enumerate(mappings)
    ]
    return spark.createDataFrame(rows, _MAPPING_COLUMNS)
