"""Source-to-target validation jobs for the order system.

Unless a job states otherwise, numbers are compared by value without rounding, strings are compared
exactly except for trailing spaces, equality is null-safe, and duplicate rows count individually.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.functions.conversion import date_problem
from shiftproof.functions.json_text import is_json_document
from shiftproof.jobs.order_system import (
    CUSTOMERS,
    EMPLOYEES,
    ORDERS,
    OrderSystem,
    target_name,
)
from shiftproof.operators import differences, integrity, reconcile
from shiftproof.operators.check_names import RUN_SCOPE
from shiftproof.operators.integrity import Rule
from shiftproof.operators.keyed import lookup
from shiftproof.operators.plan_states import ALLOWED_TRANSITIONS
from shiftproof.operators.shapes import union_with_labels
from shiftproof.plans.repair import reload_mismatched
from shiftproof.plans.spec import TableReader
from shiftproof.plans.validation import (
    run_quick_validation,
    reconcile_tables,
    validation_results,
)
from shiftproof.sources.folder import read_table
from shiftproof.sources.key_ranges import DEFAULT_WIDTH
from shiftproof.sources.warehouse import new_warehouse


def reconcile_table_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and target orders using all count, key, checksum and column checks."""
    system = OrderSystem(spark, data_dir)
    warehouse = new_warehouse(spark, "reconciliation")
    reconcile_tables(warehouse, [ORDERS], system.source, system.target)
    return (
        validation_results(warehouse)
        .filter(F.col("table_name") != RUN_SCOPE)
        .select(
            "check_name",
            "column_name",
            "category",
            "source_value",
            "target_value",
            "status",
        )
    )


def reconcile_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts, keys and checksums for all table pairs, with run totals and a verdict."""
    system = OrderSystem(spark, data_dir)
    warehouse = new_warehouse(spark, "reconciliation")
    reconcile_tables(
        warehouse, [ORDERS, CUSTOMERS], system.source, system.target, per_column=False
    )
    return validation_results(warehouse).drop("run_id", "column_name", "category")


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quick post-load checks on each table: row counts, null counts and duplicate keys."""
    system = OrderSystem(spark, data_dir)
    warehouse = new_warehouse(spark, "load-gate")
    report = run_quick_validation(
        warehouse, [ORDERS, CUSTOMERS], system.source, system.target
    )
    return report.drop("run_id", "target_types")


def rerun_mismatched_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the targets that differ from their source and report remaining mismatches."""
    system = OrderSystem(spark, data_dir)
    plans = [ORDERS, CUSTOMERS]
    return reload_mismatched(
        system.rehearsal("repair", plans), plans, system.source
    ).drop("run_id")


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a platform-independent content checksum for each source and target table."""
    checksums = {}
    for plan in (ORDERS, CUSTOMERS):
        for table_name in (plan.source, target_name(plan)):
            df = read_table(spark, data_dir, table_name).select(plan.target_columns)
            checksums[table_name] = reconcile.compute_portable_checksum(df)
    return union_with_labels("table_name", checksums)


def key_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums by order ID range to narrow down mismatches."""
    pair = OrderSystem(spark, data_dir).pair(ORDERS)
    return reconcile.compare_range_checksums(pair, "order_id", DEFAULT_WIDTH)


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, extra, changed and duplicate orders, with the columns that differ."""
    return differences.key_differences(OrderSystem(spark, data_dir).pair(ORDERS))


def column_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order value mismatches by column and cause. Trailing spaces are significant here."""
    system = OrderSystem(spark, data_dir)
    causes = differences.count_mismatch_causes(
        system.source(ORDERS), system.target(ORDERS), "order_id"
    )
    return causes.withColumnRenamed("example_key", "example_order_id")


def sample_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a reproducible random sample of 1,000 source orders with the target."""
    return differences.compare_sample(
        OrderSystem(spark, data_dir).pair(ORDERS), size=1000
    )


def first_rows_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check a load by comparing the ten lowest order IDs in the source and target."""
    return differences.compare_first_keys(
        OrderSystem(spark, data_dir).pair(ORDERS), count=10
    )


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate target order IDs, classified as exact duplicates or conflicting versions."""
    orders = read_table(spark, data_dir, "tgt_orders").drop("load_batch")
    return integrity.find_duplicate_keys(orders, ORDERS.keys)


def composite_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether order key and line number form a valid composite merge key for line items."""
    line_items = read_table(spark, data_dir, "lineitem")
    return integrity.compute_key_statistics(line_items, ["l_orderkey", "l_linenumber"])


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows for each foreign key."""
    system = OrderSystem(spark, data_dir)
    employees = system.source(EMPLOYEES)

    def summarize_orphaned_orders(reader: TableReader) -> DataFrame:
        return integrity.summarize_orphans(
            reader(ORDERS), ["customer_id"], reader(CUSTOMERS)
        )

    summaries = {
        "source_order_customer": summarize_orphaned_orders(system.source),
        "target_order_customer": summarize_orphaned_orders(system.target),
        "employee_manager": integrity.summarize_orphans(
            employees, ["manager_id"], employees, EMPLOYEES.keys
        ),
    }
    return union_with_labels("foreign_key", summaries)


def orphaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List target orders with no matching customer and whether that customer is in the source."""
    system = OrderSystem(spark, data_dir)
    join_keys = ["customer_id"]
    orders = system.target(ORDERS).select("order_id", "customer_id", "load_batch")
    orphans = integrity.orphan_rows(orders, join_keys, system.target(CUSTOMERS))
    source_customers = system.source(CUSTOMERS).select(
        *join_keys, F.lit(True).alias("customer_in_source")
    )
    return lookup(orphans, source_customers, join_keys).fillna(
        False, "customer_in_source"
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the target orders and the audit log."""
    rules_by_table = {
        "tgt_orders": [
            Rule.not_null("order_id"),
            Rule.not_null("customer_id"),
            Rule.not_null("product_id"),
            Rule("quantity_positive", F.col("quantity") > 0),
            Rule("modified_after_order", F.col("last_modified") >= F.col("order_date")),
        ],
        "audit_log": [
            Rule("status_allowed", F.col("new_status").isin(*ALLOWED_TRANSITIONS)),
            Rule(
                "plan_is_json",
                is_json_document(F.col("details")),
                covers=F.col("action_name") == "PLAN_SAVED",
            ),
        ],
    }
    violation_counts = {
        table_name: integrity.count_rule_violations(
            read_table(spark, data_dir, table_name), rules
        )
        for table_name, rules in rules_by_table.items()
    }
    return union_with_labels("table_name", violation_counts).select(
        "rule_name", "table_name", "checked_rows", "violations", "status"
    )


def range_tolerance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare min, max and mean of source and target orders, exactly and with a 1% tolerance."""
    return reconcile.compute_range_deviations(
        OrderSystem(spark, data_dir).pair(ORDERS),
        columns=["quantity", "total_amount", "order_date"],
        tolerances={"passed_exact": 0, "passed_one_pct": 1},
    )


def empty_versus_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string columns where a load converted empty strings to nulls, or vice versa."""
    system = OrderSystem(spark, data_dir)
    swaps = {
        plan.name: reconcile.detect_null_empty_swaps(system.pair(plan))
        for plan in (ORDERS, CUSTOMERS)
    }
    return union_with_labels("table_name", swaps)


def approx_distinct_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all order columns for cardinality changes using approximate distinct counts."""
    return reconcile.compare_approx_cardinality(
        OrderSystem(spark, data_dir).pair(ORDERS)
    )


def out_of_range_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer birth dates that the target date type cannot represent, with the reason."""
    return (
        read_table(spark, data_dir, CUSTOMERS.source)
        .select(
            "customer_id",
            "birth_date",
            date_problem(F.col("birth_date")).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )
