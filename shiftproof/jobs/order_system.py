"""Migration plans for the order system's customers, employees and orders tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shiftproof.operators.mapping import ColumnMapping
from shiftproof.operators.pairs import TablePair
from shiftproof.plans.spec import TablePlan
from shiftproof.sources.folder import find_table, read_table, table_path
from shiftproof.sources.interfaces import ForeignKey
from shiftproof.sources.warehouse import Warehouse, new_warehouse

# The source's system change number (SCN) and timestamp as of the last target load.
LAST_LOAD_SCN = "9000000000"
LAST_LOAD_TIME = "2025-03-01 00:00:00"

CUSTOMERS = TablePlan(
    name="customers",
    source="src_customers",
    columns=[
        ColumnMapping("customer_id"),
        ColumnMapping("customer_name"),
        ColumnMapping("email"),
        ColumnMapping("city"),
        ColumnMapping("created_date"),
    ],
    keys=["customer_id"],
)

EMPLOYEES = TablePlan(
    name="employees",
    source="src_employees",
    columns=[
        ColumnMapping("employee_id"),
        ColumnMapping("first_name"),
        ColumnMapping("last_name"),
        ColumnMapping("email"),
        ColumnMapping("phone_number"),
        ColumnMapping("hire_date"),
        ColumnMapping("job_code"),
        ColumnMapping("salary"),
        ColumnMapping("commission_pct"),
        ColumnMapping("manager_id"),
        ColumnMapping("department_id"),
        ColumnMapping("review_score"),
        ColumnMapping("annual_bonus"),
        ColumnMapping("notice_seconds"),
        ColumnMapping("badge"),
        ColumnMapping("resume_text"),
    ],
    keys=["employee_id"],
    foreign_keys=[ForeignKey(["manager_id"], parent="employees")],
)

ORDERS = TablePlan(
    name="orders",
    source="src_orders",
    columns=[
        ColumnMapping("order_id"),
        ColumnMapping("customer_id"),
        ColumnMapping("product_id"),
        ColumnMapping("order_date"),
        ColumnMapping("quantity"),
        ColumnMapping("total_amount", data_type="decimal(10,2)"),
        ColumnMapping("order_status"),
        ColumnMapping("notes", max_length=200),
        ColumnMapping("last_modified"),
    ],
    keys=["order_id"],
    foreign_keys=[ForeignKey(["customer_id"], parent="customers")],
    mark_column="row_scn",
)

# Same target as ORDERS, but reads from the order change log instead of the source table.
ORDER_CHANGES = replace(ORDERS, source="order_deltas", arrival_order=["change_id"])


class OrderSystem:
    """Access to the order system's source and target tables, stored in a single directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._read = cache(partial(read_table, spark, data_dir))

    def source(self, plan: TablePlan) -> DataFrame:
        """Read the plan's source table."""
        return self._read(plan.source)

    def target(self, plan: TablePlan) -> DataFrame:
        """Read the plan's target table as of the last load."""
        return self._read(target_name(plan))

    def find_target(self, plan: TablePlan) -> DataFrame | None:
        """Read the plan's target table, or return None if it does not exist."""
        return find_table(self.spark, self.data_dir, target_name(plan))

    def pair(self, plan: TablePlan) -> TablePair:
        """Return the plan's source and target tables as a `TablePair` for comparison."""
        return TablePair.of(self.source(plan), self.target(plan), plan.keys)

    def rehearsal(self, purpose: str, plans: Sequence[TablePlan]) -> Warehouse:
        """Clone the plans' targets into a new warehouse so loads do not modify the originals."""
        warehouse = new_warehouse(self.spark, purpose)
        for plan in plans:
            warehouse.table(plan.name).clone(
                table_path(self.data_dir, target_name(plan))
            )
        return warehouse


def target_name(plan: TablePlan) -> str:
    """Return the name of the plan's target table in the data directory."""
    return f"tgt_{plan.name}"
