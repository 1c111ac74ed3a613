"""Order system reporting views and procedures, each computed for all parameter values at once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftproof.functions.logic import null_to_zero
from shiftproof.operators.ordering import top_rows, with_rank, with_row_number
from shiftproof.operators.salting import salted_lookup
from shiftproof.sources.folder import read_table

_DEPARTMENT_KEY = ["department_id"]


def department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee count, salary aggregates and a one-line summary per department."""
    summary_line = F.concat(
        F.lit("Dept "),
        F.col("department_id").cast("string"),
        F.format_string(" has %d employee(s), total salary ", "employee_count"),
        null_to_zero("total_salary").cast("string"),
    )
    return _aggregate_by_department(_read_employees(spark, data_dir)).withColumn(
        "summary_line", summary_line
    )


def employee_department_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary within each department and join the department aggregates."""
    employees = _read_employees(spark, data_dir).filter(
        F.col("department_id").isNotNull()
    )
    department_stats = _aggregate_by_department(employees)
    ranked = with_rank(employees, _DEPARTMENT_KEY, "salary", "dept_salary_rank")
    return salted_lookup(
        ranked, department_stats, _DEPARTMENT_KEY, sketched=employees
    ).select(
        "employee_id",
        *_employee_display_columns(),
        "dept_salary_rank",
        *department_stats.drop(*_DEPARTMENT_KEY).columns
    )


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid employees with their department salary rank.

    Ranking after the limit is exact, since anyone paid more than a top-ten employee is also in
    the top ten.
    """
    employees = _read_employees(spark, data_dir).filter(F.col("salary").isNotNull())
    rank = F.rank().over(Window.partitionBy(_DEPARTMENT_KEY).orderBy(F.desc("salary")))
    return top_rows(employees, [F.desc("salary"), "employee_id"], 10).select(
        "employee_id",
        "place",
        *_employee_display_columns(),
        rank.cast("long").alias("dept_salary_rank")
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's line items with product details, numbering orders newest first."""
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderkey").alias("order_id"),
        F.col("o_orderdate").alias("order_date"),
    )
    line_items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").alias("quantity"),
    )
    products = read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_retailprice").alias("price"),
    )
    matched_items = salted_lookup(line_items, products, ["product_id"], "inner")
    matched_orders = orders.filter(F.col("customer_id").isNotNull()).join(
        matched_items.select("order_id").distinct(), "order_id", "left_semi"
    )
    newest_first = [F.desc_nulls_last("order_date"), "order_id"]
    numbered_orders = with_row_number(
        matched_orders, ["customer_id"], newest_first, "order_no"
    )
    return salted_lookup(
        matched_items, numbered_orders, ["order_id"], "inner", sketched=line_items
    ).select(
        "customer_id",
        F.col("order_no").cast("int"),
        "order_id",
        "order_date",
        "quantity",
        "product_name",
        "price",
    )


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, "src_employees")
    return employees.select(
        "employee_id", "first_name", "last_name", "department_id", "salary"
    )


def _aggregate_by_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy(_DEPARTMENT_KEY).agg(
        F.count("*").alias("employee_count"),
        F.sum("salary").alias("total_salary"),
        F.try_divide(F.sum("salary").cast("double"), F.count("salary")).alias(
            "avg_salary"
        ),
        F.max("salary").alias("max_salary"),
    )


def _employee_display_columns() -> list[Column]:
    first_name = F.coalesce("first_name", F.lit("UNKNOWN"))
    return [
        F.concat_ws(" ", first_name, "last_name").alias("full_name"),
        F.col("department_id"),
        F.format_number("salary", 2).alias("salary_label"),
    ]
