"""Source table profiling and compatibility checks against the target types."""

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shiftproof.operators import profile
from shiftproof.operators.redaction import redact
from shiftproof.operators.shapes import union_with_labels
from shiftproof.operators.type_fit import narrowest_types, numeric_fit, type_risks
from shiftproof.sources.folder import read_table

Columns = TypeVar("Columns")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, populated and exact distinct counts for every source column."""
    tables = ("src_customers", "src_employees", "src_orders")
    counts = {
        name: profile.compute_column_counts(read_table(spark, data_dir, name))
        for name in tables
    }
    return union_with_labels("table_name", counts)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, sum and mean of numeric measures, ignoring NaN and infinite values."""
    numeric_columns = {
        "src_orders": ["quantity", "total_amount"],
        "src_employees": ["salary", "commission_pct", "review_score", "notice_seconds"],
    }
    return _profile_tables(spark, data_dir, profile.numeric_summary, numeric_columns)


def string_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare string lengths with the target limits and count values that would be truncated."""
    max_lengths = {
        "src_customers": {"customer_name": 50, "email": 100, "city": 50, "phone": 20},
        "src_orders": {"order_status": 10, "notes": 200},
        "src_employees": {"resume_text": 4000},
    }
    return _profile_tables(spark, data_dir, profile.text_lengths, max_lengths)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles of the large text columns to help size the target columns."""
    text_columns = {
        "src_orders": ["notes"],
        "src_employees": ["resume_text"],
        "code_objects": ["code_text"],
    }
    return _profile_tables(
        spark, data_dir, profile.length_quantiles, text_columns
    ).drop("table_name")


def numeric_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that overflow the target precision or would be rounded at the target scale."""
    precision_and_scale = {
        "src_orders": {
            "total_amount": (10, 2),
            "quantity": (4, 0),
            "order_id": (10, 0),
        },
        "src_employees": {"salary": (8, 2), "commission_pct": (1, 1)},
    }
    return _profile_tables(spark, data_dir, numeric_fit, precision_and_scale)


def type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest target type for loosely typed columns from their values."""
    columns = {
        "src_customers": "credit_limit birth_date is_active loyalty_points postal_code".split(),
        "src_orders": ["quantity", "total_amount"],
    }
    return _profile_tables(spark, data_dir, narrowest_types, columns).drop("table_name")


def type_risk_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each declared target type's risk as Low, Medium or High from the data, with a reason."""
    target_types = {
        "src_orders": {
            "order_id": "INT",
            "quantity": "INT",
            "total_amount": "DECIMAL(10,2)",
            "notes": "NVARCHAR(200)",
            "order_date": "DATETIME2(0)",
            "last_modified": "DATETIME2(0)",
        },
        "src_customers": {
            "credit_limit": "DECIMAL(10,2)",
            "loyalty_points": "SMALLINT",
        },
        "src_employees": {"salary": "INT"},
    }
    return _profile_tables(spark, data_dir, type_risks, target_types).drop("table_name")


def redacted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact employee contact details and the PII in their resume text."""
    employees_df = read_table(spark, data_dir, "src_employees")
    export_df = employees_df.select(
        "employee_id", "email", "phone_number", "job_code", "resume_text"
    )
    return redact(
        export_df,
        hidden_columns=["email", "phone_number"],
        text_columns=["resume_text"],
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profiler: Callable[[DataFrame, Columns], DataFrame],
    columns_by_table: Mapping[str, Columns],
) -> DataFrame:
    profiles = {
        name: profiler(read_table(spark, data_dir, name), columns)
        for name, columns in columns_by_table.items()
    }
    return union_with_labels("table_name", profiles)
