"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(spark, function, data_type, values):
    """Apply a column function to each value and return the results in input order."""
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(function(F.col("value"))))]


def collect_rows(frame):
    """Collect a DataFrame's rows as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_rows_equal(frame, expected):
    """Assert that rows and duplicate counts match in any order, comparing floats with a tolerance."""
    actual = Counter(collect_rows(frame))
    expected = Counter(map(tuple, expected))
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    for row in list(unexpected):
        matching_row = next(
            (candidate for candidate in missing if _rows_match(row, candidate)), None
        )
        if matching_row is not None:
            unexpected.remove(row)
            missing.remove(matching_row)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def run_sql(folder, statement):
    """Run a DuckDB query over a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def execute(database, *statements):
    """Execute SQL statements in a single transaction."""
    with database.transaction() as transaction:
        for statement in statements:
            transaction.execute(statement)


def inject_failure(df, column, value):
    """Return a DataFrame that raises an error when `column` is evaluated and equals `value`."""
    error_expr = F.when(F.col(column) == value, F.raise_error("lost the source"))
    return df.withColumn(column, error_expr.otherwise(F.col(column)))


def initial_plan(frame):
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(frame):
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return initial_plan(frame).partition("== Initial Plan ==")[0]


def scanned_rows(frame):
    """Run the query and count the rows its file scans output after pruning and data skipping."""

    def count_scan_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scan_rows(node.plan())
        return sum(
            count_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    frame.collect()
    return count_scan_rows(frame._jdf.queryExecution().executedPlan())


def _rows_match(row, other):
    return len(row) == len(other) and all(map(_values_match, row, other))


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
