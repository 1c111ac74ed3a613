"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

_MAX_SKETCH_TASKS = 4_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it launches no tasks."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each one's key in `dfs`."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single scan and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("_records")).select(F.inline("_records"))


def collect_as_literal(scalar_df: DataFrame) -> Column | None:
    """Collect a single-value DataFrame as a typed literal, or return None if the value is null.

    Unlike a subquery, a literal enables file skipping and predicate pushdown to a database.
    """
    data_type = scalar_df.schema[0].dataType
    # Collect TIMESTAMP_NTZ as a string to avoid conversion through the driver's local time zone.
    collect_type = (
        StringType() if isinstance(data_type, TimestampNTZType) else data_type
    )
    (value,) = scalar_df.toDF("value").select(F.col("value").cast(collect_type)).first()
    return None if value is None else F.lit(value).cast(data_type)


def select_without_inlining(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions without letting Spark inline them into downstream filters."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each task sends its sketch or top-k list to a single merge task. With one task per file of a
    very large table, these partial results alone would total hundreds of gigabytes.
    """
    return df.coalesce(_MAX_SKETCH_TASKS)
