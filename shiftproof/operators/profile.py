"""Column profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.cleaning import nullify_non_finite
from shiftproof.functions.logic import (
    all_of,
    null_to_zero,
    pass_or_fail,
    build_struct,
    sum_where,
)
from shiftproof.functions.numbers import mean, wide_sum
from shiftproof.functions.text import column_named
from shiftproof.operators.shapes import aggregate_to_rows, coalesce_for_sketching

# 2^16 HyperLogLog buckets give distinct counts a standard error of 0.4%.
_SKETCH_BITS = 16
# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000


def compute_column_counts(rows: DataFrame) -> DataFrame:
    """Compute row, null, non-null and exact distinct counts for every column in one shuffle."""
    unpivoted_df = _unpivot_by_type(rows)
    is_null = all_of(F.isnull(slot) for slot in unpivoted_df.columns[1:])
    value_counts_df = (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .agg(F.count("*").alias("cells"))
        .select("column_no", "cells", is_null.alias("is_null"))
    )
    column_index_df = rows.sparkSession.range(len(rows.columns), numPartitions=1).toDF(
        "column_no"
    )
    return (
        value_counts_df.unionByName(column_index_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            null_to_zero(F.sum("cells")).alias("total_rows"),
            sum_where(F.col("is_null"), F.col("cells")).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
        .select(
            F.get(F.lit(rows.columns), F.col("column_no").cast("int")).alias(
                "column_name"
            ),
            "total_rows",
            "null_count",
            (F.col("total_rows") - F.col("null_count")).alias("filled_count"),
            "distinct_count",
            (F.col("distinct_count") == F.col("total_rows")).alias("is_unique"),
        )
    )


def estimated_distinct_counts(rows: DataFrame) -> DataFrame:
    """Compute non-null and approximate distinct counts per column without shuffling values."""

    def build_estimate(name: str) -> Column:
        value = column_named(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        distinct_count = F.hll_sketch_estimate(sketch)
        return build_struct(
            column_name=name, filled=F.count(value), distinct=distinct_count
        )

    return aggregate_to_rows(
        coalesce_for_sketching(rows), map(build_estimate, rows.columns)
    )


def count_nulls_and_empty_strings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and empty strings in each of the given string columns."""

    def build_counts(name: str) -> Column:
        value = column_named(name)
        return build_struct(
            column_name=name,
            nulls=F.count_if(value.isNull()),
            empty=F.count_if(value == ""),
        )

    return aggregate_to_rows(rows, map(build_counts, columns))


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the min, max, sum and mean of finite values, and count non-finite values."""

    def build_summary(name: str) -> Column:
        data_type = rows.schema[name].dataType
        finite = nullify_non_finite(column_named(name), data_type)
        return build_struct(
            column_name=name,
            value_count=F.count(finite),
            non_finite_count=F.count(column_named(name)) - F.count(finite),
            min_value=F.min(finite).cast("double"),
            max_value=F.max(finite).cast("double"),
            sum_value=wide_sum(finite, data_type).cast("double"),
            avg_value=mean(finite, data_type),
        )

    return aggregate_to_rows(rows, map(build_summary, columns))


def text_lengths(rows: DataFrame, defined_lengths: Mapping[str, int]) -> DataFrame:
    """Check string lengths against the target's declared lengths, ignoring trailing spaces."""

    def build_length_stats(name: str, defined_length: int) -> Column:
        length = F.length(F.rtrim(column_named(name)))
        truncated_count = F.count_if(length > defined_length)
        return build_struct(
            column_name=name,
            defined_length=defined_length,
            min_length=F.min(length),
            max_length=F.max(length),
            avg_length=F.avg(length),
            truncated_rows=truncated_count,
            status=pass_or_fail(truncated_count == 0),
        )

    return aggregate_to_rows(
        rows, [build_length_stats(*item) for item in defined_lengths.items()]
    )


def length_quantiles(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate string length percentiles, with the exact count and max length."""
    fractions = [percent / 100 for percent in percents]

    def build_quantile(name: str, index: int) -> Column:
        length = F.length(column_named(name))
        return build_struct(
            column_name=name,
            pct=percents[index],
            value_count=F.count(length),
            max_length=F.max(length),
            length_at_pct=F.percentile_approx(length, fractions, _QUANTILE_ACCURACY)[
                index
            ],
        )

    indices = range(len(percents))
    quantiles = [build_quantile(name, index) for name in columns for index in indices]
    return aggregate_to_rows(coalesce_for_sketching(rows), quantiles)


def _unpivot_by_type(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its `column_no` and its value in the slot for its type.

    Using one slot column per data type, not per input column, keeps the size linear in table width.
    The structs are built as SQL strings because wide tables would need thousands of JVM calls.
    """
    types = [field.dataType for field in rows.schema]

    def build_struct_sql(index: int) -> str:
        values = dict.fromkeys(types, "NULL") | {types[index]: f"value_{index}"}
        slots = [
            f"{value} AS slot_{slot}" for slot, value in enumerate(values.values())
        ]
        return f"struct({index} AS column_no, {', '.join(slots)})"

    indices = range(len(types))
    renamed_df = rows.toDF(*[f"value_{index}" for index in indices])
    return renamed_df.selectExpr(
        f"inline(array({', '.join(map(build_struct_sql, indices))}))"
    )
