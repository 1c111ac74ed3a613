"""Skew-tolerant window calculations over groups of any size.

A window partitioned by group sorts each group in a single task. These operators instead split the
rows into balanced range partitions, so a large group spans many of them. They apply the window
within each partition and then add the carry-over from the group's preceding partitions. `order`
must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftproof.functions.logic import null_to_zero
from shiftproof.operators.keyed import lookup
from shiftproof.operators.salting import salted_lookup
from shiftproof.scratch import materialize

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"
_POSITION = "_position"
_CARRY_OVER = "_carried"


def top_rows(
    df: DataFrame, order: Order, limit: int, output_col: str = "place"
) -> DataFrame:
    """Return the first `limit` rows, numbered from 1. Only those rows reach the global window."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn(output_col, row_number)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if `group_cols` is empty."""
    if not group_cols:
        return _with_global_row_number(df, order, output_col)
    preceding_counts = with_preceding_total(df, group_cols, order, F.lit(1), output_col)
    return preceding_counts.withColumn(output_col, F.col(output_col) + 1)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group by `value_col` descending, nulls last. Ties share a rank and leave gaps."""
    tie_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    preceding_counts = with_preceding_total(
        tie_counts,
        group_cols,
        [F.desc_nulls_last(value_col)],
        F.col("_ties"),
        output_col,
    )
    ranks = preceding_counts.select(
        *group_cols, value_col, (F.col(output_col) + 1).alias(output_col)
    )
    return salted_lookup(df, ranks, [*group_cols, value_col], nulls_match=True)


def with_preceding_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `amount` over the group's preceding rows, or 0 for its first row."""
    partitioned = _range_partition(df, group_cols, order)
    totals = partitioned.groupBy(_PARTITION_ID, *group_cols).agg(
        F.sum(amount).alias(_CARRY_OVER)
    )
    carry_over = totals.withColumn(
        _CARRY_OVER,
        F.sum(_CARRY_OVER).over(
            _preceding_rows_frame(_cross_partition_window(group_cols))
        ),
    )
    local_total = F.sum(amount).over(
        _preceding_rows_frame(_within_partition_window(group_cols))
    )
    return _apply_carry_over(
        partitioned,
        carry_over,
        group_cols,
        output_col,
        null_to_zero(_CARRY_OVER) + null_to_zero(local_total),
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `value_col` from the group's previous row (lag), or null for its first row."""
    partitioned = _range_partition(df, group_cols, order)
    last_values = partitioned.groupBy(_PARTITION_ID, *group_cols).agg(
        F.max_by(value_col, _POSITION).alias(_CARRY_OVER)
    )
    carry_over = last_values.withColumn(
        _CARRY_OVER, F.lag(_CARRY_OVER).over(_cross_partition_window(group_cols))
    )
    is_first_in_partition = (
        F.row_number().over(_within_partition_window(group_cols)) == 1
    )
    local_lag = F.lag(value_col).over(_within_partition_window(group_cols))
    previous = F.when(is_first_in_partition, F.col(_CARRY_OVER)).otherwise(local_lag)
    return _apply_carry_over(partitioned, carry_over, group_cols, output_col, previous)


def _with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Number all rows by adding an offset to each partition's consecutive positions."""
    partitioned = _range_partition(df, [], order)
    partition_stats = partitioned.groupBy(_PARTITION_ID).agg(
        F.count("*").alias("rows"), F.min(_POSITION).alias("first")
    )
    preceding_count = null_to_zero(
        F.sum("rows").over(_preceding_rows_frame(_cross_partition_window([])))
    )
    offsets = partition_stats.select(
        _PARTITION_ID, (preceding_count + 1 - F.col("first")).alias(_CARRY_OVER)
    )
    return _apply_carry_over(
        partitioned, offsets, [], output_col, F.col(_POSITION) + F.col(_CARRY_OVER)
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    # Range boundaries are sampled. Materialize to keep them stable across reads and retries.
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    position_cols = {
        _PARTITION_ID: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _apply_carry_over(
    partitioned: DataFrame,
    carry_over: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    result: Column,
) -> DataFrame:
    # Only one group can cross each boundary, so at most one row per partition is broadcast.
    broadcast_carry_over = F.broadcast(
        carry_over.filter(F.col(_CARRY_OVER).isNotNull())
    )
    joined = lookup(
        partitioned,
        broadcast_carry_over,
        [_PARTITION_ID, *group_cols],
        nulls_match=True,
    )
    return joined.withColumn(output_col, result).drop(
        _PARTITION_ID, _POSITION, _CARRY_OVER
    )


def _within_partition_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_PARTITION_ID, *group_cols).orderBy(_POSITION)


def _cross_partition_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_cols).orderBy(_PARTITION_ID)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
