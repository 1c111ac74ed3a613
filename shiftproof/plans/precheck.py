"""Migration dry run: read the sources and targets without writing anything."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftproof.functions.logic import lookup_by_threshold
from shiftproof.operators.mapping import is_loadable
from shiftproof.operators.shapes import union_with_labels, union_all
from shiftproof.plans.spec import TableReader, TablePlan

# Recommended insert batch size, keyed by the minimum total row count at which it applies.
_BATCH_SIZES = {10_000_000: 50_000, 1_000_000: 20_000, 0: 5_000}


def dry_run(
    plans: Sequence[TablePlan],
    read_source: TableReader,
    find_target: Callable[[TablePlan], DataFrame | None],
) -> DataFrame:
    """Return source, target and expected reject counts per table, with run-level recommendations.

    `find_target` returns None for a missing target, which is reported and sets `ready` to false.
    """
    counts_by_table = {}
    for plan in plans:
        plan.require_complete()
        counts_by_table[plan.name] = _counts(plan, read_source(plan), find_target(plan))
    summary_df = (
        union_with_labels("table_name", counts_by_table)
        .groupBy("table_name")
        .agg(
            F.max("source_rows").alias("source_rows"),
            F.max("target_rows").isNotNull().alias("target_exists"),
            F.max("target_rows").alias("target_rows"),
            F.max("would_reject").alias("would_reject"),
        )
    )
    global_window = Window.partitionBy()
    total_rows = F.sum("source_rows").over(global_window)
    return summary_df.withColumns(
        {
            "estimated_rows": total_rows,
            "batch_size": lookup_by_threshold(total_rows, _BATCH_SIZES),
            "ready": F.bool_and("target_exists").over(global_window),
        }
    )


def _counts(plan: TablePlan, source: DataFrame, target: DataFrame | None) -> DataFrame:
    source_counts_df = source.agg(
        F.count("*").alias("source_rows"),
        F.count_if(~is_loadable(source, plan.columns)).alias("would_reject"),
        F.lit(None).cast("long").alias("target_rows"),
    )
    if target is None:
        return source_counts_df
    return union_all([source_counts_df, target.agg(F.count("*").alias("target_rows"))])
