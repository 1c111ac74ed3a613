"""Derive the control table, incremental deltas and duration models from load history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftproof.functions.logic import (
    first_matching_label,
    holds,
    null_to_zero,
    pass_or_fail,
    build_struct,
)
from shiftproof.functions.numbers import finite_or_null
from shiftproof.functions.text import normalize_identifier
from shiftproof.operators.keyed import lookup
from shiftproof.operators.run_reports import explode_report_entries
from shiftproof.statuses import FAILED, PARTIAL, SKIPPED_NO_DELTA, SUCCEEDED, SUCCESS

_TABLE_KEY = ["schema_name", "source_table"]


def replay_control_table(reports: DataFrame) -> DataFrame:
    """Return each table's watermark, status and counters after all reported copies.

    A completed copy resets the counters, while a failed copy only increments the failure count.
    The result therefore depends on a table's last completed copy and the number of failures since,
    so the history can be aggregated without sorting.
    """
    copies = (
        explode_report_entries(
            reports, "table_metrics", "schema_name", "started_at", "run_id", "load_mode"
        )
        .withColumn("source_table", normalize_identifier("source_table"))
        .filter(F.col("source_table").isNotNull())
        .withColumn("turn", F.struct("started_at", "run_id", "entry_no"))
    )
    is_completed = F.col("error_text").isNull()
    copy_order = F.col("turn")
    counters = build_struct(
        turn=copy_order,
        mode=F.col("load_mode"),
        loaded=null_to_zero("rows_written") + null_to_zero("rows_updated"),
        rejected=null_to_zero("failed_rows"),
    )
    table_states = copies.groupBy(_TABLE_KEY).agg(
        F.max(F.when(is_completed, counters)).alias("last"),
        F.max_by(
            "max_scn", F.when(is_completed & (F.col("max_scn") > 0), copy_order)
        ).alias("mark"),
        F.min_by("load_mode", copy_order).alias("first_mode"),
    )
    last_completed = F.col("last")
    failure_count = null_to_zero("breaks")
    recent_failures = (
        lookup(copies.filter(~is_completed), table_states, _TABLE_KEY)
        .filter(~holds(copy_order < last_completed["turn"]))
        .groupBy(_TABLE_KEY)
        .agg(F.count("*").alias("breaks"))
    )
    failed_rows = null_to_zero(last_completed["rejected"]) + failure_count
    status_conditions = {FAILED: failure_count > 0, SUCCESS: failed_rows == 0}
    return table_states.join(recent_failures, _TABLE_KEY, "left").select(
        *_TABLE_KEY,
        last_completed["turn"]["started_at"].alias("last_success_at"),
        F.coalesce(last_completed["mode"], "first_mode").alias("last_mode"),
        last_completed["loaded"].alias("last_row_count"),
        F.when(last_completed.isNotNull(), null_to_zero("mark")).alias("last_scn"),
        failed_rows.alias("last_failed_rows"),
        first_matching_label(status_conditions, PARTIAL).alias("last_status"),
        pass_or_fail(failed_rows == 0).alias("rejected_rows_check"),
    )


def compute_daily_watermarks(
    changes: DataFrame, watermark_col: str, arrival_col: str, initial_watermark: str
) -> DataFrame:
    """Return the row count and the pre- and post-load watermarks for each arrival date.

    Each load advances the watermark to the highest value seen, so it is a running maximum.
    The unpartitioned window processes only one row per calendar day.
    """
    daily_stats = changes.groupBy(
        F.col(arrival_col).cast("date").alias("run_date")
    ).agg(F.count("*").alias("landed_rows"), F.max(watermark_col).alias("greatest"))
    prior_days_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_value = F.lit(initial_watermark).cast(
        changes.schema[watermark_col].dataType
    )
    return (
        daily_stats.withColumn(
            "previous_mark",
            F.greatest(initial_value, F.max("greatest").over(prior_days_window)),
        )
        .withColumn("new_mark", F.greatest("previous_mark", "greatest"))
        .drop("greatest")
    )


def daily_deltas(
    changes: DataFrame, watermarks: DataFrame, watermark_col: str, arrival_col: str
) -> DataFrame:
    """Return the changes copied by each daily load, tagged with its `run_date`.

    Watermarks never decrease, so a row at or below the watermark on arrival is never loaded.
    """
    dated_changes = changes.withColumn("run_date", F.col(arrival_col).cast("date"))
    joined = lookup(
        dated_changes,
        watermarks.select("run_date", "previous_mark"),
        ["run_date"],
        "inner",
    )
    return joined.filter(F.col(watermark_col) > F.col("previous_mark")).drop(
        "previous_mark"
    )


def summarize_daily_loads(watermarks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each daily load's watermarks and its counts of copied and missed late rows."""
    delta_count = null_to_zero("count")
    return watermarks.join(
        deltas.groupBy("run_date").count(), "run_date", "left"
    ).select(
        "run_date",
        "previous_mark",
        "new_mark",
        delta_count.alias("delta_rows"),
        (F.col("landed_rows") - delta_count).alias("missed_rows"),
        F.when(delta_count > 0, SUCCEEDED).otherwise(SKIPPED_NO_DELTA).alias("status"),
    )


def fit_copy_duration_models(reports: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on rows read per load mode, using completed copies.

    The coefficients are null until the mode has copies with two distinct row counts.
    """
    rows_read = F.col("rows_read")
    duration_sec = F.col("duration_sec")
    has_distinct_sizes = F.min(rows_read) < F.max(rows_read)
    return (
        explode_report_entries(reports, "table_metrics", "load_mode")
        .filter(
            F.col("error_text").isNull()
            & rows_read.isNotNull()
            & (finite_or_null(duration_sec) > 0)
        )
        .groupBy("load_mode")
        .agg(
            F.count("*").alias("samples"),
            F.when(has_distinct_sizes, F.regr_intercept(duration_sec, rows_read)).alias(
                "fixed_sec"
            ),
            F.when(has_distinct_sizes, F.regr_slope(duration_sec, rows_read)).alias(
                "sec_per_row"
            ),
        )
        .withColumn(
            "million_rows_sec", F.col("fixed_sec") + F.col("sec_per_row") * 1_000_000
        )
    )
