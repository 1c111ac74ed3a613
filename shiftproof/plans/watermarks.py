"""Watermark handling for incremental loads: bootstrapping, filtering and delta summaries."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.text import column_named
from shiftproof.operators.load_history import (
    daily_deltas,
    compute_daily_watermarks,
    summarize_daily_loads,
)
from shiftproof.operators.salting import clustered
from shiftproof.plans.spec import TablePlan
from shiftproof.scratch import materialize
from shiftproof.sources.control import ControlTable
from shiftproof.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

MIN_TIMESTAMP_WATERMARK = "1900-01-01 00:00:00"


@dataclass(frozen=True)
class InitialWatermark:
    """Exclusive lower bound for the next load. A `mark` of None means a full load."""

    mark: str | None
    bootstrapped: bool = False


def filter_after_watermark(
    source: DataFrame, watermark_col: str, watermark: str | None
) -> DataFrame:
    """Return the rows strictly after the watermark, or all rows if it is None.

    The predicate is pushed down to the scan. Databases apply it directly, and Parquet uses it to
    skip older files unless the watermark is a timestamp without a time zone.
    """
    if watermark is None:
        return source
    return source.filter(
        column_named(watermark_col) > _cast_watermark(watermark, source, watermark_col)
    )


def filter_up_to_watermark(
    source: DataFrame, watermark_col: str, watermark: str | None
) -> DataFrame:
    """Return the rows whose watermark column is null or at or before the watermark.

    These are the rows that a later `filter_after_watermark` will not pick up.
    """
    column = column_named(watermark_col)
    return source.filter(
        column.isNull() | (column <= _cast_watermark(watermark, source, watermark_col))
    )


def bootstrap_watermark(
    control: ControlTable, plan: TablePlan, source: DataFrame, target: DataFrame | None
) -> InitialWatermark:
    """Determine the initial watermark for a target that may have been populated externally.

    If the target has rows but no stored watermark, it is assumed to be up to date and the source's
    maximum watermark is stored. Any changes the target has already missed will then never be
    loaded, so loads never do this automatically.
    """
    stored_watermark = control.state(plan.name).last_mark
    if stored_watermark is not None:
        return InitialWatermark(stored_watermark)
    if target is None or target.isEmpty():
        control.update(plan.name)
        return InitialWatermark(None)
    (watermark,) = source.agg(
        F.max(column_named(plan.mark_column)).cast("string")
    ).first()
    control.update(plan.name, last_mark=watermark)
    log.warning(
        "%s has rows but no watermark; changes up to %s will not load",
        plan.name,
        watermark,
    )
    return InitialWatermark(watermark, bootstrapped=True)


def summarize_pending_delta(
    source: DataFrame, watermark_col: str, watermark: str | None
) -> DataFrame:
    """Return one row with the current watermark, pending row count and next watermark."""
    column = column_named(watermark_col)
    start = _cast_watermark(watermark, source, watermark_col)
    return filter_after_watermark(source, watermark_col, watermark).agg(
        start.alias("start_mark"),
        F.count("*").alias("delta_rows"),
        F.coalesce(F.max(column), start).alias("new_mark"),
    )


def replay_daily_loads(
    warehouse: Warehouse,
    table_name: str,
    changes: DataFrame,
    watermark_col: str,
    arrival_col: str,
    change_id: str | None = None,
) -> DataFrame:
    """Replay end-of-day incremental loads on a timestamp watermark in a single batch.

    Writes the daily deltas partitioned by run date and stores the final watermark. Returns one
    summary row per run, including the late-arriving rows that fell behind the watermark and were
    never loaded. If `change_id` is given, rows that share it are duplicates and count once.
    """
    arrivals = (
        changes.select(change_id, watermark_col, arrival_col).distinct()
        if change_id
        else changes
    )
    watermarks = materialize(
        compute_daily_watermarks(
            arrivals, watermark_col, arrival_col, MIN_TIMESTAMP_WATERMARK
        )
    )
    deltas = daily_deltas(changes, watermarks, watermark_col, arrival_col)
    path = warehouse.path(f"deltas/{table_name}/{Run().stamp}")
    clustered_df = clustered(
        deltas.distinct() if change_id else deltas, ["run_date"], sketched=deltas
    )
    clustered_df.write.partitionBy("run_date").parquet(path)
    (last_watermark,) = watermarks.agg(F.max("new_mark").cast("string")).first()
    warehouse.control.update(
        table_name, last_mark=last_watermark or MIN_TIMESTAMP_WATERMARK
    )
    return summarize_daily_loads(
        watermarks, warehouse.spark.read.schema(deltas.schema).parquet(path)
    )


def _cast_watermark(
    watermark: str | None, source: DataFrame, watermark_col: str
) -> Column:
    return F.lit(watermark).cast(
        source.select(column_named(watermark_col)).schema[0].dataType
    )
