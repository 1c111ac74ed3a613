"""Sliding-window aggregations of the service log for alerting, in batch or streaming mode.

By default there is no watermark: late rows always count, so a stream keeps state for every window
and for the id of every row that passes the filter. Setting `watermark_delay`, such as '1 day',
bounds that state: older state is evicted and rows that arrive later than the delay are dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shiftproof.functions.numbers import finite_or_null
from shiftproof.functions.times import as_instant, as_utc_time
from shiftproof.operators.service_log import JOB_RUNS
from shiftproof.statuses import BROKE_OFF

WINDOW_KEY = ["resource_name", "window_start"]


def aggregate_failure_windows(
    log: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Count failed job runs per resource in five-minute windows that slide every minute."""
    failed_runs = log.filter(
        (F.col("category") == JOB_RUNS) & (F.col("status") == BROKE_OFF)
    )
    aggregates = {"failed_runs": F.count("*"), "last_failure_at": F.max("logged_at")}
    return _aggregate_sliding_windows(
        _deduplicate_events(failed_runs, watermark_delay),
        "5 minutes",
        "1 minute",
        aggregates,
    )


def aggregate_capacity_windows(
    log: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Average utilization per resource in fifteen-minute windows that slide every five minutes."""
    value = F.col("metric_value")
    is_capacity = (F.col("category") == "Metrics") & (
        F.col("subject_name") == "capacity_percent"
    )
    readings = log.filter(is_capacity & finite_or_null(value).isNotNull())
    # A decimal average is independent of arrival order, which matters at an alert threshold.
    # Fall back to floating point only for windows with a reading that overflows the decimal type.
    decimal_value = value.try_cast("decimal(26,16)")
    all_fit_decimal = F.count(decimal_value) == F.count("*")
    mean = F.when(all_fit_decimal, F.avg(decimal_value).cast("double")).otherwise(
        F.avg(value)
    )
    aggregates = {"readings": F.count("*"), "avg_percent": mean}
    return _aggregate_sliding_windows(
        _deduplicate_events(readings, watermark_delay),
        "15 minutes",
        "5 minutes",
        aggregates,
    )


def _deduplicate_events(log: DataFrame, watermark_delay: str | None) -> DataFrame:
    events = _deduplicate_before_shuffle(
        log.select("log_id", "resource_name", "logged_at", "metric_value")
    )
    events = events.withColumn("event_time", as_instant(F.col("logged_at")))
    if watermark_delay:
        events = events.withWatermark("event_time", watermark_delay)
    return events.dropDuplicates(["log_id", "event_time"])


def _deduplicate_before_shuffle(log: DataFrame) -> DataFrame:
    """Deduplicate a stream within each Arrow batch to reduce shuffle skew.

    Streaming deduplication runs only after the shuffle, so one task would get all copies of a row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["log_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return log.mapInArrow(deduplicate_batches, log.schema) if log.isStreaming else log


def _aggregate_sliding_windows(
    events: DataFrame,
    window_duration: str,
    slide_duration: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    return (
        events.groupBy(
            "resource_name", F.window("event_time", window_duration, slide_duration)
        )
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(
            "resource_name",
            as_utc_time(F.col("window.start"), TimestampType()).alias("window_start"),
            as_utc_time(F.col("window.end"), TimestampType()).alias("window_end"),
            *aggregates,
        )
    )
