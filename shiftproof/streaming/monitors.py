"""Maintain alert and plan state tables from streaming logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftproof.operators.alerts import (
    WINDOW_KEY,
    aggregate_capacity_windows,
    aggregate_failure_windows,
)
from shiftproof.operators.plan_states import get_current_states
from shiftproof.sources.file_table import FileTable
from shiftproof.streaming.sinks import upsert_aggregate


def alert_on_failures(
    log: DataFrame, alerts: FileTable, checkpoint: str, lateness: str | None = None
) -> DataStreamWriter:
    """Upsert an alert for each resource and five-minute window in which a load job failed."""
    return upsert_aggregate(
        aggregate_failure_windows(log, lateness), alerts, WINDOW_KEY, checkpoint
    )


def alert_on_capacity(
    log: DataFrame,
    alerts: FileTable,
    checkpoint: str,
    limit_percent: float = 90,
    lateness: str | None = None,
) -> DataStreamWriter:
    """Upsert an alert for each resource and window whose average utilisation exceeds the limit.

    The alert is deleted if late data brings the average back within the limit.
    """
    is_overloaded = F.col("avg_percent") > limit_percent
    return upsert_aggregate(
        aggregate_capacity_windows(log, lateness),
        alerts,
        WINDOW_KEY,
        checkpoint,
        is_overloaded,
    )


def track_plan_states(
    audit: DataFrame, states: FileTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert each plan's current state. The state store holds one row per plan."""
    return upsert_aggregate(get_current_states(audit), states, ["plan_id"], checkpoint)
