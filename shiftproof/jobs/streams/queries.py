"""Streaming jobs that replay a recorded table in micro-batches and return the sink contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.jobs.order_system import ORDER_CHANGES, OrderSystem
from shiftproof.operators.shapes import union_with_labels
from shiftproof.sources.folder import table_path
from shiftproof.sources.warehouse import new_warehouse
from shiftproof.streaming.changes import land_changes, stream_quarantine, upsert_changes
from shiftproof.streaming.monitors import (
    alert_on_capacity,
    alert_on_failures,
    track_plan_states,
)
from shiftproof.streaming.replay import process_available, replay_table

STREAM_SCHEMAS = {
    "order_deltas": """
        change_id bigint, order_id bigint, customer_id bigint, product_id bigint,
        order_date timestamp_ntz, quantity int, total_amount decimal(18,4), order_status string,
        notes string, last_modified timestamp_ntz, row_scn bigint, sales_channel string,
        landed_at timestamp_ntz
    """,
    "service_log": """
        log_id bigint, logged_at timestamp_ntz, category string, resource_name string,
        subject_name string, status string, metric_value double
    """,
    "audit_log": """
        audit_id bigint, plan_id bigint, action_name string, actor string,
        logged_at timestamp_ntz, new_status string
    """,
}


def stream_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed order changes into the target. Late changes never overwrite newer data."""
    warehouse = OrderSystem(spark, data_dir).rehearsal("stream-upsert", [ORDER_CHANGES])
    changes = _read_stream(spark, data_dir, ORDER_CHANGES.source)
    version_column_map = {"row_scn": "applied_scn"}
    process_available(
        upsert_changes(
            changes, warehouse, ORDER_CHANGES, "change_id", version_column_map
        )
    )
    return warehouse.table(ORDER_CHANGES.name).read().drop("applied_change_id")


def stream_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order change exactly once, to either an append-only table or quarantine."""
    warehouse = new_warehouse(spark, "stream-append")
    changes = _read_stream(spark, data_dir, ORDER_CHANGES.source)
    process_available(land_changes(changes, warehouse, ORDER_CHANGES, "change_id"))
    outputs = {
        "landed": warehouse.table(ORDER_CHANGES.name).read(),
        "quarantine": stream_quarantine(warehouse, ORDER_CHANGES).read(),
    }
    landed_on = F.col("landed_at").cast("date").alias("landed_on")
    return union_with_labels("destination", outputs).select(
        "change_id", "destination", "order_id", "row_scn", landed_on
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on load job failures in a five-minute window that slides every minute."""
    warehouse = new_warehouse(spark, "failure-alerts")
    service_log = _read_stream(spark, data_dir, "service_log")
    alerts_table = warehouse.table("failure_alerts")
    process_available(
        alert_on_failures(
            service_log, alerts_table, warehouse.path("checkpoints/failure_alerts")
        )
    )
    return alerts_table.read()


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a database's average utilization over a 15-minute window exceeds 90%."""
    warehouse = new_warehouse(spark, "capacity-alerts")
    service_log = _read_stream(spark, data_dir, "service_log")
    alerts_table = warehouse.table("capacity_alerts")
    process_available(
        alert_on_capacity(
            service_log, alerts_table, warehouse.path("checkpoints/capacity_alerts")
        )
    )
    return alerts_table.read()


def stream_plan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current state of each migration plan from the audit log stream."""
    warehouse = new_warehouse(spark, "plan-states")
    audit_log = _read_stream(spark, data_dir, "audit_log")
    states_table = warehouse.table("plan_states")
    process_available(
        track_plan_states(
            audit_log, states_table, warehouse.path("checkpoints/plan_states")
        )
    )
    return states_table.read()


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, table_name), STREAM_SCHEMAS[table_name]
    )
