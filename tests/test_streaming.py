"""Tests that streaming output is the same regardless of batching, duplicate rows or restarts."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftproof.jobs import get_equivalent_sql
from shiftproof.jobs.order_system import ORDER_CHANGES
from shiftproof.jobs.streams import queries
from shiftproof.sources.file_table import FileTable
from shiftproof.sources.folder import table_path
from shiftproof.streaming.changes import land_changes, stream_quarantine, upsert_changes
from shiftproof.streaming.monitors import (
    alert_on_capacity,
    alert_on_failures,
    track_plan_states,
)
from shiftproof.streaming.replay import process_available, replay_table
from tests.support import assert_rows_equal, run_sql, table

NOON = datetime(2025, 3, 31, 12)


class LandingDirectory:
    """A streaming source directory that receives one Parquet file per `deliver` call."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = queries.STREAM_SCHEMAS[name]
        self.folder.mkdir()

    def deliver(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def stream(self):
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))


@pytest.fixture
def run_with_a_crash(spark, awkward_tables, tmp_path, monkeypatch):
    """Stream a table in two random halves, crashing once between a write and its checkpoint."""

    def run(name, build_writer):
        arrow_table = pq.read_table(table_path(awkward_tables, name))
        landing_dir = LandingDirectory(spark, tmp_path, name)
        shuffled_indices = random.Random(3).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        original_write = FileTable._write

        def write_and_crash(*args):
            original_write(*args)
            raise RuntimeError("stopped after writing")

        landing_dir.deliver(arrow_table.take(shuffled_indices[::2]))
        process_available(build_writer(landing_dir.stream()))
        landing_dir.deliver(arrow_table.take(shuffled_indices[1::2]))
        with monkeypatch.context() as patch:
            patch.setattr(FileTable, "_write", write_and_crash)
            with pytest.raises(StreamingQueryException, match="stopped"):
                process_available(build_writer(landing_dir.stream()))
        process_available(build_writer(landing_dir.stream()))

    return run


def expected_rows(folder, job):
    return run_sql(folder, get_equivalent_sql(job))[1]


def test_upserts_recover_from_crash(warehouse, awkward_tables, run_with_a_crash):
    target = warehouse.table(ORDER_CHANGES.name)
    target.clone(table_path(awkward_tables, "tgt_orders"))

    build_writer = partial(
        upsert_changes, warehouse=warehouse, plan=ORDER_CHANGES, change_id="change_id"
    )
    run_with_a_crash("order_deltas", build_writer)

    expected = expected_rows(awkward_tables, queries.stream_delta_upsert)
    assert_rows_equal(target.read().drop("applied_change_id"), expected)


def test_upsert_uses_change_id_as_final_tiebreaker(spark, warehouse, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "order_deltas")
    plan = replace(ORDER_CHANGES, arrival_order=[])
    for change_id in (1, 2):
        change = {
            "change_id": change_id,
            "order_id": 7,
            "row_scn": 5,
            "quantity": change_id,
        }
        landing_dir.deliver(table(spark, landing_dir.schema, [change]).toArrow())
        process_available(
            upsert_changes(landing_dir.stream(), warehouse, plan, "change_id")
        )
    assert_rows_equal(warehouse.table(plan.name).read().select("quantity"), [(2,)])


def test_changes_are_written_exactly_once_despite_crash(
    warehouse, awkward_tables, run_with_a_crash
):
    build_writer = partial(
        land_changes, warehouse=warehouse, plan=ORDER_CHANGES, change_id="change_id"
    )
    run_with_a_crash("order_deltas", build_writer)

    expected = expected_rows(awkward_tables, queries.stream_append_load)
    sinks = {
        "landed": warehouse.table(ORDER_CHANGES.name),
        "quarantine": stream_quarantine(warehouse, ORDER_CHANGES),
    }
    for destination, target in sinks.items():
        expected_ids = [row[:1] for row in expected if row[1] == destination]
        assert_rows_equal(target.read().select("change_id"), expected_ids)


@pytest.mark.parametrize(
    ("name", "monitor", "job"),
    [
        ("service_log", alert_on_failures, queries.stream_failure_alerts),
        ("service_log", alert_on_capacity, queries.stream_capacity_alerts),
        ("audit_log", track_plan_states, queries.stream_plan_state),
    ],
)
def test_monitors_recover_from_crash(
    warehouse, awkward_tables, run_with_a_crash, name, monitor, job
):
    target = warehouse.table("monitored")
    run_with_a_crash(
        name, lambda stream_df: monitor(stream_df, target, warehouse.path("checkpoint"))
    )
    assert_rows_equal(target.read(), expected_rows(awkward_tables, job))


@pytest.mark.parametrize(("lateness", "alerts_left"), [(None, 0), ("1 hour", 3)])
def test_late_event_retracts_alert_unless_behind_watermark(
    spark, warehouse, tmp_path, lateness, alerts_left
):
    landing_dir = LandingDirectory(spark, tmp_path, "service_log")
    alerts = warehouse.table("alerts")
    next_day = NOON + timedelta(days=1)
    alert_counts = []
    for log_id, (event_time, percent) in enumerate(
        [(NOON, 99.0), (next_day, 10.0), (NOON, 81.0)]
    ):
        event = (log_id, event_time, "Metrics", "db", "capacity_percent", None, percent)
        landing_dir.deliver(table(spark, landing_dir.schema, [event]).toArrow())
        process_available(
            alert_on_capacity(
                landing_dir.stream(), alerts, warehouse.path("state"), 90, lateness
            )
        )
        alert_counts.append(alerts.read().count())

    assert alert_counts == [3, 3, alerts_left]


def test_duplicates_are_reduced_before_shuffle(spark, warehouse, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "service_log")
    alerts = warehouse.table("alerts")
    failure_event = (1, NOON, "JobRuns", "db", "job", "Failed", None)
    landing_dir.deliver(
        table(spark, landing_dir.schema, [failure_event]).toArrow().take([0] * 30_000)
    )

    writer = alert_on_failures(landing_dir.stream(), alerts, warehouse.path("state"))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert_rows_equal(alerts.read().select("failed_runs"), [(1,)] * 5)
    state_operators = query.recentProgress[0].stateOperators
    (dedup_metrics,) = (
        op.customMetrics for op in state_operators if op.operatorName == "dedupe"
    )
    assert dedup_metrics["numDroppedDuplicateRows"] < 10


def test_replays_single_file_table_in_multiple_micro_batches(
    spark, awkward_tables, tmp_path
):
    batch_sizes = []
    stream_df = replay_table(
        spark, table_path(awkward_tables, "audit_log"), "audit_id bigint"
    )
    writer = stream_df.writeStream.option("checkpointLocation", str(tmp_path))
    process_available(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [80, 80, 80]
