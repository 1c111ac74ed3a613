"""Tests for service log and audit log queries against hand-written expected results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shiftproof.operators import service_log
from shiftproof.operators.plan_states import summarize_approval_requests
from shiftproof.operators.service_log import DAY, HOUR, LOG_DATE, WEEK
from tests.support import assert_rows_equal, collect_rows, scanned_rows, table

LOG_SCHEMA = """
    log_id long, logged_at timestamp_ntz, category string, status string, subject_name string,
    operation_name string, duration_ms long, rows_read long, rows_copied long, plan_id long,
    resource_name string, caller string, caller_ip string, error_code string, error_text string
"""
AUDIT_SCHEMA = """
    audit_id long, plan_id long, logged_at timestamp_ntz, new_status string, actor string,
    action_name string
"""
NOW = datetime(2025, 3, 31, 12)
TICK = timedelta(microseconds=1)


def make_event(log_id, age, *fields):
    return (log_id, NOW - age, *fields)


def make_log_df(spark, *events):
    return table(spark, LOG_SCHEMA, [(0, NOW, "Metrics"), *events])


def make_audit_df(spark, *transitions):
    rows = [
        (i, *fields, f"user {i}", "STATUS_TRANSITION")
        for i, fields in enumerate(transitions)
    ]
    return table(spark, AUDIT_SCHEMA, rows)


def test_lookback_window_excludes_start_and_deduplicates_events(spark):
    log_df = make_log_df(
        spark,
        make_event(1, DAY, "JobRuns", "Failed", "load", None, 1000),
        *[make_event(2, DAY - TICK, "JobRuns", "Failed", "load", None, 2000)] * 2,
        make_event(3, HOUR, "JobRuns", "failed", "load"),
        make_event(4, HOUR, "JobRuns", "Succeeded", "load"),
        make_event(5, WEEK, "JobRuns", "Succeeded", "load"),
    )
    assert collect_rows(service_log.failures(log_df).select("log_id")) == [(2,)]
    assert_rows_equal(service_log.runs_per_job(log_df), [("load", 4, 1, 2, 1.5)])


def test_reports_copy_throughput_and_slowest_statements(spark):
    durations = [(3, 5), (5, 9), (4, 9)]
    log_df = make_log_df(
        spark,
        make_event(1, HOUR, "ActivityRuns", "Succeeded", "load", "Copy", 500, 10, 8),
        make_event(2, HOUR, "ActivityRuns", "Failed", "load", "Copy", 0, 10, 0),
        *(
            make_event(log_id, TICK, "QueryStats", None, "q", None, ms)
            for log_id, ms in durations
        ),
    )
    steps_df = service_log.copy_steps(log_df).select(
        "log_id", "rows_skipped", "rows_per_sec"
    )
    assert_rows_equal(steps_df, [(1, 2, 16.0), (2, 10, None)])
    assert_rows_equal(
        service_log.slowest_statements(log_df, 2).select("place", "log_id"),
        [(1, 4), (2, 5)],
    )


def test_denied_secret_read_appears_in_both_reports(spark):
    log_df = make_log_df(
        spark,
        make_event(1, HOUR, "SecretAudit", "Forbidden", "login", "SecretGet"),
        make_event(2, 2 * DAY, "SecretAudit", None, "login", "SecretGet"),
        make_event(3, HOUR, "SecretAudit", "Success", "login", "SecretList"),
    )
    reports_df = service_log.secret_accesses(log_df).select("report", "log_id")
    assert_rows_equal(reports_df, [("read", 1), ("denied", 1), ("denied", 2)])


def test_timeline_breaks_ties_by_origin(spark):
    log_df = make_log_df(
        spark, make_event(1, HOUR, "WorkflowRuntime"), make_event(2, HOUR, "JobRuns")
    )
    audit_df = make_audit_df(
        spark, (1, NOW - DAY, "DRAFT"), (1, NOW - HOUR, "ANALYZING")
    )
    timeline_df = service_log.build_timeline(audit_df, log_df).select(
        "seq_no", "origin", "event_id"
    )
    assert_rows_equal(timeline_df, [(1, "audit", 1), (2, "job", 2), (3, "workflow", 1)])


@pytest.mark.parametrize(
    ("question", "days"),
    [
        (service_log.slowest_statements, 1),
        (service_log.failures, 2),
        (service_log.copy_steps, 2),
        (service_log.runs_per_job, 8),
        (service_log.secret_accesses, 8),
    ],
)
def test_prunes_partitions_outside_lookback_window(spark, tmp_path, question, days):
    categories = ["QueryStats", "ActivityRuns", "JobRuns", "SecretAudit"] * 20
    events = [
        make_event(i, i // 4 * DAY, category, "Failed", "", "Copy", 1)
        for i, category in enumerate(categories)
    ]
    log_df = table(spark, LOG_SCHEMA, events)
    path = str(tmp_path / "log")
    dated_df = log_df.withColumn(LOG_DATE, F.to_date("logged_at")).coalesce(1)
    dated_df.write.partitionBy(LOG_DATE).parquet(path)

    result_df = question(spark.read.parquet(path))

    assert scanned_rows(result_df) == 4 * days
    assert_rows_equal(result_df, collect_rows(question(log_df)))


def test_approval_requests_close_on_next_status_change(spark):
    start = NOW - 2 * WEEK
    awaiting = "AWAITING_APPROVAL"
    audit_df = make_audit_df(
        spark,
        (1, start, awaiting),
        (1, start + HOUR, " awaiting_approval "),
        (1, start + WEEK + 999_999 * TICK, "APPROVED"),
        (1, NOW - HOUR, awaiting),
        (2, start, awaiting),
        (2, start, "DRAFT"),
        (2, start + DAY, awaiting),
        (3, NOW, "LOST"),
        (3, NOW - TICK, awaiting),
        (None, start, awaiting),
    )
    expected = [
        (0, "user 2", 604_800, "approved"),
        (3, None, 3600, "pending"),
        (4, "user 5", 0, "rejected"),
        (6, None, 13 * 86_400, "expired"),
        (8, "user 7", 0, "irregular"),
    ]
    requests_df = summarize_approval_requests(audit_df)
    assert_rows_equal(
        requests_df.select("audit_id", "decided_by", "wait_seconds", "outcome"),
        expected,
    )
