"""Queries over the diagnostic log of the migration services.

Lookback windows are relative to the latest event in the log, so results depend only on the log.
Rows with the same `log_id` are duplicates. Deduplication runs after filtering, on fewer rows.

Spark cannot push TIMESTAMP_NTZ predicates down to Parquet. Partition large logs by `log_date` (the
date of `logged_at`) so that partition pruning limits the scan to the lookback window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.operators.ordering import top_rows, with_row_number
from shiftproof.operators.shapes import collect_as_literal, union_all
from shiftproof.statuses import BROKE_OFF, SUCCEEDED

JOB_RUNS = "JobRuns"
LOG_DATE = "log_date"

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def failures(log: DataFrame, look_back: timedelta = DAY) -> DataFrame:
    """Return recent failures across all services, with their error details."""
    failed_df = log.filter(
        (F.col("status") == BROKE_OFF) & _is_within_lookback(look_back, log)
    )
    origin_columns = ["category", "resource_name", "subject_name", "operation_name"]
    return failed_df.select(
        "log_id", "logged_at", *origin_columns, "error_code", "error_text"
    ).distinct()


def runs_per_job(log: DataFrame, look_back: timedelta = WEEK) -> DataFrame:
    """Summarize recent runs per load job: total, succeeded and failed counts, and mean duration."""
    status = F.col("status")
    return (
        log.filter(
            (F.col("category") == JOB_RUNS) & _is_within_lookback(look_back, log)
        )
        .select(
            "log_id", F.col("subject_name").alias("job_name"), status, "duration_ms"
        )
        .distinct()
        .groupBy("job_name")
        .agg(
            F.count("*").alias("total_runs"),
            F.count_if(status == SUCCEEDED).alias("succeeded_runs"),
            F.count_if(status == BROKE_OFF).alias("failed_runs"),
            (F.avg("duration_ms") / 1000).alias("avg_duration_sec"),
        )
    )


def copy_steps(log: DataFrame, look_back: timedelta = DAY) -> DataFrame:
    """Return recent copy activities with their row counts, duration and throughput."""
    is_copy = (F.col("category") == "ActivityRuns") & (
        F.col("operation_name") == "Copy"
    )
    duration_sec = F.col("duration_ms") / 1000
    rows_copied = F.col("rows_copied")
    return (
        log.filter(is_copy & _is_within_lookback(look_back, log))
        .select(
            "log_id",
            "logged_at",
            F.col("subject_name").alias("job_name"),
            "status",
            "rows_read",
            rows_copied,
            (F.col("rows_read") - rows_copied).alias("rows_skipped"),
            duration_sec.alias("duration_sec"),
            F.when(duration_sec > 0, rows_copied / duration_sec).alias("rows_per_sec"),
        )
        .distinct()
    )


def slowest_statements(
    log: DataFrame, count: int = 20, look_back: timedelta = HOUR
) -> DataFrame:
    """Return recent query statistics with the longest mean duration, with their rank in `place`."""
    is_timed_query = (F.col("category") == "QueryStats") & F.col(
        "duration_ms"
    ).isNotNull()
    detail_columns = ["logged_at", "resource_name", "query_hash", "duration_ms"]
    query_stats_df = (
        log.filter(is_timed_query & _is_within_lookback(look_back, log))
        .withColumnRenamed("subject_name", "query_hash")
        .select("log_id", *detail_columns)
        .distinct()
    )
    slowest_df = top_rows(query_stats_df, [F.desc("duration_ms"), "log_id"], count)
    return slowest_df.select("log_id", "place", *detail_columns)


def secret_accesses(
    log: DataFrame, reads_within: timedelta = DAY, denials_within: timedelta = WEEK
) -> DataFrame:
    """Return recent secret accesses labeled 'read' or 'denied'. An event may appear under both."""
    latest_time = _get_latest_event_time(log)
    was_read = (F.col("operation_name") == "SecretGet") & _is_logged_after(
        latest_time - F.lit(reads_within), log
    )
    was_denied = ~F.col("status").eqNullSafe("Success") & _is_logged_after(
        latest_time - F.lit(denials_within), log
    )
    report_labels = F.array_compact(
        F.array(F.when(was_read, "read"), F.when(was_denied, "denied"))
    )
    detail_columns = (
        "log_id logged_at caller caller_ip operation_name secret_name status".split()
    )
    return (
        log.filter((F.col("category") == "SecretAudit") & (was_read | was_denied))
        .withColumnRenamed("subject_name", "secret_name")
        .select(*detail_columns, report_labels.alias("reports"))
        .distinct()
        .select(F.explode("reports").alias("report"), *detail_columns)
    )


def build_timeline(
    audit_df: DataFrame, log: DataFrame, look_back: timedelta = DAY
) -> DataFrame:
    """Combine recent plan events, job runs and workflow runs in a timeline numbered by `seq_no`."""
    cutoff = _get_latest_event_time(log) - F.lit(look_back)
    category = F.col("category")
    plan_events_df = audit_df.filter(_is_logged_after(cutoff, audit_df)).select(
        F.lit("audit").alias("origin"),
        F.col("audit_id").alias("event_id"),
        "logged_at",
        "plan_id",
        F.col("action_name").alias("event_name"),
        F.col("new_status").alias("status"),
        "actor",
    )
    runs_df = log.filter(
        category.isin(JOB_RUNS, "WorkflowRuntime") & _is_logged_after(cutoff, log)
    ).select(
        F.when(category == JOB_RUNS, "job").otherwise("workflow").alias("origin"),
        F.col("log_id").alias("event_id"),
        "logged_at",
        "plan_id",
        F.col("subject_name").alias("event_name"),
        "status",
        "duration_ms",
    )
    events_df = union_all([plan_events_df, runs_df.distinct()])
    numbered_df = with_row_number(
        events_df, [], ["logged_at", "origin", "event_id"], "seq_no"
    )
    return numbered_df.select("origin", "event_id", "seq_no", *events_df.columns[2:])


def _is_within_lookback(look_back: timedelta, log: DataFrame) -> Column:
    return _is_logged_after(_get_latest_event_time(log) - F.lit(look_back), log)


def _is_logged_after(cutoff: Column, log: DataFrame) -> Column:
    is_after = F.col("logged_at") > cutoff
    return (
        is_after & (F.col(LOG_DATE) >= cutoff.cast("date"))
        if LOG_DATE in log.columns
        else is_after
    )


def _get_latest_event_time(log: DataFrame) -> Column:
    if LOG_DATE in log.columns:
        log = log.filter(
            F.col(LOG_DATE) == collect_as_literal(log.agg(F.max(LOG_DATE)))
        )
    latest_time = collect_as_literal(log.agg(F.max("logged_at")))
    return F.lit(latest_time).cast(log.schema["logged_at"].dataType)
