"""Service log and audit log queries. Time windows are relative to the latest service log event."""

from pyspark.sql import DataFrame, SparkSession

from shiftproof.operators import plan_states, service_log
from shiftproof.sources.folder import read_table


def recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all failures in the last 24 hours with their error details."""
    return service_log.failures(_read_service_log(spark, data_dir))


def job_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed runs per load job over the last seven days."""
    return service_log.runs_per_job(_read_service_log(spark, data_dir))


def copy_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List copy activities in the last 24 hours with row counts, duration and throughput."""
    return service_log.copy_steps(_read_service_log(spark, data_dir))


def slowest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for the 20 slowest queries on the target databases in the last hour."""
    return service_log.slowest_statements(_read_service_log(spark, data_dir))


def secret_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit who read connection secrets in the last day and who was denied in the last week."""
    return service_log.secret_accesses(_read_service_log(spark, data_dir))


def migration_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the last 24 hours of plan events, job runs and workflow runs into one timeline."""
    return service_log.build_timeline(
        _read_audit_log(spark, data_dir), _read_service_log(spark, data_dir)
    )


def illegal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state transitions that the plan lifecycle does not allow."""
    return plan_states.find_invalid_transitions(_read_audit_log(spark, data_dir))


def approval_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every approval request with its reviewer and decision time, flagging expired ones."""
    return plan_states.summarize_approval_requests(_read_audit_log(spark, data_dir))


def plan_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interrupted plans and determine each plan's resume point from its last job."""
    return plan_states.find_resume_points(
        _read_audit_log(spark, data_dir), _read_service_log(spark, data_dir)
    )


def _read_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_log")


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_log")
