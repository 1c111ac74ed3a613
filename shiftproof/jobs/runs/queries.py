"""Jobs that derive statuses, verdicts and load statistics from historical run reports."""

from pyspark.sql import DataFrame, SparkSession

from shiftproof.operators import load_history, run_reports
from shiftproof.operators.failure_guidance import explained_failures
from shiftproof.plans.history import rebuild_control_table, store_check_results
from shiftproof.sources.folder import read_table
from shiftproof.sources.warehouse import new_warehouse


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check totals and the final status for each table in each run."""
    return run_reports.status_by_table(_read_run_reports(spark, data_dir))


def status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot check results by table and check type, with the worst status in each cell."""
    return run_reports.status_by_kind(_read_run_reports(spark, data_dir))


def category_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, integrity and accuracy status of each table."""
    return run_reports.status_by_category(_read_run_reports(spark, data_dir))


def run_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary and verdict for each run. Errors during validation count as failures."""
    return run_reports.compute_run_verdicts(_read_run_reports(spark, data_dir))


def run_data_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters, throughput and row count check result for each table copy."""
    return run_reports.summarize_table_copies(_read_run_reports(spark, data_dir))


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that need a reload and whether a later run already fixed them."""
    return run_reports.find_tables_to_retry(_read_run_reports(spark, data_dir))


def explain_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each failed check with its likely cause and impact."""
    return explained_failures(_read_run_reports(spark, data_dir))


def check_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the check results of all runs as JSON and return the latest validation per schema."""
    results_table = store_check_results(
        new_warehouse(spark, "check-results"), _read_run_reports(spark, data_dir)
    )
    return run_reports.get_latest_validations(results_table.read())


def watermark_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the control table (watermarks, statuses, counters) from run reports."""
    return rebuild_control_table(
        new_warehouse(spark, "control"), _read_run_reports(spark, data_dir)
    ).read()


def copy_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a copy duration model per load mode for estimating the migration window."""
    return load_history.fit_copy_duration_models(_read_run_reports(spark, data_dir))


def _read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")
