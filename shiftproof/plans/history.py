"""Maintain tables derived from past run reports."""

from pyspark.sql import DataFrame

from shiftproof.operators.load_history import replay_control_table
from shiftproof.sources.file_table import FileTable
from shiftproof.sources.warehouse import Warehouse


def store_check_results(warehouse: Warehouse, reports: DataFrame) -> FileTable:
    """Persist check results as JSON, one line per run, so they can be read without a rerun.

    Upserts on `run_id`: storing a run again replaces its results and leaves other runs unchanged.
    """
    table = warehouse.table("check_results", file_format="json")
    table.merge(
        reports.select("run_id", "schema_name", "started_at", "check_results"),
        ["run_id"],
    )
    return table


def rebuild_control_table(warehouse: Warehouse, reports: DataFrame) -> FileTable:
    """Idempotently rebuild the control table from the full history, one row per source table."""
    table = warehouse.table("table_watermarks")
    table.replace(replay_control_table(reports))
    return table
