"""Repair targets that differ from their source by reloading them."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import PASS
from shiftproof.operators.differences import count_unmatched_rows
from shiftproof.plans.loading import load_table
from shiftproof.plans.spec import LoadMode, TableReader, TablePlan
from shiftproof.plans.validation import build_expected_pair
from shiftproof.session import run_concurrently
from shiftproof.sources.warehouse import Run, Warehouse

_REPAIR_SCHEMA = """
    run_id bigint, table_name string, stage string, target_rows bigint, source_only_rows bigint,
    target_only_rows bigint, status string, reloaded boolean
"""


def reload_mismatched(
    warehouse: Warehouse, tables: Sequence[TablePlan], read_source: TableReader
) -> DataFrame:
    """Compare each target with its source, reload those that differ and compare them again.

    Writes and returns one row per table and stage. Mismatches in the 'after' stage are caused by
    the mapping itself (rounding or rejected rows), so another reload will not fix them.
    """
    run = Run()

    def repair_table(table: TablePlan) -> list[dict[str, Any]]:
        source_df = read_source(table)
        target = table.target_in(warehouse)
        before = after = count_unmatched_rows(
            build_expected_pair(table, source_df, target.read())
        ).first()
        needs_reload = before.status != PASS
        if needs_reload:
            load_table(warehouse, table, source_df, LoadMode.TRUNCATE_RELOAD, run)
            after = count_unmatched_rows(
                build_expected_pair(table, source_df, target.read())
            ).first()
        common_fields = {
            "run_id": run.id,
            "table_name": table.name,
            "reloaded": needs_reload,
        }
        counts_by_stage = {"before": before, "after": after}
        return [
            {**common_fields, "stage": stage, **counts.asDict()}
            for stage, counts in counts_by_stage.items()
        ]

    repair_results = run_concurrently(warehouse.spark, repair_table, tables)
    warehouse.write_report(
        "repairs", run.stamp, [row for rows in repair_results for row in rows]
    )
    return warehouse.reports("repairs", _REPAIR_SCHEMA).filter(
        F.col("run_id") == run.id
    )
