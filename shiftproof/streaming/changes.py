"""Load change data capture (CDC) streams into target tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftproof.operators.keyed import last_per_key
from shiftproof.operators.mapping import is_loadable, map_loadable_rows, rejected_rows
from shiftproof.plans.batch import with_required_keys
from shiftproof.plans.spec import TablePlan
from shiftproof.sources.file_table import FileTable
from shiftproof.sources.warehouse import Warehouse
from shiftproof.streaming.sinks import append_deduplicated, for_each_batch


def stream_quarantine(warehouse: Warehouse, plan: TablePlan) -> FileTable:
    """Return the table of deduplicated rows rejected by the plan's streaming loads."""
    return FileTable(warehouse.spark, warehouse.path(f"stream_quarantine/{plan.name}"))


def upsert_changes(
    changes: DataFrame,
    warehouse: Warehouse,
    plan: TablePlan,
    change_id: str,
    version_names: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Upsert a change stream into the plan's target, keeping the latest version of each key.

    The plan's version columns are stored in the target, named by `version_names` or applied_<name>
    by default. They prevent late or duplicate events from overwriting newer data. `change_id` is
    the column that identifies an event's content and acts as the tiebreaker.
    """
    plan = with_required_keys(plan)
    aliases = {name: f"applied_{name}" for name in [*plan.version_columns, change_id]}
    aliases.update(version_names or {})
    version_columns = list(aliases.values())

    def map_valid_rows(df: DataFrame) -> DataFrame:
        version_exprs = [F.col(name).alias(alias) for name, alias in aliases.items()]
        return map_loadable_rows(df, plan.columns, *version_exprs)

    target = warehouse.table(plan.name)
    target.create(map_valid_rows(changes).schema)

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_df = last_per_key(map_valid_rows(batch_df), plan.keys, version_columns)
        target.merge(latest_df, plan.keys, newer_by=version_columns)

    return _with_quarantine(changes, warehouse, plan, change_id, upsert_batch)


def land_changes(
    changes: DataFrame, warehouse: Warehouse, plan: TablePlan, change_id: str
) -> DataStreamWriter:
    """Append deduplicated raw changes to the plan's table and quarantine the invalid ones."""
    plan = with_required_keys(plan)
    landing_table = warehouse.table(plan.name)
    landing_table.create(changes.schema)

    def append_batch(batch_df: DataFrame) -> None:
        append_deduplicated(
            landing_table,
            batch_df.filter(is_loadable(batch_df, plan.columns)),
            change_id,
        )

    return _with_quarantine(changes, warehouse, plan, change_id, append_batch)


def _with_quarantine(
    changes: DataFrame,
    warehouse: Warehouse,
    plan: TablePlan,
    change_id: str,
    load_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    quarantine = stream_quarantine(warehouse, plan)
    quarantine.create(rejected_rows(changes, plan.columns).schema)

    def quarantine_rejected_rows(batch_df: DataFrame) -> None:
        append_deduplicated(
            quarantine, rejected_rows(batch_df, plan.columns), change_id
        )

    return for_each_batch(
        changes,
        warehouse.path(f"checkpoints/{plan.name}"),
        load_batch,
        quarantine_rejected_rows,
    )
