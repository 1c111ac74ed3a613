"""Control table that tracks each table's watermark and last load status."""

from dataclasses import asdict, dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shiftproof.operators.keyed import last_per_key
from shiftproof.operators.shapes import create_empty_df
from shiftproof.sources.storage import Journal, Location
from shiftproof.statuses import PARTIAL, SUCCESS

_SCHEMA = """
    table_name string, last_mark string, last_status string, last_mode string, last_error string,
    last_run_id bigint, last_success_run_id bigint, last_row_count bigint, last_rows_read bigint,
    last_duplicates_skipped bigint, last_failed_rows bigint, revision bigint
"""


@dataclass(frozen=True)
class TableState:
    """A table's load state. `last_mark` is its watermark (change number or timestamp) as text."""

    table_name: str
    last_mark: str | None = None
    last_status: str | None = None
    last_mode: str | None = None
    last_error: str | None = None
    last_run_id: int | None = None
    last_success_run_id: int | None = None
    last_row_count: int = 0
    last_rows_read: int = 0
    last_duplicates_skipped: int = 0
    last_failed_rows: int = 0
    revision: int = 0

    def finished_since(self, run_id: int) -> bool:
        """Return whether `run_id` or a later run loaded the table, with no failed load since."""
        return (
            self.last_status in (SUCCESS, PARTIAL)
            and self.last_success_run_id >= run_id
        )


class ControlTable:
    """Stores load state in one journal per table to avoid contention between concurrent loads.

    The control table is created on its first update.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._journal = cache(
            lambda table_name: Journal(folder / f"tables/{table_name}")
        )

    def state(self, table_name: str) -> TableState:
        """Return the table's current state, or a default state if it was never loaded."""
        _, entry = self._journal(table_name).latest()
        return TableState(**entry) if entry else TableState(table_name)

    def update(self, table_name: str, **changes: Any) -> None:
        """Update the given fields of the table's state, leaving the others unchanged."""
        current = self.state(table_name)
        updated = replace(current, revision=current.revision + 1, **changes)
        self._journal(table_name).append(asdict(updated), after=current.revision)

    def open_pass(self, schema_name: str, run_id: int, resume: bool) -> int:
        """Start or resume a load pass over a schema and return the ID of the run that started it.

        A killed job records nothing for the tables it did not reach. The starting run ID is needed
        to distinguish those from the tables it completed.
        """
        journal = Journal(self._folder / f"passes/{schema_name}")
        revision, last_pass = journal.latest()
        if resume and last_pass:
            return last_pass["run_id"]
        journal.append({"run_id": run_id}, after=revision)
        return run_id

    def read(self) -> DataFrame:
        """Return the latest state of each table."""
        tables_dir = self._folder / "tables"
        if not tables_dir.exists():
            return create_empty_df(tables_dir.spark, StructType.fromDDL(_SCHEMA))
        history_df = tables_dir.spark.read.json(
            tables_dir.path, _SCHEMA, recursiveFileLookup=True
        )
        return last_per_key(history_df, ["table_name"], ["revision"]).drop("revision")
