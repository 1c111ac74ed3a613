"""A migration's output directory: target tables, quarantine, control table and reports."""

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiftproof.scratch import new_scratch_path
from shiftproof.sources.control import ControlTable
from shiftproof.sources.file_table import FileTable
from shiftproof.sources.jdbc import Database
from shiftproof.sources.storage import Location


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single job run, identified by its start time in microseconds since the Unix epoch."""

    id: int = field(default_factory=lambda: time.time_ns() // 1000)

    @property
    def started_at(self) -> datetime:
        """The start time in UTC."""
        return datetime(1970, 1, 1) + timedelta(microseconds=self.id)

    @property
    def stamp(self) -> str:
        """The start time formatted for use in file names."""
        return self.started_at.strftime("%Y%m%dT%H%M%S.%fZ")


class Warehouse:
    """All migration output, stored under a root path accessible to every executor.

    tables/<name>/                                   target tables
    quarantine/table_name=<name>/run_time=<stamp>/   complete, unmodified rejected rows
    control/                                         watermarks, statuses and counters
    reports/<kind>/                                  JSON load and validation reports

    If `database` is set, planned tables are loaded into it and all other output stays here.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: Database | None = None
    ):
        self.spark = spark
        self.database = database
        self.root = Location(spark, root)
        self.control = ControlTable(self.root / "control")

    def path(self, name: str) -> str:
        """Return the path of `name` under the root."""
        return f"{self.root.path}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> FileTable:
        """Return the named table under the root. It does not have to exist yet."""
        return FileTable(self.spark, self.path(f"tables/{name}"), file_format)

    def quarantine(self, table_name: str, run: Run, rejected_df: DataFrame) -> None:
        """Append a run's rejected rows to the quarantine."""
        self.draft_quarantine(table_name, run, rejected_df)
        self.publish_quarantine(table_name, run)

    def draft_quarantine(
        self, table_name: str, run: Run, rejected_df: DataFrame
    ) -> None:
        """Stage a run's rejected rows, hidden from readers until `publish_quarantine`."""
        rejected_df.write.parquet(self._draft_of(table_name, run).path)

    def publish_quarantine(self, table_name: str, run: Run) -> None:
        """Move the run's staged rows, if any, into the quarantine."""
        staging_dir = self._draft_of(table_name, run)
        if staging_dir.exists():
            staging_dir.publish_as(self._rejects_of(table_name, run))

    def quarantined(self, table_name: str) -> DataFrame | None:
        """Return all of a table's rejected rows with `table_name` and `run_time`, or None."""
        quarantine_dir = self._quarantine_of(table_name)
        if not quarantine_dir.exists():
            return None
        reader = self.spark.read.options(
            basePath=self.path("quarantine"), mergeSchema=True
        )
        return reader.parquet(quarantine_dir.path)

    def quarantined_by(self, table_name: str, run: Run) -> DataFrame:
        """Read one run's rejected rows. The run must have rejected at least one row."""
        return self.spark.read.parquet(self._rejects_of(table_name, run).path)

    def write_report(
        self, kind: str, name: str, records: Iterable[Mapping[str, Any]]
    ) -> None:
        """Write a JSON report under `reports/<kind>/`."""
        (self.root / f"reports/{kind}").create_json(f"{name}.json", records)

    def reports(self, kind: str, schema: str) -> DataFrame:
        """Read the records from all reports of the given kind."""
        return self.spark.read.json(
            self.path(f"reports/{kind}"), schema, mode="FAILFAST"
        )

    def _quarantine_of(self, table_name: str) -> Location:
        return self.root / f"quarantine/table_name={table_name}"

    def _rejects_of(self, table_name: str, run: Run) -> Location:
        return self._quarantine_of(table_name) / f"run_time={run.stamp}"

    def _draft_of(self, table_name: str, run: Run) -> Location:
        return self.root / f"quarantine/_drafts/{table_name}/{run.stamp}"


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, purpose))
