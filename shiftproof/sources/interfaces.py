"""Interfaces for migration sources and targets, whether backed by files or databases."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Writer-supplied metadata that is committed atomically with the data.
CommitMetadata = Mapping[str, Any] | None


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of the `parent` table."""

    columns: Sequence[str]
    parent: str


class Watermark(NamedTuple):
    """A watermark column and its current value as a string."""

    column: str
    value: str


class RowCounts(NamedTuple):
    """A target's total row count and the number of rows inserted by its last write."""

    total: int
    inserted: int


class Source(Protocol):
    """A source of tables to migrate."""

    def table_names(self) -> list[str]:
        """Return all table names as stored in the source."""

    def read(
        self, table: str, keys: Sequence[str] = (), after: Watermark | None = None
    ) -> DataFrame:
        """Return a lazy scan of all rows. `keys` may help partition those `after` a watermark."""

    def primary_key(self, table: str) -> list[str]:
        """Return the primary key columns, or an empty list if no key is declared."""

    def foreign_keys(self, table: str) -> list[ForeignKey]:
        """Return the declared foreign keys that reference primary keys."""


class Target(Protocol):
    """A target table with atomic writes, so readers never see a partial write.

    Every write creates the table if needed and adds any missing columns. Columns are never
    dropped. Only one writer per table is supported at a time.
    """

    @property
    def schema(self) -> StructType:
        """The table schema, empty if the table does not exist."""

    @property
    def note(self) -> CommitMetadata:
        """The most recently recorded commit metadata."""

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def row_counts(self) -> RowCounts:
        """Return the total row count and the number of rows inserted by the last write."""

    def create(self, schema: StructType) -> None:
        """Create the table or add any missing columns, leaving existing rows unchanged."""

    def replace(self, rows: DataFrame, note: CommitMetadata = None) -> None:
        """Overwrite the table's contents with `rows`."""

    def append(self, rows: DataFrame, note: CommitMetadata = None) -> None:
        """Append `rows` to the table."""

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        note: CommitMetadata = None,
        batch_rows: int | None = None,
    ) -> None:
        """Upsert a batch that has one row per key. Pass `batch_rows` to avoid recounting it."""
