"""Source for a folder of Parquet tables, each stored as a <name>.parquet file or directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftproof.sources.interfaces import ForeignKey, Watermark
from shiftproof.sources.storage import Location

_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(folder).rstrip('/')}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a lazy scan of the table that supports column pruning and predicate pushdown."""
    return spark.read.parquet(table_path(folder, name))


def find_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Like `read_table`, but return None if the table does not exist."""
    exists = Location(spark, table_path(folder, name)).exists()
    return read_table(spark, folder, name) if exists else None


@dataclass(frozen=True)
class Folder:
    """A `Source` backed by a folder of Parquet tables."""

    spark: SparkSession
    path: str

    def table_names(self) -> list[str]:
        """Return all table names as stored in the source."""
        entries = Location(self.spark, self.path).names()
        return [
            name.removesuffix(_SUFFIX) for name in entries if name.endswith(_SUFFIX)
        ]

    def read(
        self, table: str, keys: Sequence[str] = (), after: Watermark | None = None
    ) -> DataFrame:
        """Return a lazy scan of the table. File scans are partitioned without `keys` or `after`."""
        return read_table(self.spark, self.path, table)

    def primary_key(self, table: str) -> list[str]:
        """Return an empty list, since files have no key constraints."""
        return []

    def foreign_keys(self, table: str) -> list[ForeignKey]:
        """Return an empty list, since files have no key constraints."""
        return []
