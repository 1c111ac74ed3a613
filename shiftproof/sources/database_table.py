"""JDBC target table with atomic writes."""

import json
import logging
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from shiftproof.operators.merge import find_added_fields
from shiftproof.retries import TransientError
from shiftproof.sources.interfaces import CommitMetadata, RowCounts
from shiftproof.sources.jdbc import Database, Transaction

log = logging.getLogger(__name__)

# Holds one commit record (receipt) per target, written in the same transaction as the data.
RECEIPTS_TABLE = "shiftproof_receipts"
_RECEIPT_COLUMNS = "table_name VARCHAR(255) NOT NULL PRIMARY KEY, receipt VARCHAR(4000)"

_receipts_creation_lock = threading.Lock()


@dataclass(frozen=True)
class _StagingStatements:
    """Builds the SQL to load a target through a staging table. Expects quoted identifiers."""

    product: str
    target: str
    staging: str
    columns: Sequence[str]
    text_columns: Sequence[str]
    merge_keys: Sequence[str]

    def create(self) -> str:
        """Return the SQL to create the staging table with the target's column types."""
        columns = ", ".join(self.columns)
        no_data_clause = "WHERE 1 = 0"
        if self.product == "sqlserver":
            return f"SELECT {columns} INTO {self.staging} FROM {self.target} {no_data_clause}"
        if self.product == "derby":
            # Spark binds null strings as CLOBs, which Derby only accepts for CLOB columns.
            nullable_text_columns = set(self.text_columns).difference(self.merge_keys)
            casts = {
                name: f"CAST({name} AS CLOB) AS {name}"
                for name in nullable_text_columns
            }
            columns = ", ".join(casts.get(name, name) for name in self.columns)
            no_data_clause = "WITH NO DATA"
        return f"CREATE TABLE {self.staging} AS SELECT {columns} FROM {self.target} {no_data_clause}"

    def move(self) -> str:
        """Return a MERGE from staging into the target, or an INSERT if there are no merge keys."""
        columns = ", ".join(self.columns)
        keys = self.merge_keys
        if not keys:
            return f"INSERT INTO {self.target} ({columns}) SELECT {columns} FROM {self.staging}"
        updates = ", ".join(
            f"{name} = s.{name}" for name in self.columns if name not in keys
        )
        values = ", ".join(f"s.{name}" for name in self.columns)
        clauses = [
            f"MERGE INTO {self.target} t USING {self.staging} s ON ({self._same_key()})",
            f"WHEN MATCHED THEN UPDATE SET {updates}" if updates else "",
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})",
        ]
        return " ".join(clauses) + (";" if self.product == "sqlserver" else "")

    def new_rows(self) -> str:
        """Return the SQL fragment following FROM that selects the staged rows to be inserted."""
        if not self.merge_keys:
            return self.staging
        match_query = f"SELECT 1 FROM {self.target} t WHERE {self._same_key()}"
        return f"{self.staging} s WHERE NOT EXISTS ({match_query})"

    def _same_key(self) -> str:
        return " AND ".join(f"t.{key} = s.{key}" for key in self.merge_keys)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC-backed `Target`.

    Spark tasks commit independently, and a task lost after its commit is retried. Tasks therefore
    write to a new staging table, which is validated by row count and then applied to the target
    in a single transaction.

    `keys` are used to partition reads. `text_lengths` sets the length of new text columns.
    """

    database: Database
    name: str
    keys: Sequence[str] = ()
    text_lengths: Mapping[str, int] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return self.database.stored_name(self.name) is not None

    @property
    def schema(self) -> StructType:
        """The table schema, empty if the table does not exist."""
        return self.database.columns(self.name) if self.exists() else StructType()

    @property
    def note(self) -> CommitMetadata:
        """The most recently recorded commit metadata."""
        return self._receipt().get("note")

    def read(self) -> DataFrame:
        """Return a lazy scan that reflects the table's state at execution time."""
        return self.database.read(self.name, self.keys)

    def row_counts(self) -> RowCounts:
        """Return the total and last-inserted row counts, as computed by the database."""
        target = self.database.qualified(self.name)
        inserted = self._receipt().get("inserted", 0)
        with self.database.transaction() as transaction:
            return RowCounts(transaction.count(target), inserted)

    def create(self, schema: StructType) -> None:
        """Create the table or add any missing columns, leaving existing rows unchanged."""
        current_schema = self.schema
        target = self.database.qualified(self.name)
        column_defs = [
            self._definition(column)
            for column in find_added_fields(current_schema, schema)
        ]
        with self.database.transaction() as transaction:
            if current_schema.fields:
                for column_def in column_defs:
                    transaction.execute(f"ALTER TABLE {target} ADD {column_def}")
            else:
                transaction.execute(f"CREATE TABLE {target} ({', '.join(column_defs)})")

    def replace(self, rows: DataFrame, note: CommitMetadata = None) -> None:
        """Overwrite the table's contents with `rows`."""
        self._write(rows, rows.count(), note, clear=True)

    def append(self, rows: DataFrame, note: CommitMetadata = None) -> None:
        """Append `rows` to the table."""
        self._write(rows, rows.count(), note)

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        note: CommitMetadata = None,
        batch_rows: int | None = None,
    ) -> None:
        """Upsert a batch that has one row per key. Pass `batch_rows` to avoid recounting it."""
        self._write(
            batch, batch.count() if batch_rows is None else batch_rows, note, keys
        )

    def _definition(self, column: StructField) -> str:
        data_type = self.database.column_type(
            column.dataType, self.text_lengths.get(column.name)
        )
        return f"{self.database.quoted(column.name)} {data_type}"

    def _write(
        self,
        rows: DataFrame,
        expected_count: int,
        note: CommitMetadata,
        merge_keys: Sequence[str] = (),
        clear: bool = False,
    ) -> None:
        write_id = uuid4().hex

        def attempt_write() -> None:
            last_receipt = self._receipt()
            # Keep retries idempotent: a commit can succeed even if the connection drops before
            # it is acknowledged.
            if last_receipt.get("write_id") != write_id:
                self.create(rows.schema)
                receipt = {
                    "write_id": write_id,
                    "note": note or last_receipt.get("note"),
                }
                with self._staged(rows, merge_keys) as statements:
                    self._publish(statements, expected_count, receipt, clear)

        self.database.retries.run(attempt_write)

    @contextmanager
    def _staged(
        self, rows: DataFrame, merge_keys: Sequence[str]
    ) -> Iterator[_StagingStatements]:
        database = self.database
        staging_name = f"stage_{uuid4().hex[:20]}"
        quoted = {
            column.lower(): database.quoted(column) for column in self.schema.names
        }
        statements = _StagingStatements(
            database.product,
            target=database.qualified(self.name),
            staging=database.qualified(staging_name),
            columns=[quoted[column.lower()] for column in rows.columns],
            text_columns=[
                quoted[name.lower()] for name, dtype in rows.dtypes if dtype == "string"
            ],
            merge_keys=[quoted[key.lower()] for key in merge_keys],
        )
        with database.transaction() as transaction:
            transaction.execute(statements.create())
        try:
            database.insert(rows, staging_name)
            yield statements
        finally:
            # The data may already be committed, so a cleanup failure must not fail the write.
            try:
                with database.transaction() as transaction:
                    transaction.execute(f"DROP TABLE {statements.staging}")
            except Py4JJavaError:
                log.warning("Could not drop the staging table %s", staging_name)

    def _publish(
        self,
        statements: _StagingStatements,
        expected_count: int,
        receipt: Mapping[str, Any],
        clear: bool,
    ) -> None:
        receipts = self._receipts_table()

        def validate_staged_count(transaction: Transaction) -> None:
            if (
                staged_count := transaction.count(statements.staging)
            ) != expected_count:
                raise TransientError(
                    f"Staged {staged_count} rows for {self.name}, not {expected_count}"
                )

        with self.database.transaction() as transaction:
            validate_staged_count(transaction)
            if clear:
                transaction.execute(f"DELETE FROM {statements.target}")
            payload = json.dumps(
                {**receipt, "inserted": transaction.count(statements.new_rows())}
            )
            transaction.execute(statements.move())
            # Check again, as a zombie task may have committed to staging in the meantime.
            validate_staged_count(transaction)
            transaction.execute(
                f"DELETE FROM {receipts} WHERE table_name = ?", self.name.lower()
            )
            transaction.execute(
                f"INSERT INTO {receipts} VALUES (?, ?)", self.name.lower(), payload
            )

    def _receipt(self) -> dict[str, Any]:
        if not self.database.stored_name(RECEIPTS_TABLE):
            return {}
        query = f"SELECT receipt FROM {self.database.qualified(RECEIPTS_TABLE)} WHERE table_name = ?"
        with self.database.transaction() as transaction:
            return json.loads(transaction.value(query, self.name.lower()) or "{}")

    def _receipts_table(self) -> str:
        with _receipts_creation_lock:
            receipts = self.database.qualified(RECEIPTS_TABLE)
            if not self.database.stored_name(RECEIPTS_TABLE):
                with self.database.transaction() as transaction:
                    transaction.execute(f"CREATE TABLE {receipts} ({_RECEIPT_COLUMNS})")
        return receipts
