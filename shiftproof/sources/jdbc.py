"""JDBC database access: table and key metadata, parallel reads and writes, and transactions."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import groupby
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, StringType, StructType

from shiftproof.functions.declared_types import MAX_SIZED_TEXT_LENGTH
from shiftproof.retries import RetryPolicy
from shiftproof.sources.interfaces import ForeignKey, Watermark
from shiftproof.sources.jdbc_ranges import Range, RangePartitioner

# Portable row count: COUNT(*) overflows at two billion rows in some dialects.
_ROW_COUNT_SQL = "COALESCE(SUM(CAST(1 AS DECIMAL(19))), 0)"
_ALL_ROWS_PREDICATE = "1 = 1"
_STANDARD_OFFSET_CLAUSE = "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY"
_OFFSET_CLAUSE_BY_DIALECT = dict.fromkeys(
    ["mysql", "mariadb", "sqlite"], "LIMIT 1 OFFSET {}"
)
_TABLE_TYPES = ("TABLE", "PARTITIONED TABLE")
# Maps the java.sql.Types codes that support range partitioning to their type category.
_SORTABLE_TYPES = {
    **dict.fromkeys([-6, -5, 2, 3, 4, 5], "number"),
    **dict.fromkeys([-15, -9, 1, 12], "text"),
    91: "Date",
    93: "Timestamp",
}


@dataclass(frozen=True)
class Transaction:
    """Runs statements in one transaction, binding string parameters to `?` placeholders."""

    connection: JavaObject

    def execute(self, statement: str, *params: str) -> None:
        """Execute a statement that returns no rows."""
        with closing(self._prepared(statement, params)) as prepared:
            prepared.execute()

    def value(self, query: str, *params: str) -> str | None:
        """Return the first column of the first row as a string, or None if there are no rows."""
        with closing(self._prepared(query, params)) as prepared:
            result = prepared.executeQuery()
            return result.getString(1) if result.next() else None

    def count(self, from_clause: str) -> int:
        """Return the row count for `from_clause`, the SQL that follows the FROM keyword."""
        return int(self.value(f"SELECT {_ROW_COUNT_SQL} FROM {from_clause}"))

    def sortable_columns(self, table: str) -> dict[str, str]:
        """Return the type category of each column comparable to a literal, which excludes LOBs."""
        with closing(
            self._prepared(f"SELECT * FROM {table} WHERE 1 = 0", ())
        ) as prepared:
            metadata = prepared.executeQuery().getMetaData()
            categories = {}
            for index in range(1, metadata.getColumnCount() + 1):
                is_uuid = metadata.getColumnTypeName(index).lower() == "uuid"
                category = (
                    "text"
                    if is_uuid
                    else _SORTABLE_TYPES.get(metadata.getColumnType(index))
                )
                if category:
                    categories[metadata.getColumnLabel(index)] = category
            return categories

    def _prepared(self, statement: str, params: Sequence[str]) -> JavaObject:
        prepared = self.connection.prepareStatement(statement)
        for position, value in enumerate(params, start=1):
            prepared.setString(position, value)
        return prepared


@dataclass(frozen=True)
class Database:
    """A JDBC `Source`. `url` and `properties` may hold credentials, so the repr omits them.

    Tables are resolved in `schema` or the user's default schema, falling back to their upper- and
    lowercase names. At most `max_connections` tasks read or write a table concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    batch_size: int = 5_000
    max_connections: int = 32
    least_part_rows: int = 50_000
    retries: RetryPolicy = RetryPolicy()

    @property
    def product(self) -> str:
        """The database product from the JDBC URL, such as 'sqlserver'."""
        return self.url.split(":")[1].lower()

    def table_names(self) -> list[str]:
        """Return all table names as stored in the catalog."""
        return sorted(
            name for name, kind in self._tables_like("%") if kind in _TABLE_TYPES
        )

    def stored_name(self, table: str) -> str | None:
        """Return a table or view name as stored in the catalog, or None if it does not exist."""
        for candidate in dict.fromkeys([table, table.upper(), table.lower()]):
            for name, _ in self._tables_like(candidate):
                if name.lower() == table.lower():
                    return name
        return None

    def qualified(self, table: str) -> str:
        """Return the quoted, qualified table name. The table does not have to exist."""
        parts = filter(None, [self.schema, self.stored_name(table) or table])
        return ".".join(map(self.quoted, parts))

    def quoted(self, name: str) -> str:
        """Quote an identifier for this database's dialect."""
        return self._dialect().quoteIdentifier(name)

    def primary_key(self, table: str) -> list[str]:
        """Return the primary key columns in key order, or an empty list if no key is declared."""
        fields = ["KEY_SEQ", "COLUMN_NAME"]
        rows = self._dictionary("getPrimaryKeys", [self.stored_name(table)], fields)
        return [column for _, column in sorted(rows)]

    def foreign_keys(self, table: str) -> list[ForeignKey]:
        """Return foreign keys that reference a primary key, with columns in primary key order."""
        fields = ["FK_NAME", "PKTABLE_NAME", "PKCOLUMN_NAME", "FKCOLUMN_NAME"]
        rows = self._dictionary("getImportedKeys", [self.stored_name(table)], fields)
        constraints = []
        for (_, parent), fk_rows in groupby(sorted(rows), lambda row: row[:2]):
            pk_to_fk = {pk_column: fk_column for *_, pk_column, fk_column in fk_rows}
            parent_key = self.primary_key(parent) if self.stored_name(parent) else []
            if set(parent_key) == set(pk_to_fk):
                constraints.append(
                    ForeignKey([pk_to_fk[column] for column in parent_key], parent)
                )
        return constraints

    def read(
        self, table: str, keys: Sequence[str] = (), after: Watermark | None = None
    ) -> DataFrame:
        """Read a table lazily, with column pruning and predicate pushdown.

        Tables larger than `least_part_rows` are read in parallel, in balanced partitions. These are
        split on `keys` and, if needed, on other numeric, temporal and short text columns.
        Partitions do not share a snapshot, so a table without keys should not change during the
        read. `table` may also be a parenthesised subquery with an alias, for example to expose a
        pseudo-column as the watermark.
        """
        name = table if table.startswith("(") else self.qualified(table)
        predicates = self.retries.run(lambda: self._even_parts(name, keys, after))
        return self._reader().jdbc(self.url, name, predicates=predicates)

    def columns(self, table: str) -> StructType:
        """Return a table's schema without counting or reading its rows."""
        return self._reader().jdbc(self.url, self.qualified(table)).schema

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows in batches, creating the table if needed. Each task commits independently."""
        writer = df.write.options(**self._options(), numPartitions=self.max_connections)
        writer.jdbc(self.url, self.qualified(table), mode="append")

    def column_type(self, data_type: DataType, max_length: int | None = None) -> str:
        """Map a Spark type to a database column type. `max_length` applies only to strings."""
        if (
            max_length
            and isinstance(data_type, StringType)
            and max_length <= MAX_SIZED_TEXT_LENGTH
        ):
            # SQL Server's VARCHAR would replace most Unicode characters with question marks.
            return f"{'NVARCHAR' if self.product == 'sqlserver' else 'VARCHAR'}({max_length})"
        sql = self.spark._jvm.org.apache.spark.sql
        jvm_type = sql.types.DataType.fromJson(data_type.json())
        jdbc_type = sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, self._dialect()
        )
        return jdbc_type.databaseTypeDefinition()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _even_parts(
        self, table: str, keys: Sequence[str], after: Watermark | None
    ) -> list[str]:
        """Build predicates that cover every row once and balance the rows above the watermark."""
        with self.transaction() as transaction:
            categories = transaction.sortable_columns(table)
            stored_names = {name.lower(): name for name in categories}
            row_filter = _ALL_ROWS_PREDICATE
            if after and (watermark_col := stored_names.get(after.column.lower())):
                row_filter = f"{self.quoted(watermark_col)} > {self._literal(after.value, categories[watermark_col])}"
            sortable_keys = filter(
                None, (stored_names.get(key.lower()) for key in keys)
            )
            columns = {
                self.quoted(name): categories[name]
                for name in [*sortable_keys, *categories]
            }

            def count_rows(predicate: str) -> int:
                return transaction.count(f"{table} WHERE {row_filter} AND {predicate}")

            def get_value_at(column: str, predicate: str, offset: int) -> str | None:
                query = (
                    f"SELECT {column} FROM {table} WHERE {row_filter} AND {predicate}"
                )
                offset_clause = _OFFSET_CLAUSE_BY_DIALECT.get(
                    self.product, _STANDARD_OFFSET_CLAUSE
                ).format(offset)
                value = transaction.value(f"{query} ORDER BY {column} {offset_clause}")
                return None if value is None else self._literal(value, columns[column])

            full_range = Range(_ALL_ROWS_PREDICATE, count_rows(_ALL_ROWS_PREDICATE))
            rows_per_partition = max(
                self.least_part_rows, math.ceil(full_range.rows / self.max_connections)
            )
            partitioner = RangePartitioner(count_rows, get_value_at, rows_per_partition)
            return partitioner.parts(partitioner.ranges(full_range, list(columns)))

    def _literal(self, value: str, category: str) -> str:
        if category == "number":
            return f"{Decimal(value):f}"
        if category == "text":
            return (
                "N" if self.product == "sqlserver" else ""
            ) + self._dialect().compileValue(value)
        return self._dialect().compileValue(
            getattr(self.spark._jvm.java.sql, category).valueOf(value)
        )

    def _tables_like(self, pattern: str) -> list[tuple[str, str]]:
        return self._dictionary(
            "getTables", [pattern, None], ["TABLE_NAME", "TABLE_TYPE"]
        )

    def _dictionary(
        self, method: str, args: list[Any], fields: Sequence[str]
    ) -> list[tuple]:
        """Call a JDBC `DatabaseMetaData` method for the schema and return `fields` of each row."""
        with self.transaction() as transaction:
            connection = transaction.connection
            namespace = connection.getCatalog(), self.schema or connection.getSchema()
            rows = []
            with closing(
                getattr(connection.getMetaData(), method)(*namespace, *args)
            ) as result:
                while result.next():
                    rows.append(tuple(map(result.getObject, fields)))
            return rows

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**self._options())

    def _options(self) -> dict[str, object]:
        batch_options = {"fetchsize": self.batch_size, "batchsize": self.batch_size}
        return {"preferTimestampNTZ": True, **batch_options, **self.properties}

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
