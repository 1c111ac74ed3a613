"""Migration plan definitions: tables, column mappings, keys and load modes."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame

from shiftproof.operators.mapping import ColumnMapping, approved_columns
from shiftproof.sources.database_table import DatabaseTable
from shiftproof.sources.interfaces import ForeignKey, Watermark, Source, Target
from shiftproof.sources.warehouse import Warehouse


class LoadMode(StrEnum):
    """How source rows are written to the target.

    APPEND              insert the first row for each new key; without keys, insert every row
    TRUNCATE_RELOAD     overwrite the target
    FULL                overwrite the target, unless the source is empty
    UPSERT              update existing keys and insert new ones; source keys must be unique
    INCREMENTAL         upsert the latest version of each row above the watermark
    INCREMENTAL_APPEND  append the rows above the watermark
    """

    APPEND = "append"
    TRUNCATE_RELOAD = "truncate_reload"
    FULL = "full"
    UPSERT = "upsert"
    INCREMENTAL = "incremental"
    INCREMENTAL_APPEND = "incremental_append"

    @property
    def replaces(self) -> bool:
        """Whether the target is overwritten."""
        return self in (LoadMode.TRUNCATE_RELOAD, LoadMode.FULL)

    @property
    def merges(self) -> bool:
        """Whether rows are upserted, which requires every row to have a key."""
        return self in (LoadMode.UPSERT, LoadMode.INCREMENTAL)

    @property
    def follows_mark(self) -> bool:
        """Whether only rows above the stored watermark are read."""
        return self in (LoadMode.INCREMENTAL, LoadMode.INCREMENTAL_APPEND)


@dataclass(frozen=True)
class TablePlan:
    """Configuration for loading the table `source` into the target table `name`.

    `keys` and `foreign_keys` use target column names; `mark_column` and `arrival_order` use source
    names. `mark_column` is the watermark for incremental loads and increases with every change.
    `arrival_order` breaks ties between rows with the same key. `load_mode` overrides the
    migration's load mode.

    Two settings relax validation. `empty_is_null` is for systems that store empty strings as null.
    `key_faults_inherited` allows as many null or duplicate keys as the source has.
    """

    name: str
    source: str
    columns: Sequence[ColumnMapping]
    keys: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    mark_column: str | None = None
    arrival_order: Sequence[str] = ()
    load_mode: LoadMode | None = None
    empty_is_null: bool = False
    key_faults_inherited: bool = False

    @classmethod
    def unchanged(cls, source: str, columns: Sequence[str]) -> "TablePlan":
        """Build a plan that copies the columns as is to a target with the lowercase source name."""
        return cls(source.lower(), source, [ColumnMapping(name) for name in columns])

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> "TablePlan":
        """Build a plan from parsed JSON, where a bare column name denotes an identity mapping."""
        kwargs = dict(config)
        kwargs["columns"] = [
            (
                ColumnMapping(column)
                if isinstance(column, str)
                else ColumnMapping(**column)
            )
            for column in config["columns"]
        ]
        if "foreign_keys" in config:
            kwargs["foreign_keys"] = [
                ForeignKey(**key) for key in config["foreign_keys"]
            ]
        if "load_mode" in config:
            kwargs["load_mode"] = LoadMode(config["load_mode"])
        return cls(**kwargs)

    @property
    def target_columns(self) -> list[str]:
        """The target columns that a load writes."""
        return [column.name for column in approved_columns(self.columns)]

    @property
    def source_columns(self) -> list[str]:
        """The source columns that a load needs to read."""
        mapped_columns = [column.source for column in approved_columns(self.columns)]
        return list(
            {
                name.lower(): name for name in [*mapped_columns, *self.version_columns]
            }.values()
        )

    @property
    def version_columns(self) -> list[str]:
        """The source columns used to order versions of the same row."""
        return [name for name in (self.mark_column, *self.arrival_order) if name]

    @property
    def key_mappings(self) -> list[ColumnMapping]:
        """The approved mappings of the key columns, in key order."""
        mappings_by_name = {
            column.name.lower(): column for column in approved_columns(self.columns)
        }
        return [mappings_by_name[key.lower()] for key in self.keys]

    @property
    def parents(self) -> set[str]:
        """The tables referenced by this table's foreign keys, excluding self-references."""
        return {key.parent for key in self.foreign_keys} - {self.name}

    def source_in(self, source: Source, watermark: str | None = None) -> DataFrame:
        """Return a lazy scan of the source table, partitioned for reading above `watermark`."""
        lower_bound = (
            None if watermark is None else Watermark(self.mark_column, watermark)
        )
        return source.read(
            self.source, [column.source for column in self.key_mappings], lower_bound
        )

    def target_in(self, warehouse: Warehouse) -> Target:
        """Return the target table, using the warehouse's database if it has one."""
        if warehouse.database is None:
            return warehouse.table(self.name)
        max_lengths = {
            column.name: column.max_length
            for column in self.columns
            if column.max_length
        }
        return DatabaseTable(warehouse.database, self.name, self.keys, max_lengths)

    def require_complete(self) -> None:
        """Raise unless the approved columns include the key and have unambiguous target names."""
        name_counts = Counter(name.lower() for name in self.target_columns)
        if duplicate_names := [
            name for name, count in name_counts.items() if count > 1
        ]:
            raise ValueError(
                f"{self.name} has several approved mappings to each of {duplicate_names}"
            )
        if ambiguous_names := [
            name for name in name_counts if "." in name or "`" in name
        ]:
            raise ValueError(
                f"{self.name} needs target names without . and ` for {ambiguous_names}"
            )
        unmapped_keys = [key for key in self.keys if key.lower() not in name_counts]
        if unmapped_keys:
            raise ValueError(
                f"{self.name} has no approved mapping for its key: {unmapped_keys}"
            )

    def require_loadable(self, mode: LoadMode) -> None:
        """Raise unless the plan is complete and has any key or watermark columns `mode` needs."""
        self.require_complete()
        if mode.merges and not self.keys:
            raise ValueError(f"Loading {self.name} in mode {mode} needs key columns")
        if mode.follows_mark and not self.mark_column:
            raise ValueError(f"Loading {self.name} in mode {mode} needs a mark column")


@dataclass(frozen=True)
class MigrationPlan:
    """Table plans and load settings for migrating one schema."""

    schema_name: str
    tables: Sequence[TablePlan]
    load_mode: LoadMode = LoadMode.APPEND
    plan_id: int = 0
    tables_at_once: int = 4

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> "MigrationPlan":
        """Build a plan from parsed JSON with the same field names."""
        tables = [
            TablePlan.from_json(table_config) for table_config in config["tables"]
        ]
        mode = LoadMode(config.get("load_mode", LoadMode.APPEND))
        return cls(**{**config, "tables": tables, "load_mode": mode})

    def to_json(self) -> dict[str, Any]:
        """Return the plan as a JSON-serializable dict, omitting fields set to their default."""
        return _to_jsonable(self)

    def mode_of(self, table: TablePlan) -> LoadMode:
        """Return the table's load mode, falling back to the migration's."""
        return LoadMode(table.load_mode or self.load_mode)

    def require_complete(self) -> None:
        """Raise unless every table is loadable in its mode and every parent is in the plan."""
        names = [table.name for table in self.tables]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                "A plan needs at least one table, and each target only once"
            )
        for table in self.tables:
            table.require_loadable(self.mode_of(table))
            if missing_parents := sorted(table.parents.difference(names)):
                raise ValueError(
                    f"{table.name} refers to tables outside the plan: {missing_parents}"
                )


# Returns the source or target DataFrame for a table plan.
TableReader = Callable[[TablePlan], DataFrame]


def _to_jsonable(part: Any) -> Any:
    if isinstance(part, ColumnMapping) and part == ColumnMapping(part.source):
        return part.source
    if is_dataclass(part):
        non_default_fields = [
            field.name
            for field in fields(part)
            if getattr(part, field.name) != field.default
        ]
        return {name: _to_jsonable(getattr(part, name)) for name in non_default_fields}
    return list(map(_to_jsonable, part)) if isinstance(part, list | tuple) else part
