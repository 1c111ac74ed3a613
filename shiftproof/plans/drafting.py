"""Generate a draft migration plan from source tables for manual review."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.functions.logic import PASS
from shiftproof.functions.naming import CONVENTIONS, looks_like_key
from shiftproof.operators.integrity import compute_key_statistics
from shiftproof.operators.mapping import ColumnMapping
from shiftproof.plans.spec import TablePlan
from shiftproof.session import run_concurrently
from shiftproof.sources.interfaces import ForeignKey, Source


@dataclass(frozen=True)
class NamingRules:
    """Rules for deriving target names from source names; `convention` is one of `CONVENTIONS`."""

    convention: str = "preserve"
    table_prefix: str = ""

    def columns(self, spark: SparkSession, names: Sequence[str]) -> dict[str, str]:
        """Map each source column name to its target name."""
        converted = F.transform(
            F.lit(list(names)), lambda name: CONVENTIONS[self.convention](name)
        )
        return dict(zip(names, spark.range(1).select(converted).first()[0]))

    def tables(self, spark: SparkSession, names: Sequence[str]) -> dict[str, str]:
        """Map each source table name to its target name."""
        return {
            old: self.table_prefix + new
            for old, new in self.columns(spark, names).items()
        }


def resolve_table_names(source: Source, requested: Iterable[str]) -> list[str]:
    """Resolve requested names to source table names case-insensitively, ignoring unknown names."""
    requested_lower = {name.lower() for name in requested}
    return [name for name in source.table_names() if name.lower() in requested_lower]


def draft_table_plans(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str],
    naming: NamingRules = NamingRules(),
    excluded_columns: Collection[str] = (),
) -> list[TablePlan]:
    """Build plans to copy the tables with their types, primary keys and foreign keys between them.

    `excluded_columns`, given as 'table.column', are listed in the plan but not approved.
    """
    table_names = naming.tables(spark, tables)
    excluded = {name.lower() for name in excluded_columns}

    def draft_plan(table: str) -> TablePlan:
        df = source.read(table)
        column_names = naming.columns(spark, df.columns)
        included = {
            old: new
            for old, new in column_names.items()
            if f"{table}.{old}".lower() not in excluded
        }
        columns = [
            ColumnMapping(
                old, target=None if new == old else new, approved=old in included
            )
            for old, new in column_names.items()
        ]
        key = source.primary_key(table) or infer_primary_key(
            df.drop(*column_names.keys() - included.keys())
        )
        foreign_keys = _map_foreign_keys(
            source.foreign_keys(table), table_names, included
        )
        return TablePlan(
            table_names[table],
            table,
            columns,
            [column_names[name] for name in key],
            foreign_keys,
        )

    return run_concurrently(spark, draft_plan, tables)


def infer_primary_key(df: DataFrame) -> list[str]:
    """Infer a primary key from column names, accepting it only if it uniquely identifies every row.

    Tries the first ID-like column, then all ID-like columns as a composite key; if there are none,
    tries the first column. A wrong key would make a load treat distinct rows as duplicates.
    """
    key_like_names = F.filter(F.lit(df.columns), looks_like_key)
    id_columns = (
        df.sparkSession.range(1).select(key_like_names).first()[0] or df.columns[:1]
    )
    candidates = [id_columns[:1], id_columns] if len(id_columns) > 1 else [id_columns]
    return next(
        (
            key
            for key in candidates
            if compute_key_statistics(df, key).first().status == PASS
        ),
        [],
    )


def _map_foreign_keys(
    foreign_keys: Iterable[ForeignKey],
    table_names: Mapping[str, str],
    column_names: Mapping[str, str],
) -> list[ForeignKey]:
    """Map foreign keys to target names, keeping those whose parent and columns are all migrated."""
    return [
        ForeignKey(
            [column_names[name] for name in key.columns], table_names[key.parent]
        )
        for key in foreign_keys
        if key.parent in table_names and column_names.keys() >= set(key.columns)
    ]
