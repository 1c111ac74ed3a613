"""Loads with an intermediate step: staging files, or a split into valid and rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shiftproof.operators.mapping import ColumnMapping, map_loadable_rows, rejected_rows
from shiftproof.plans.batch import with_required_keys
from shiftproof.plans.loading import LoadResult, load_table
from shiftproof.plans.spec import LoadMode, TablePlan
from shiftproof.sources.delimited import read_delimited, write_delimited
from shiftproof.sources.warehouse import Run, Warehouse


def load_staged_files(
    warehouse: Warehouse, table_name: str, staging_dir: str, schema: StructType
) -> LoadResult:
    """Overwrite a table from delimited files, quarantining malformed records."""
    plan = TablePlan(
        table_name, staging_dir, [ColumnMapping(name) for name in schema.names]
    )
    staged_df = read_delimited(warehouse.spark, staging_dir, schema)
    return load_table(warehouse, plan, staged_df, LoadMode.TRUNCATE_RELOAD)


def load_via_staging(
    warehouse: Warehouse, table_name: str, source: DataFrame
) -> LoadResult:
    """Export a table to a staging directory, load it from there and verify the row count."""
    staging_dir = warehouse.path(f"staging/{table_name}/{Run().stamp}")
    write_delimited(source, staging_dir)
    result = load_staged_files(warehouse, table_name, staging_dir, source.schema)
    source_rows = source.count()
    if result.target_rows != source_rows:
        raise RuntimeError(
            f"{table_name} holds {result.target_rows} of {source_rows} staged rows"
        )
    return result


def append_or_quarantine(
    warehouse: Warehouse, plan: TablePlan, batch_df: DataFrame
) -> None:
    """Append a batch's loadable rows and quarantine the rest, including rows with null keys."""
    columns = with_required_keys(plan).columns
    warehouse.quarantine(plan.name, Run(), rejected_rows(batch_df, columns))
    warehouse.table(plan.name).append(map_loadable_rows(batch_df, columns))
