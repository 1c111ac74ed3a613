"""Recover a partial load by reprocessing quarantined rows, without re-reading the source."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from shiftproof.functions.logic import null_to_zero
from shiftproof.functions.numbers import MAX_PRECISION
from shiftproof.operators.mapping import ColumnMapping, is_loadable, map_column_value
from shiftproof.plans.loading import LoadResult, load_table
from shiftproof.plans.spec import LoadMode, TablePlan
from shiftproof.sources.warehouse import Run, Warehouse


@dataclass(frozen=True)
class WidenedColumn:
    """A target column whose type was widened to fit a quarantined value."""

    column_name: str
    old_type: str
    new_type: str


@dataclass(frozen=True)
class RecoveryResult:
    """The widened `plan` to use for future loads, plus the target and missing row counts."""

    plan: TablePlan
    widened: list[WidenedColumn]
    target_rows: int
    missing_rows: int


def recover_rejected(
    warehouse: Warehouse, plan: TablePlan, load_result: LoadResult
) -> RecoveryResult:
    """Widen lengths and precisions just enough to fit a reload's rejected rows, then append them.

    The schema change and rows are committed atomically, without rewriting existing rows. Rows are
    appended by key, so recovery is idempotent. Rows with other errors stay quarantined and are
    reported as `missing_rows`: the number of rows originally read minus the target row count.
    """
    if (
        warehouse.database
        or not plan.keys
        or not LoadMode(load_result.load_mode).replaces
    ):
        raise ValueError(
            "Only the reload of a table with a key, into a folder, can be recovered"
        )
    if not load_result.failed_rows:
        return RecoveryResult(plan, [], load_result.target_rows, missing_rows=0)
    run = Run()
    rejected_df = warehouse.quarantined_by(plan.name, Run(load_result.run_id))
    required_sizes = rejected_df.agg(
        *[
            null_to_zero(F.max(_required_size(rejected_df, column)))
            for column in plan.columns
        ]
    ).first()
    widened_plan = replace(
        plan, columns=list(map(_widen_column, plan.columns, required_sizes))
    )
    loadable_df = rejected_df.filter(is_loadable(rejected_df, widened_plan.columns))
    target_rows = load_table(
        warehouse, widened_plan, loadable_df, LoadMode.APPEND, run
    ).target_rows

    widened_columns = [
        WidenedColumn(old.name, _format_declared_type(old), _format_declared_type(new))
        for old, new in zip(plan.columns, widened_plan.columns)
        if old != new
    ]
    recovery = RecoveryResult(
        widened_plan, widened_columns, target_rows, load_result.rows_read - target_rows
    )
    if recovery.missing_rows:
        partial_state = {
            "last_status": load_result.status,
            "last_failed_rows": recovery.missing_rows,
        }
        warehouse.control.update(plan.name, **partial_state)
    warehouse.write_report("recoveries", f"{run.stamp}-{plan.name}", [asdict(recovery)])
    return recovery


def _get_decimal_type(column: ColumnMapping) -> DecimalType | None:
    declared_type = column.data_type and DataType.fromDDL(column.data_type)
    return declared_type if isinstance(declared_type, DecimalType) else None


def _required_size(df: DataFrame, column: ColumnMapping) -> Column:
    """Return the length or precision each value requires, or 0 if the column has neither limit."""
    if column.approved and column.max_length is not None:
        return F.length(map_column_value(df, column))
    if column.approved and (decimal_type := _get_decimal_type(column)):
        max_precision_mapping = replace(
            column, data_type=f"decimal({MAX_PRECISION},{decimal_type.scale})"
        )
        integer_part = F.floor(F.abs(map_column_value(df, max_precision_mapping))).cast(
            "string"
        )
        return F.length(F.ltrim(integer_part, F.lit("0"))) + decimal_type.scale
    return F.lit(0)


def _widen_column(column: ColumnMapping, size: int) -> ColumnMapping:
    if column.max_length is not None:
        return replace(column, max_length=max(column.max_length, size))
    if (decimal_type := _get_decimal_type(column)) and size > decimal_type.precision:
        return replace(column, data_type=f"decimal({size},{decimal_type.scale})")
    return column


def _format_declared_type(column: ColumnMapping) -> str:
    if column.max_length is None:
        return column.data_type
    return f"{column.data_type or 'string'}({column.max_length})"
