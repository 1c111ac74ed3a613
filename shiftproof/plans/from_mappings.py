"""Build table plans for loading and validation from reviewed column mappings."""

import re
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shiftproof.functions.declared_types import base_type
from shiftproof.functions.target_types import creatable_type, is_required
from shiftproof.functions.text import normalize_identifier
from shiftproof.operators.mapping import INTERVAL, NUMBER, ColumnMapping
from shiftproof.operators.mapping_review import get_current_mappings
from shiftproof.plans.spec import TablePlan

# Target types grouped by Spark type. Unlisted types map to string, except for decimals.
_SPARK_TYPES = {
    "boolean": ["BIT"],
    "smallint": ["TINYINT", "SMALLINT"],
    "int": ["INT", "INTEGER"],
    "bigint": ["BIGINT"],
    "float": ["REAL"],
    "double": ["FLOAT"],
    "decimal(19,4)": ["MONEY"],
    "decimal(10,4)": ["SMALLMONEY"],
    "timestamp_ntz": ["DATETIME", "DATETIME2", "SMALLDATETIME"],
    "timestamp": ["DATETIMEOFFSET"],
    "binary": ["BINARY", "VARBINARY", "IMAGE"],
}
_DEFAULT_PRECISION_AND_SCALE = "18,0"


def build_plans_from_mappings(
    mappings: DataFrame, schema_name: str, key_of: Callable[[str], Sequence[str]]
) -> list[TablePlan]:
    """Build a plan for each source/target table pair in a schema's current, approved mappings.

    `key_of` returns a source table's key columns; the key is used only if all of them are approved.
    Raises ValueError if no mapping is approved, or an approved one has an unsupported target type.
    """
    detail_columns = [
        "source_type",
        "target_table",
        "target_column",
        "target_type",
        "is_nullable",
    ]
    schema_mappings = mappings.filter(F.col("schema_name") == schema_name)
    approved = get_current_mappings(
        schema_mappings, "approved", *detail_columns
    ).filter("approved")
    # Collects only one row per planned column to the driver.
    rows = sorted(
        approved.select(
            F.array(
                normalize_identifier("source_table"),
                normalize_identifier("target_table"),
            ).alias("pair"),
            "mapping_id",
            *[F.trim(name).alias(name) for name in ("source_table", "source_column")],
            *[F.trim(name).alias(name) for name in ("target_table", "target_column")],
            base_type("source_type").alias("source_type"),
            creatable_type(F.col("source_type"), F.col("target_type")).alias(
                "target_type"
            ),
            is_required("is_nullable").alias("required"),
        ).collect()
    )
    if not rows:
        raise ValueError(f"No column mapping of {schema_name} is approved")
    return [
        _build_table_plan(list(group), key_of)
        for _, group in groupby(rows, lambda row: row.pair)
    ]


def _build_table_plan(
    rows: Sequence[Row], key_of: Callable[[str], Sequence[str]]
) -> TablePlan:
    columns = [_build_column_mapping(row) for row in rows]
    target_names = {column.source.lower(): column.name for column in columns}
    keys = [target_names.get(name.lower()) for name in key_of(rows[0].source_table)]
    return TablePlan(
        rows[0].target_table, rows[0].source_table, columns, keys if all(keys) else []
    )


def _build_column_mapping(row: Row) -> ColumnMapping:
    if row.target_type is None:
        raise ValueError(
            f"{row.source_table}.{row.source_column} has no usable target type"
        )
    type_name, size = re.fullmatch(r"(\w+)(?:\((.*)\))?", row.target_type).groups("")
    data_type = next(
        (
            spark_type
            for spark_type, sql_types in _SPARK_TYPES.items()
            if type_name in sql_types
        ),
        "string",
    )
    if type_name in ("DECIMAL", "NUMERIC"):
        data_type = f"decimal({size or _DEFAULT_PRECISION_AND_SCALE})"
    cleanup_by_type = {"NUMBER": NUMBER, "INTERVAL DAY TO SECOND": INTERVAL}
    return ColumnMapping(
        row.source_column,
        target=None if row.target_column == row.source_column else row.target_column,
        data_type=data_type,
        max_length=(
            int(size)
            if size.isdigit() and type_name.endswith(("CHAR", "BINARY"))
            else None
        ),
        required=row.required,
        cleanup=cleanup_by_type.get(row.source_type),
    )
