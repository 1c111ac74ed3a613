"""Apply source-to-target column mappings and validate rows against the target's constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from shiftproof.functions.cleaning import (
    interval_text,
    parse_finite_double,
    nullify_non_finite,
)
from shiftproof.functions.conversion import convert, requires_parsing
from shiftproof.functions.logic import concat_matching_labels, any_of, holds
from shiftproof.functions.text import column_named, trim_to_null

BAD_COLUMNS = "bad_columns"
# Holds the raw text of a record that the reader could not parse. Such rows are always rejected.
UNPARSED_RECORD = "unparsed_record"
NUMBER, INTERVAL = "number", "interval"


@dataclass(frozen=True)
class ColumnMapping:
    """Mapping of one source column to the target. The name and type default to the source's.

    `data_type` is a Spark type such as 'decimal(10,2)'. `max_length` counts code points, including
    trailing spaces. A `required` column is not nullable. Mappings that are not `approved` are
    ignored, and their columns are never read.

    NaN and infinite values always become null. `cleanup` declares the column's logical type, so
    its values are normalized instead of rejected. With 'number', a numeric string of any length is
    parsed to the nearest value for a floating-point target, or to null if it is not numeric. With
    'interval', a number of seconds is formatted as '+1 12:30:45' for a string target.
    """

    source: str
    target: str | None = None
    data_type: str | None = None
    max_length: int | None = None
    required: bool = False
    approved: bool = True
    cleanup: str | None = None

    def __post_init__(self):
        if self.cleanup not in (None, NUMBER, INTERVAL):
            raise ValueError(f"{self.source} has the unknown cleanup {self.cleanup}")

    @property
    def name(self) -> str:
        """The column's name in the target."""
        return self.target or self.source


def approved_columns(mappings: Sequence[ColumnMapping]) -> list[ColumnMapping]:
    """Return the approved mappings. Raise if there are none, since loading requires approval."""
    approved = [mapping for mapping in mappings if mapping.approved]
    if not approved:
        raise ValueError("No column mapping is approved")
    return approved


def map_column_value(df: DataFrame, mapping: ColumnMapping) -> Column:
    """Convert a source column to its target type, returning null where conversion fails."""
    value, source_type, target_type = _clean_source_value(df, mapping)
    if source_type == target_type:
        return value
    return nullify_non_finite(convert(value, source_type, target_type), target_type)


def apply_mapping(
    df: DataFrame, mappings: Sequence[ColumnMapping], *extra_cols: Column
) -> DataFrame:
    """Select, rename and convert the approved columns. Failed conversions become null.

    `extra_cols` are additional output columns, evaluated against the unmapped input.
    """
    mapped_cols = [
        map_column_value(df, mapping).alias(mapping.name)
        for mapping in approved_columns(mappings)
    ]
    return df.select(*mapped_cols, *extra_cols)


def find_invalid_columns(df: DataFrame, mappings: Sequence[ColumnMapping]) -> Column:
    """Return the comma-separated names of a row's invalid source columns, or an empty string."""
    return concat_matching_labels(_violations_by_column(df, mappings))


def is_loadable(df: DataFrame, mappings: Sequence[ColumnMapping]) -> Column:
    """Return whether all of a row's mapped values are valid for the target."""
    return ~any_of(_violations_by_column(df, mappings).values())


def map_loadable_rows(
    df: DataFrame, mappings: Sequence[ColumnMapping], *extra_cols: Column
) -> DataFrame:
    """Filter to valid rows and apply the mappings."""
    return apply_mapping(df.filter(is_loadable(df, mappings)), mappings, *extra_cols)


def rejected_rows(df: DataFrame, mappings: Sequence[ColumnMapping]) -> DataFrame:
    """Return the invalid rows with all their original values, plus `bad_columns`."""
    rejected = df.filter(~is_loadable(df, mappings))
    return rejected.withColumn(BAD_COLUMNS, find_invalid_columns(df, mappings))


def apply_lossless_mapping(
    df: DataFrame, mappings: Sequence[ColumnMapping]
) -> DataFrame:
    """Return the expected result of a lossless load: all rows mapped, without numeric rounding."""

    def map_losslessly(mapping: ColumnMapping) -> Column:
        value, source_type, target_type = _clean_source_value(df, mapping)
        if isinstance(source_type, NumericType) and isinstance(
            target_type, NumericType
        ):
            return value
        return map_column_value(df, mapping)

    return df.select(
        [
            map_losslessly(mapping).alias(mapping.name)
            for mapping in approved_columns(mappings)
        ]
    )


def _clean_source_value(
    df: DataFrame, mapping: ColumnMapping
) -> tuple[Column, DataType, DataType]:
    """Return the cleaned source value, its type after cleanup, and the target type."""
    value, (source_type, target_type) = column_named(mapping.source), _resolve_types(
        df, mapping
    )
    match source_type, target_type:
        case StringType(), FloatType() | DoubleType() if mapping.cleanup == NUMBER:
            return parse_finite_double(value), DoubleType(), target_type
        case IntegralType(), StringType() if mapping.cleanup == INTERVAL:
            return interval_text(value), target_type, target_type
    return nullify_non_finite(value, source_type), source_type, target_type


def _resolve_types(df: DataFrame, mapping: ColumnMapping) -> tuple[DataType, DataType]:
    for field in df.schema:
        if field.name.lower() == mapping.source.lower():
            declared_type = mapping.data_type and DataType.fromDDL(mapping.data_type)
            return field.dataType, declared_type or field.dataType
    raise ValueError(f"The source has no column {mapping.source}")


def _violations_by_column(
    df: DataFrame, mappings: Sequence[ColumnMapping]
) -> dict[str, Column]:
    violations: dict[str, list[Column]] = {}
    for mapping in approved_columns(mappings):
        violations.setdefault(mapping.source, []).extend(
            _build_violation_conditions(df, mapping)
        )
    if UNPARSED_RECORD in df.columns:
        violations[UNPARSED_RECORD] = [F.col(UNPARSED_RECORD).isNotNull()]
    return {
        source: holds(any_of(conditions))
        for source, conditions in violations.items()
        if conditions
    }


def _build_violation_conditions(df: DataFrame, mapping: ColumnMapping) -> list[Column]:
    source_value, source_type, target_type = _clean_source_value(df, mapping)
    if (
        source_type == target_type
        and not mapping.required
        and mapping.max_length is None
    ):
        return []
    mapped_value = map_column_value(df, mapping)
    conditions = []
    if mapping.required:
        conditions.append(mapped_value.isNull())
    elif source_type != target_type:
        if requires_parsing(source_type, target_type):
            source_value = trim_to_null(source_value)
        conditions.append(source_value.isNotNull() & mapped_value.isNull())
    if mapping.max_length is not None:
        conditions.append(F.length(mapped_value) > mapping.max_length)
    return conditions
