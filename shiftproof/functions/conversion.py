"""Strict type conversions that return null for malformed or out-of-range values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shiftproof.functions.logic import first_matching_label
from shiftproof.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    trim_to_null,
    is_full_match,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"
_FLOAT_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"

# Required string format for each target type. A plain cast is more lenient: it would accept '2024'
# as a date and 'yes' as a boolean.
_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (DecimalType, DECIMAL_PATTERN),
    (FractionalType, _FLOAT_PATTERN),
    (BooleanType, "[01]"),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _TIMESTAMP_PATTERN),
    (TimestampType, _TIMESTAMP_PATTERN + r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"),
)


def requires_parsing(source_type: DataType, target_type: DataType) -> bool:
    """Return whether converting between the types requires parsing a string."""
    return (
        isinstance(source_type, StringType)
        and _get_type_pattern(target_type) is not None
    )


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to `target_type`, returning null on failure. Ties round away from zero."""
    if source_type == target_type:
        return value
    if requires_parsing(source_type, target_type):
        text = F.trim(value)
        return F.when(
            is_full_match(text, _get_type_pattern(target_type)),
            text.try_cast(target_type),
        )
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.round(value).try_cast(target_type)
    return value.try_cast(target_type)


def date_problem(date_text: Column) -> Column:
    """Return the validation error for a year-month-day string, or null if it is valid.

    Valid dates range from 0001-01-01 to 9999-12-31.
    """
    text = trim_to_null(date_text)
    year_digits = F.length(F.ltrim(F.substring_index(text, "-", 1), F.lit("0")))
    return first_matching_label(
        {
            "malformed": ~is_full_match(text, r"-?[0-9]{4,}-[0-9]{2}-[0-9]{2}"),
            "before_range": year_digits == 0,
            "after_range": year_digits > 4,
            "no_such_day": text.isNotNull()
            & F.right(text, F.lit(10)).try_cast("date").isNull(),
        }
    )


def _get_type_pattern(data_type: DataType) -> str | None:
    return next(
        (
            pattern
            for type_class, pattern in _TYPE_PATTERNS
            if isinstance(data_type, type_class)
        ),
        None,
    )
