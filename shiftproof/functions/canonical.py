"""Canonical strings and digests for comparing values across data types and systems."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
)

from shiftproof.functions.numbers import FLOATING_TYPES, scale_of, sum_of_longs
from shiftproof.functions.text import column_named
from shiftproof.functions.times import (
    TEMPORAL_TYPES,
    as_utc_time,
    format_timestamp_micros,
)

NULL_TEXT = r"\N"

_WIDE_DECIMAL = DecimalType(38, 20)
# Matches an entire numeric string. The groups capture its normalized parts: the minus sign (unless
# the value is zero), the integer part without leading zeros and the fraction without trailing zeros.
_NUMBER_PARTS_PATTERN = r"\A(?:(-)(?=[0.]*+[1-9])|[+-])?(?:0(?=[0-9]))*+([0-9]++)(?:(\.[0-9]*[1-9])0*+|\.0++)?\z"


def format_plain_number(value: Column, data_type: DataType) -> Column:
    """Format a number without trailing fractional zeros, e.g. 1200, -0.5, 0."""
    text = value.try_cast("string")
    if isinstance(data_type, FLOATING_TYPES):
        # Keep scientific notation only for values that the decimal type cannot represent.
        decimal = value.try_cast(_WIDE_DECIMAL)
        return F.when(
            decimal == value, format_plain_number(decimal, _WIDE_DECIMAL)
        ).otherwise(text)
    if scale_of(data_type) > 0:
        return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return text


def to_canonical_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a canonical string, independent of its storage type and padding."""
    if isinstance(data_type, NumericType):
        return format_plain_number(value, data_type)
    if isinstance(data_type, TEMPORAL_TYPES):
        return format_timestamp_micros(as_utc_time(value, data_type))
    if isinstance(data_type, StringType):
        return _normalize_numeric_text(F.rtrim(value))
    if isinstance(data_type, BinaryType):
        return F.lower(F.hex(value))
    return value.cast("string")


def portable_digest(fields: Iterable[StructField]) -> Column:
    """Return the first 60 bits of the SHA-256 of a row's canonical string.

    The digest can be reproduced in any database.
    """
    canonical_values = [
        F.coalesce(
            to_canonical_text(column_named(field.name), field.dataType),
            F.lit(NULL_TEXT),
        )
        for field in fields
    ]
    hex_prefix = F.substring(F.sha2(F.concat_ws("|", *canonical_values), 256), 1, 15)
    return F.conv(hex_prefix, 16, 10).cast("long")


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a fast 64-bit row hash, comparable only between columns of the same types.

    Spark's hash skips nulls, so each value is preceded by its null flag; otherwise a value that
    moved to an adjacent column would go undetected.
    """
    values = [column_named(name) for name in columns]
    return F.xxhash64(*[part for value in values for part in (value.isNull(), value)])


def sum_digests(digest: Column) -> Column:
    """Aggregate digests into an exact sum, as a string. Unlike with XOR, duplicates do not cancel."""
    return F.coalesce(sum_of_longs(digest).cast("string"), F.lit("0"))


def _normalize_numeric_text(text: Column) -> Column:
    # Signs and digits sort before ":", so this check skips the regex for most non-numeric strings.
    return F.when(
        text < ":", F.regexp_replace(text, _NUMBER_PARTS_PATTERN, "$1$2$3")
    ).otherwise(text)
