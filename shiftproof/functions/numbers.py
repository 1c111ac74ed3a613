"""Exact arithmetic that keeps validation results independent of rounding and row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

MAX_PRECISION = 38
FLOATING_TYPES = (FloatType, DoubleType)

_CHUNK_BITS = 16


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def scale_of(data_type: DataType) -> int:
    """Return the scale of a decimal type, or 0 for an integer type."""
    return data_type.scale if isinstance(data_type, DecimalType) else 0


def comparable_decimal(numeric_string: Column, scale: int) -> Column:
    """Parse a numeric string of any length for exact comparison with decimals of the given scale.

    Instead of being rounded, digits beyond `scale` are replaced by a single 1 if any is non-zero.
    Returns null if the integer part overflows the decimal type.
    """
    truncated = F.regexp_replace(
        numeric_string, rf"(?<=\.[0-9]{{{scale}}})0*+[1-9][0-9]*", "1"
    )
    return truncated.try_cast(DecimalType(MAX_PRECISION, scale + 1))


def wide_sum(value: Column, data_type: DataType) -> Column:
    """Sum a column, widening integers and decimals to stay exact beyond the input type's range."""
    if isinstance(data_type, FLOATING_TYPES):
        return F.sum(value)
    return F.sum(value.cast(DecimalType(MAX_PRECISION, scale_of(data_type))))


def sum_of_longs(value: Column) -> Column:
    """Sum a long column exactly. Faster than `wide_sum` for values that use all 64 bits.

    Each 16-bit chunk is summed separately as a plain integer, which takes 10^14 rows to overflow.
    """
    *low_shifts, high_shift = range(0, 64, _CHUNK_BITS)
    chunks = {
        shift: F.shiftright(value, shift).bitwiseAND(2**_CHUNK_BITS - 1)
        for shift in low_shifts
    }
    chunks[high_shift] = F.shiftright(value, high_shift)
    return sum(F.sum(chunk) * Decimal(2**shift) for shift, chunk in chunks.items())


def mean(value: Column, data_type: DataType) -> Column:
    """Compute a column's mean as a double, avoiding the rounding of a decimal `avg`."""
    return F.try_divide(wide_sum(value, data_type).cast("double"), F.count(value))
