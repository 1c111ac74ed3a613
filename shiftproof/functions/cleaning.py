"""Sanitize values that the target database cannot store."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shiftproof.functions.numbers import FLOATING_TYPES, MAX_PRECISION, finite_or_null
from shiftproof.functions.text import is_full_match

_SECONDS_PER_DAY = 86_400


def nullify_non_finite(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinite values with null."""
    return finite_or_null(value) if isinstance(data_type, FLOATING_TYPES) else value


def exact_number_text(text: Column) -> Column:
    """Return the string if it is a number within the maximum decimal precision, otherwise null."""
    return F.when(_count_significant_digits(text) <= MAX_PRECISION, text)


def oversize_number(text: Column) -> Column:
    """Return the nearest finite double if a numeric string exceeds decimal precision, else null."""
    exceeds_precision = _count_significant_digits(text) > MAX_PRECISION
    return F.when(exceeds_precision, finite_or_null(text.try_cast("double")))


def parse_finite_double(text: Column) -> Column:
    """Parse a numeric string of any length as the nearest finite double, or null on failure."""
    return F.when(
        _count_significant_digits(text).isNotNull(),
        finite_or_null(text.try_cast("double")),
    )


def interval_text(seconds: Column) -> Column:
    """Format whole seconds as a signed day-to-second interval, e.g. '+1 12:30:45'."""
    days = F.abs(F.call_function("div", seconds, F.lit(_SECONDS_PER_DAY)))
    remainder = F.abs(seconds % _SECONDS_PER_DAY)
    sign = F.when(seconds < 0, "-").otherwise("+")
    time_parts = (
        F.floor(remainder / 3600),
        F.floor(remainder / 60) % 60,
        remainder % 60,
    )
    return F.when(
        seconds.isNotNull(),
        F.format_string("%s%d %02d:%02d:%02d", sign, days, *time_parts),
    )


def _count_significant_digits(text: Column) -> Column:
    digits = F.ltrim(F.translate(text, "-.", ""), F.lit("0"))
    return F.when(is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?"), F.length(digits))
