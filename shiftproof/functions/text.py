"""String and identifier helpers. Trimming removes spaces only, never tabs or line breaks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.logic import any_of

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids `$`, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the string contains any of the literal substrings."""
    return any_of(text.contains(substring) for substring in substrings)


def normalize_identifier(name: Column | str) -> Column:
    """Trim and uppercase an identifier for matching."""
    return F.upper(F.trim(name))


def trim_to_null(text: Column | str) -> Column:
    """Trim a string, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)
