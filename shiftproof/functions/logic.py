"""Boolean, conditional and struct expressions used to build validation checks."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def pass_or_fail(condition: Column) -> Column:
    """Return 'PASS' if the condition is true, or 'FAIL' if it is false or null."""
    return F.when(condition, PASS).otherwise(FAIL)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to `otherwise`."""
    matches = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*matches, F.lit(otherwise).cast("string"))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or '' if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def lookup_value(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `value` in a small static mapping, returning null if it is not found."""
    return F.coalesce(
        *[F.when(value == key, F.lit(entry)) for key, entry in mapping.items()]
    )


def lookup_by_threshold(value: Column, mapping: Mapping[int, object]) -> Column:
    """Return the entry for the highest threshold at or below `value`, or null if there is none."""
    thresholds = sorted(mapping, reverse=True)
    return F.coalesce(
        *[
            F.when(value >= threshold, F.lit(mapping[threshold]))
            for threshold in thresholds
        ]
    )


def replace_where(
    condition: Column, updates: Mapping[str, Column]
) -> dict[str, Column]:
    """Build a `withColumns` mapping that applies the updates where the condition is true."""
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in updates.items()
    }


def build_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if there are none."""
    return null_to_zero(F.sum(F.when(condition, value)))
