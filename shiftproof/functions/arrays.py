"""Per-row array operations that scale to large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.logic import null_to_zero


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a numeric array. 0 must be the identity for `combine`.

    Appending to an array copies it, so a fold would be quadratic. Doubling the offset on each pass
    takes O(n log n) instead.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, null_to_zero(F.get(acc, i - offset)))
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)))
        return F.aggregate(exponents, items, scan_step)

    return let(values, scan)
