"""Skew-tolerant joins and deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import all_not_null
from shiftproof.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with one row per key.

    Adaptive query execution splits a skewed partition across tasks, but only if the join has its
    own shuffle on both sides. A plain join would reuse the partitioning of an adjacent aggregation
    and lose that optimization. Null-safe equality hashes the keys differently, which prevents the
    reuse. Spark still broadcasts `table` if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        table = table.filter(all_not_null(keys))
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def enrich_per_distinct(
    rows: DataFrame, columns: Sequence[str], enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an expensive `enrich` once per distinct combination of `columns` and join it back.

    The results are materialized first, so retries and repeated reads do not recompute them.
    """
    enriched = materialize(enrich(rows.select(*columns).distinct()))
    return lookup(rows, enriched, columns, nulls_match=True)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Each task shuffles only one row per key."""
    return _one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. Each task shuffles only one row per key."""
    return _one_per_key(rows, keys, order, F.max_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    selected_row = agg_func(
        F.struct(*rows.drop(*keys).columns), F.struct(*order)
    ).alias("_row")
    return (
        rows.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "_row.*")
        .select(rows.columns)
    )
