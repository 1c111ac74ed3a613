"""Resample sources to target mixture weights using entropy balancing.

Among all sampling rates that meet each source's target word count, those with the lowest relative
entropy to sampling every document once are `min(max_copies, exp(tilt * size))`, with one
exponential tilting parameter per source. The tilts minimise a convex dual objective. As few
documents as possible are affected, so the rates of long documents change most.

A rate depends only on source and size. The solver therefore works on document counts per
(source, size) stratum, so its input does not grow with a source's share of the rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftproof.functions.logic import holds, null_to_zero, build_struct, sum_where
from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import (
    WORD_PATTERN,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from shiftproof.operators.keyed import lookup
from shiftproof.operators.ordering import with_preceding_total, with_row_number
from shiftproof.scratch import materialize

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-7
_MOST_BROADCAST_CLASSES = 500_000
_CLASS_KEY = ["source", "size"]


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add `size` (word count), `source_size`, the source's `target`, `rate` and integer `copies`.

    `weights` has columns `source` and `weight`. A budget of `share` times the total word count is
    allocated to sources by weight. Each source is capped at `max_copies` times its own word count,
    and any excess is redistributed to the others. `copies` is the sampling rate rounded up or down,
    so that each source is within half a document of its target. A hash of `seed` and the id selects
    which documents of equal length are rounded up, so results are reproducible.

    Null is treated as a regular source. Sources without a positive weight, and null or empty texts,
    get zero copies. Texts are never split or truncated. Rows are not deduplicated: ties between
    duplicates are broken by row position, so they meet their allocation only in expectation. Empty
    input produces empty output. Texts are shuffled only if there are too many strata to broadcast.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and max_copies must be at least 1"
        )
    size = F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN)).cast("long")
    stratum = build_struct(source=column_named(source_column), size=size)
    sample_hash = F.xxhash64(F.lit(seed), column_named(id_column))

    hashed_docs = docs.select(stratum.alias("class"), sample_hash.alias("draw")).select(
        "class.*", "draw"
    )
    hash_counts = materialize(
        hashed_docs.groupBy(*_CLASS_KEY, "draw").agg(F.count("*").alias("rows"))
    )
    strata = materialize(
        hash_counts.groupBy(*_CLASS_KEY).agg(F.sum("rows").alias("rows"))
    )
    tilts = _solve_tilts(
        strata, _targets(strata, weights, share, max_copies), max_copies
    )
    strata_with_tilts = lookup(strata, tilts, ["source"], nulls_match=True)
    plans = _with_cutoffs(
        materialize(
            _allocate_round_ups(
                strata_with_tilts.withColumn("rate", _sampling_rate(max_copies))
            )
        ),
        hash_counts,
    )

    join_key, plan_column, tiebreaker_column = (
        unique_column_name(docs, name) for name in ("class", "plan", "luck")
    )
    plans_by_stratum = plans.select(
        F.struct(*_CLASS_KEY).alias(join_key), F.struct("*").alias(plan_column)
    )
    if plans.count() <= _MOST_BROADCAST_CLASSES:
        plans_by_stratum = F.broadcast(plans_by_stratum)
    tiebreaker = F.pmod(F.xxhash64(F.monotonically_increasing_id()), 2**32) / 2**32
    docs_with_plans = lookup(
        docs.withColumns({join_key: stratum, tiebreaker_column: tiebreaker}),
        plans_by_stratum,
        [join_key],
    )
    return with_struct_fields(
        docs_with_plans,
        _build_sampling_result(
            F.col(plan_column), sample_hash, F.col(tiebreaker_column)
        ),
    ).drop(join_key, plan_column, tiebreaker_column)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row by its copy count from `with_copies`, preserving the input columns."""
    column_mapping = {"doc_id": id_column, "text": text_column, "source": source_column}
    required_columns = [
        column_named(column).alias(name) for name, column in column_mapping.items()
    ]
    wrapped = docs.select(F.struct("*").alias("row"), *required_columns)
    docs_with_copies = with_copies(wrapped, weights, share, max_copies, seed)
    return docs_with_copies.select(F.inline(F.array_repeat("row", F.col("copies"))))


def assign_cyclic_weights(
    docs: DataFrame, cycle_length: int, source_column: str = "source"
) -> DataFrame:
    """Assign weights 1 to `cycle_length` round-robin to sources in ascending order, nulls last."""
    sources = docs.select(column_named(source_column).alias("source")).distinct()
    numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
    return numbered.select(
        "source", ((F.col("place") - 1) % cycle_length + 1).alias("weight")
    )


def _targets(
    strata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    size, weight = F.col("size"), F.col("weight")
    source_stats = strata.groupBy("source").agg(
        F.sum(size * F.col("rows")).alias("source_size"),
        F.sum(size.cast("double") * size * F.col("rows")).alias("squares"),
        F.min(F.when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
    )
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    sources = materialize(
        lookup(source_stats, source_weights, ["source"], nulls_match=True).fillna(
            {"weight": 0}
        )
    )

    max_words = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * level)
        remaining_budget = F.sum("source_size") * share - sum_where(
            is_capped, max_words
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, sum_where(~is_capped, weight))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(max_words, weight * level))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    """Return the capped sampling rate. Sources with a zero target have a null tilt and rate 0."""
    exponent = F.when(F.col("size") > 0, F.col("tilt") * F.col("size"))
    return null_to_zero(
        F.when(exponent >= math.log(max_copies), max_copies).otherwise(F.exp(exponent))
    )


def _solve_tilts(strata: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's `tilt`, bracketed by the solutions for its min and max size alone."""
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = log_ratio / F.col("shortest"), log_ratio / F.col("longest")
    initial_tilt = log_ratio * F.try_divide("source_size", "squares")
    is_capped = (F.col("target") > 0) & (
        F.col("target") >= F.col("source_size") * max_copies
    )
    state = sources.select(
        "source",
        "source_size",
        "target",
        F.when(is_capped, math.log(max_copies)).otherwise(initial_tilt).alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        next_state = materialize(_newton_step(strata, state, max_copies))
        state = next_state.drop("settled")
        if next_state.filter(~F.col("settled")).isEmpty():
            return state.drop("low", "high")
    raise ArithmeticError(f"The rates did not settle in {_MAX_NEWTON_STEPS} steps")


def _newton_step(strata: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Run one safeguarded Newton iteration on each source's tilt.

    Sources are disjoint, so the dual's Hessian is diagonal and needs only one sum per source. The
    `max_copies` cap makes the gradient non-smooth, so a step that would leave the bracket falls
    back to bisection on a logarithmic scale.
    """
    rate = _sampling_rate(max_copies)
    tilt = F.col("tilt")
    target = F.col("target")
    expected_words = rate * F.col("size") * F.col("rows")
    derivatives = (
        lookup(strata, state, ["source"], nulls_match=True)
        .groupBy(*state.columns)
        .agg(
            (F.sum(expected_words) - target).alias("gradient"),
            sum_where(rate < max_copies, expected_words * F.col("size")).alias(
                "curvature"
            ),
        )
    )
    gradient = F.col("gradient")
    converged = F.abs(gradient) <= F.greatest(target * _RELATIVE_TOLERANCE, F.lit(0.01))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, F.col("curvature"))
    midpoint = F.signum(high) * F.sqrt(low * high)
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise(midpoint)
    )
    updates = {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
    return derivatives.withColumns(updates).drop("gradient", "curvature")


def _allocate_round_ups(strata: DataFrame) -> DataFrame:
    """Add `rounded_up`, the number of rows in each stratum whose rate is rounded up.

    Fractional remainders are carried from long to short documents to preserve the size
    distribution. Any remaining word deficit or surplus is corrected by rounding the shortest
    documents the other way. Each window partition holds only one row per distinct size.
    """
    size = F.col("size")
    rows = F.col("rows")
    rounded_up = F.col("rounded_up")
    gap = F.col("gap")
    source_window = Window.partitionBy("source")
    longer_window = source_window.orderBy(size.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    shorter_window = source_window.orderBy(size).rowsBetween(
        Window.unboundedPreceding, -1
    )

    fractional_copies = rows * (F.col("rate") % 1)
    carry = null_to_zero(F.sum(fractional_copies).over(longer_window))
    initial_round_ups = F.least(
        F.round(carry + fractional_copies) - F.round(carry), rows
    )
    allocated_words = F.sum((rows * F.floor("rate") + rounded_up) * size).over(
        source_window
    )
    initial_allocation = strata.withColumn("rounded_up", initial_round_ups).withColumn(
        "gap", F.col("target") - allocated_words
    )

    adjustable_rows = (
        F.when(gap < 0, rounded_up)
        .when(fractional_copies > 0, rows - rounded_up)
        .otherwise(0)
    )
    required_rows = F.round(
        F.try_divide(
            F.abs(gap)
            - null_to_zero(F.sum(adjustable_rows * size).over(shorter_window)),
            size,
        )
    )
    adjustment = F.signum(gap) * F.least(
        F.greatest(required_rows, F.lit(0)), adjustable_rows
    )
    return initial_allocation.withColumn(
        "rounded_up", (rounded_up + adjustment).cast("long")
    ).drop("gap", "rows", "tilt")


def _with_cutoffs(strata: DataFrame, hash_counts: DataFrame) -> DataFrame:
    """Add `cutoff` (highest hash to round up) and `at_cutoff` (fraction of its rows rounded up)."""
    cumulative_counts = with_preceding_total(
        hash_counts, _CLASS_KEY, ["draw"], F.col("rows"), "ahead"
    )
    quotas = strata.filter(F.col("rounded_up") > 0).select(*_CLASS_KEY, "rounded_up")
    remaining_quota = F.col("rounded_up") - F.col("ahead")
    cutoffs = (
        lookup(cumulative_counts, quotas, _CLASS_KEY, "inner", nulls_match=True)
        .filter(remaining_quota.between(1, F.col("rows")))
        .select(
            *_CLASS_KEY,
            F.col("draw").alias("cutoff"),
            (remaining_quota / F.col("rows")).alias("at_cutoff"),
        )
    )
    return materialize(
        lookup(strata, cutoffs, _CLASS_KEY, nulls_match=True).drop("rounded_up")
    )


def _build_sampling_result(
    plan: Column, sample_hash: Column, tiebreaker: Column
) -> Column:
    should_round_up = (sample_hash < plan["cutoff"]) | (
        sample_hash == plan["cutoff"]
    ) & (tiebreaker < plan["at_cutoff"])
    copies = F.floor(plan["rate"]).cast("int") + holds(should_round_up).cast("int")
    output_fields = {
        name: plan[name] for name in ("size", "source_size", "target", "rate")
    }
    return build_struct(**output_fields, copies=copies)
