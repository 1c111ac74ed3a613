"""Source-to-target reconciliation using aggregates, without row-level matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shiftproof.functions.canonical import (
    to_canonical_text,
    sum_digests,
    fingerprint,
    format_plain_number,
    portable_digest,
)
from shiftproof.functions.logic import (
    all_not_null,
    first_matching_label,
    holds,
    null_to_zero,
    pass_or_fail,
    build_struct,
)
from shiftproof.functions.numbers import FLOATING_TYPES, wide_sum
from shiftproof.functions.times import TEMPORAL_TYPES, as_utc_time, epoch_seconds
from shiftproof.operators import check_names as checks
from shiftproof.operators.exact_sums import compute_exact_sums
from shiftproof.operators.integrity import compute_key_statistics
from shiftproof.operators.pairs import IN_SOURCE, TablePair
from shiftproof.operators.profile import (
    count_nulls_and_empty_strings,
    compute_column_counts,
    estimated_distinct_counts,
)
from shiftproof.operators.shapes import aggregate_to_rows, union_all

# Used for averages where double arithmetic would make the result depend on row order.
_ORDER_INDEPENDENT_TYPE = DecimalType(34, 10)


def pair_checks(
    pair: TablePair, per_column: bool = True, allow_source_key_violations: bool = False
) -> DataFrame:
    """Run row count, key and checksum checks on a table pair, plus optional per-column checks.

    Each side is scanned twice regardless of column count: once for totals and min/max values, and
    once for distinct counts. Only floating-point columns are read again, for exact sums.
    Trailing spaces are ignored. Null or duplicate keys on either side fail the key checks, unless
    `allow_source_key_violations` is set, in which case the target may have as many as the source.
    """
    metrics_df = _compute_metrics(pair.unpadded(), per_column)
    name = F.col("check_name")
    source = F.col("source_value")
    target = F.col("target_value")
    is_key_check = name.isin(checks.NULL_KEY, checks.DUPLICATE_KEY)
    delta = target.try_cast("long") - source.try_cast("long")
    keys_valid = (
        delta <= 0 if allow_source_key_violations else (source == "0") & (target == "0")
    )
    passed = (
        F.when(is_key_check, keys_valid)
        .when(name == checks.MAX_LENGTH, delta >= 0)
        .otherwise(source.eqNullSafe(target))
    )
    categories = {
        checks.INTEGRITY: is_key_check,
        checks.COMPLETENESS: name.contains("Count"),
    }
    # Omit checksum values: they depend on the pair's widened types and aren't comparable elsewhere.
    include_values = name != checks.CHECKSUM
    return metrics_df.select(
        "check_name",
        "column_name",
        first_matching_label(categories, checks.ACCURACY).alias("category"),
        F.when(include_values, source).alias("source_value"),
        F.when(include_values, target).alias("target_value"),
        pass_or_fail(passed).alias("status"),
    )


def load_gate(pair: TablePair) -> DataFrame:
    """Return one row of quick load checks: row counts, null counts and duplicate keys."""

    def count_nulls(df: DataFrame) -> DataFrame:
        counts = [
            build_struct(
                column_name=name, rows=F.count("*"), nulls=F.count("*") - F.count(name)
            )
            for name in df.columns
        ]
        return aggregate_to_rows(df, counts)

    counts_df = pair.side_by_side(count_nulls, "column_name")
    keyed_df = pair.target if pair.keys else pair.target.limit(0)
    mismatched_col = F.when(
        F.col("source_nulls") != F.col("target_nulls"), F.col("column_name")
    )
    summary_df = union_all(
        [counts_df, compute_key_statistics(keyed_df, pair.keys)]
    ).agg(
        F.max("source_rows").alias("source_rows"),
        F.max("target_rows").alias("target_rows"),
        (F.max("source_rows") - F.max("target_rows")).alias("row_difference"),
        F.array_join(F.sort_array(F.collect_list(mismatched_col)), ",").alias(
            "null_mismatches"
        ),
        F.max("duplicate_groups").alias("duplicate_groups"),
        F.max("rows_in_groups").alias("duplicate_rows"),
    )
    counts_match = (F.col("row_difference") == 0) & (F.col("null_mismatches") == "")
    return summary_df.withColumn(
        "passed", counts_match & (F.col("duplicate_groups") == 0)
    )


def compute_portable_checksum(df: DataFrame) -> DataFrame:
    """Return one row with the row count and a checksum that other systems can reproduce."""
    return df.select(portable_digest(df.schema).alias("digest")).agg(
        F.count("*").alias("row_count"), sum_digests(F.col("digest")).alias("checksum")
    )


def compare_range_checksums(pair: TablePair, key: str, range_size: int) -> DataFrame:
    """Compare checksums per range of an integer key. Null keys form a separate range."""
    in_source = F.col(IN_SOURCE)
    digest = F.col("digest")
    return (
        pair.unpadded()
        .stacked()
        .select(
            (F.col(key) - F.pmod(key, range_size)).alias("range_start"),
            fingerprint(pair.columns).alias("digest"),
            IN_SOURCE,
        )
        .groupBy("range_start")
        .agg(
            F.count_if(in_source).alias("source_rows"),
            F.count_if(~in_source).alias("target_rows"),
            sum_digests(F.when(in_source, digest)).alias("source_digest"),
            sum_digests(F.when(~in_source, digest)).alias("target_digest"),
        )
        .withColumn(
            "status", pass_or_fail(F.col("source_digest") == F.col("target_digest"))
        )
    )


def compute_range_deviations(
    pair: TablePair, columns: Sequence[str], tolerances: Mapping[str, float]
) -> DataFrame:
    """Compute the percentage deviation of the target's min, max and mean from the source's.

    Temporal values are compared as epoch seconds. `tolerances` maps each output flag column to its
    maximum allowed deviation. The deviation is null, and fails every tolerance, if only one side
    has values or only the source is 0.
    """

    def compute_statistics(df: DataFrame) -> DataFrame:
        structs = [
            stat
            for name in columns
            for stat in _build_range_statistics(df.schema[name])
        ]
        return aggregate_to_rows(df, structs)

    source = F.col("source_value")
    target = F.col("target_value")
    exact_scaled_diff = F.abs(F.col("source_exact") - F.col("target_exact")) * 100
    scaled_diff = F.coalesce(
        exact_scaled_diff.cast("double"), F.abs(source - target) * 100
    )
    is_equal = holds(scaled_diff == 0) | (source.isNull() & target.isNull())
    deviation = F.when(is_equal, 0.0).otherwise(
        F.try_divide(scaled_diff, F.abs(source))
    )
    return (
        pair.side_by_side(compute_statistics, "column_name", "statistic")
        .select(
            "column_name", "statistic", source, target, deviation.alias("deviation_pct")
        )
        .withColumns(
            {
                flag: holds(F.col("deviation_pct") <= max_pct)
                for flag, max_pct in tolerances.items()
            }
        )
    )


def detect_null_empty_swaps(pair: TablePair) -> DataFrame:
    """Classify each string column's null and empty counts as 'same', 'swapped' or 'different'."""
    counts_df = pair.side_by_side(
        lambda df: count_nulls_and_empty_strings(df, pair.text_columns), "column_name"
    )
    null_increase = F.col("target_nulls") - F.col("source_nulls")
    empty_decrease = F.col("source_empty") - F.col("target_empty")
    findings = {
        "same": (null_increase == 0) & (empty_decrease == 0),
        "swapped": null_increase == empty_decrease,
    }
    return counts_df.withColumn("finding", first_matching_label(findings, "different"))


def compare_approx_cardinality(pair: TablePair, tolerance_pct: int = 10) -> DataFrame:
    """Flag columns whose approximate distinct counts differ by more than the tolerance."""
    source = F.col("source_distinct")
    target = F.col("target_distinct")
    exceeds_tolerance = (
        F.abs(source - target) * 100 > F.greatest(source, target) * tolerance_pct
    )
    estimates_df = pair.unpadded().side_by_side(
        estimated_distinct_counts, "column_name"
    )
    return estimates_df.select(
        "column_name",
        "source_filled",
        "target_filled",
        source,
        target,
        exceeds_tolerance.alias("suspect"),
    )


def _compute_metrics(pair: TablePair, per_column: bool) -> DataFrame:
    schema = pair.target.schema if per_column else StructType()
    aggregates = [
        _build_metric(checks.ROW_COUNT, checks.TABLE_SCOPE, F.count("*")),
        _build_metric(
            checks.CHECKSUM, checks.TABLE_SCOPE, sum_digests(fingerprint(pair.columns))
        ),
        *(agg for field in schema for agg in _build_column_aggregates(field)),
    ]
    float_columns = [
        field.name for field in schema if isinstance(field.dataType, FLOATING_TYPES)
    ]

    def compute_table_metrics(df: DataFrame) -> DataFrame:
        metrics_df = aggregate_to_rows(df, aggregates)
        if float_columns:
            metrics_df = metrics_df.union(
                compute_exact_sums(df, float_columns).select(F.lit(checks.SUM), "*")
            )
        if pair.keys or per_column:
            return metrics_df.union(_compute_value_counts(df, pair.keys, schema.names))
        return metrics_df

    return pair.side_by_side(compute_table_metrics, "check_name", "column_name")


def _build_column_aggregates(field: StructField) -> list[Column]:
    value = F.col(field.name)
    data_type = field.dataType
    aggregates = {}
    if isinstance(data_type, (NumericType, *TEMPORAL_TYPES)):
        aggregates[checks.MIN] = to_canonical_text(F.min(value), data_type)
        aggregates[checks.MAX] = to_canonical_text(F.max(value), data_type)
    if isinstance(data_type, FLOATING_TYPES):
        # Placeholder: the exact sum is added later if the column has any finite values.
        aggregates[checks.SUM] = F.lit(None)
    elif isinstance(data_type, NumericType):
        aggregates[checks.SUM] = format_plain_number(
            wide_sum(value, data_type), data_type
        )
    elif isinstance(data_type, StringType):
        aggregates[checks.MAX_LENGTH] = null_to_zero(F.max(F.length(value)))
    return [
        _build_metric(check_name, field.name, agg)
        for check_name, agg in aggregates.items()
    ]


def _compute_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    key_name = ",".join(keys)
    column_exprs = {name: F.col(name) for name in columns}
    if keys:
        key_expr = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
        column_exprs[key_name] = F.when(all_not_null(keys), key_expr)
    counts_df = compute_column_counts(
        df.select([expr.alias(name) for name, expr in column_exprs.items()])
    )

    name = F.col("column_name")
    is_column = name.isin(*columns)
    is_key = name == key_name
    duplicate_count = F.col("total_rows") - F.col("distinct_count")
    applicable_metrics = F.array(
        F.when(is_column, _build_metric(checks.NULL_COUNT, name, F.col("null_count"))),
        F.when(
            is_column, _build_metric(checks.NON_NULL_COUNT, name, F.col("filled_count"))
        ),
        F.when(
            is_column,
            _build_metric(checks.DISTINCT_VALUES, name, F.col("distinct_count")),
        ),
        F.when(is_key, _build_metric(checks.NULL_KEY, name, F.col("null_count"))),
        F.when(is_key, _build_metric(checks.DUPLICATE_KEY, name, duplicate_count)),
    )
    return counts_df.select(F.inline(F.array_compact(applicable_metrics)))


def _build_metric(check_name: str, column_name: Column | str, value: Column) -> Column:
    return build_struct(
        check_name=check_name, column_name=column_name, value=value.cast("string")
    )


def _build_range_statistics(field: StructField) -> list[Column]:
    value = F.col(field.name)
    if isinstance(field.dataType, TEMPORAL_TYPES):
        value = epoch_seconds(as_utc_time(value, field.dataType))
    is_exact = not isinstance(field.dataType, FLOATING_TYPES)
    statistics = {
        "min": F.min(value),
        "max": F.max(value),
        "avg": F.avg(value.cast(_ORDER_INDEPENDENT_TYPE) if is_exact else value),
    }
    return [
        build_struct(
            column_name=field.name,
            statistic=name,
            value=statistic.cast("double"),
            exact=F.when(F.lit(is_exact), statistic.try_cast("decimal(33,14)")),
        )
        for name, statistic in statistics.items()
    ]
