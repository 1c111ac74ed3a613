"""Row-level comparison of a source table and its target."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shiftproof.functions.canonical import sum_digests, fingerprint
from shiftproof.functions.logic import (
    all_not_null,
    concat_matching_labels,
    first_matching_label,
    null_to_zero,
    pass_or_fail,
    build_struct,
    sum_where,
)
from shiftproof.functions.numbers import sum_of_longs
from shiftproof.operators.ordering import top_rows
from shiftproof.operators.pairs import IN_SOURCE, TablePair
from shiftproof.operators.salting import salted_lookup
from shiftproof.operators.shapes import collect_as_literal, coalesce_for_sketching
from shiftproof.scratch import materialize

_BUCKETS_PER_KEY = 100


class CopySummary(NamedTuple):
    """Source and target row counts, and the number of target rows that match no source row."""

    source_rows: int
    target_rows: int
    changed_rows: int


def compare_by_key(pair: TablePair) -> DataFrame:
    """Return the row count on each side and the mismatched columns for each key, including null.

    Both sides are unioned and aggregated instead of joined. A column matches if the minimum and
    maximum 64-bit fingerprints of its values are equal. This avoids shuffling long strings, and
    partial aggregation reduces a key's duplicates to one row per task before the shuffle.

    The source may itself contain different rows with the same key. This is not a mismatch if the
    target contains exactly the same rows, in which case the signed fingerprints sum to zero.
    """
    hash_columns = {
        name: f"_print_{index}" for index, name in enumerate(pair.value_columns)
    }
    source_count = F.count_if(F.col(IN_SOURCE))
    target_count = F.count_if(~F.col(IN_SOURCE))
    changed_columns = concat_matching_labels(
        {
            name: F.min(hash_column) != F.max(hash_column)
            for name, hash_column in hash_columns.items()
        }
    )
    on_both_sides = (source_count > 0) & (target_count > 0)
    # Halve the hash, because negating the minimum 64-bit integer would overflow.
    row_hash = F.shiftright(F.xxhash64(F.lit(0), *hash_columns.values()), 1)
    has_mismatch = on_both_sides & (sum_of_longs(F.col("_signed_print")) != 0)
    return (
        pair.stacked()
        .withColumns(
            {
                hash_column: fingerprint([name])
                for name, hash_column in hash_columns.items()
            }
        )
        .withColumn(
            "_signed_print", F.when(F.col(IN_SOURCE), 1).otherwise(-1) * row_hash
        )
        .groupBy(*pair.keys)
        .agg(
            source_count.alias("source_copies"),
            target_count.alias("target_copies"),
            F.when(has_mismatch, changed_columns)
            .otherwise("")
            .alias("changed_columns"),
        )
    )


def key_differences(pair: TablePair) -> DataFrame:
    """Return the keys that are 'missing', 'extra', 'changed' or 'duplicated' in the target."""
    return (
        compare_by_key(pair.unpadded())
        .select(
            *pair.keys,
            _classify_difference().alias("diff_type"),
            "target_copies",
            "changed_columns",
        )
        .filter(F.col("diff_type").isNotNull())
    )


def filter_mismatched_buckets(pair: TablePair, buckets: int = 50_000) -> TablePair:
    """Filter the pair to the key hash buckets whose source and target checksums differ.

    This costs one scan that shuffles only sums. If few keys differ, few rows remain to compare.
    """
    bucket = F.pmod(F.xxhash64(*pair.keys), buckets)
    source_checksum = sum_digests(F.when(F.col(IN_SOURCE), F.col("_print")))
    target_checksum = sum_digests(F.when(~F.col(IN_SOURCE), F.col("_print")))
    mismatched_buckets = (
        pair.unpadded()
        .stacked()
        .withColumn("_print", fingerprint(pair.columns))
        .groupBy(bucket.alias("_bucket"))
        .agg((source_checksum != target_checksum).alias("differs"))
        .filter("differs")
    )
    # Safe to broadcast: the row count is bounded by the number of buckets.
    broadcast_buckets = F.broadcast(materialize(mismatched_buckets))
    return pair.transform(
        lambda rows: rows.join(
            broadcast_buckets, bucket == broadcast_buckets["_bucket"], "semi"
        )
    )


def compare_sample(pair: TablePair, size: int) -> DataFrame:
    """Compare a deterministic pseudorandom sample: the `size` source rows of lowest key MD5."""
    key_hash = F.md5(
        F.concat_ws("|", *[F.col(key).cast("string") for key in pair.keys])
    )
    hashed_keys = pair.source.select(key_hash.alias("_ticket"), *pair.keys)
    sampled_keys = (
        coalesce_for_sketching(hashed_keys)
        .orderBy(hashed_keys.columns)
        .limit(size)
        .drop("_ticket")
    )
    sample = pair.transform(
        lambda rows: rows.join(sampled_keys, list(pair.keys), "left_semi")
    )
    outcomes = {
        "missing": F.col("target_copies") == 0,
        "changed": F.col("changed_columns") != "",
    }
    return compare_by_key(sample.unpadded()).select(
        *pair.keys,
        first_matching_label(outcomes, "match").alias("outcome"),
        "target_copies",
        "changed_columns",
    )


def compare_first_keys(pair: TablePair, count: int) -> DataFrame:
    """Full outer join the `count` lowest keys of each side and compare the rows of shared keys."""
    keys = list(pair.keys)
    candidates = pair.unpadded().transform(
        lambda rows: _prefilter_lowest_keys(rows, keys, count)
    )
    compared = materialize(compare_by_key(candidates))

    def get_lowest_keys(side: str) -> DataFrame:
        side_keys = compared.filter(F.col(f"{side}_copies") > 0).select(
            *keys, "changed_columns"
        )
        return top_rows(side_keys, keys, count, f"{side}_position")

    joined = get_lowest_keys("source").join(
        get_lowest_keys("target"), [*keys, "changed_columns"], "full"
    )
    outcomes = {
        "source_only": F.col("target_position").isNull(),
        "target_only": F.col("source_position").isNull(),
        "changed": F.col("changed_columns") != "",
    }
    return joined.select(
        *keys,
        "source_position",
        "target_position",
        first_matching_label(outcomes, "match").alias("outcome"),
    )


def count_unmatched_rows(pair: TablePair) -> DataFrame:
    """Return one row with each side's unmatched count after matching identical rows one to one."""
    count_diff = F.col("source_copies") - F.col("target_copies")
    return _count_by_fingerprint(pair.unpadded()).agg(
        null_to_zero(F.sum("target_copies")).alias("target_rows"),
        sum_where(count_diff > 0, count_diff).alias("source_only_rows"),
        sum_where(count_diff < 0, -count_diff).alias("target_only_rows"),
        pass_or_fail(F.count_if(count_diff != 0) == 0).alias("status"),
    )


def copy_summary(pair: TablePair) -> CopySummary:
    """Count each side's rows and the target rows that match no source row. Padding is significant.

    Checksums verify an exact copy without shuffling rows. Rows are matched only if they differ.
    """
    aggregates = F.count("*").alias("rows"), sum_digests(
        fingerprint(pair.columns)
    ).alias("digest")
    totals = pair.side_by_side(lambda rows: rows.agg(*aggregates)).first()
    if totals.source_digest == totals.target_digest:
        return CopySummary(totals.source_rows, totals.target_rows, changed_rows=0)
    unmatched_count = sum_where(F.col("source_copies") == 0, F.col("target_copies"))
    (changed_rows,) = _count_by_fingerprint(pair).agg(unmatched_count).first()
    return CopySummary(totals.source_rows, totals.target_rows, changed_rows)


def count_mismatch_causes(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Join the target to the source on `key` and count mismatched values by column and cause.

    The key must be unique in the source. `example_key` is the smallest key with a given cause.
    """
    pair = TablePair.of(source, target, [key])
    source_records = pair.source.select(
        key, F.struct(*pair.value_columns).alias("_original")
    )

    def detect_mismatch(name: str) -> Column:
        source_value = F.col("_original")[name]
        target_value = F.col(name)
        cause = _classify_mismatch_cause(
            source_value, target_value, target.schema[name].dataType
        )
        return F.when(
            ~source_value.eqNullSafe(target_value),
            build_struct(column_name=name, cause=cause),
        )

    mismatches = F.array(*map(detect_mismatch, pair.value_columns))
    return (
        salted_lookup(pair.target, source_records, [key], "inner")
        .select(F.col(key).alias("_key"), F.inline(mismatches))
        .filter(F.col("cause").isNotNull())
        .groupBy("column_name", "cause")
        .agg(F.count("*").alias("cells"), F.min("_key").alias("example_key"))
    )


def _prefilter_lowest_keys(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Return a superset of the rows with the `count` lowest keys, without shuffling the keys.

    The minimum keys of different hash buckets are distinct, so the `count`-th smallest of them is
    an upper bound. No bound exists only if the table has at most slightly more than `count` keys.
    """
    non_null_rows = rows.filter(all_not_null(keys))
    leading_key = F.col(keys[0])
    bucket = F.pmod(F.xxhash64(leading_key), count * _BUCKETS_PER_KEY)
    bucket_minimums = non_null_rows.groupBy(bucket).agg(
        F.min(leading_key).alias("least")
    )
    upper_bound = collect_as_literal(
        bucket_minimums.agg(F.get(F.sort_array(F.collect_list("least")), count - 1))
    )
    return (
        non_null_rows
        if upper_bound is None
        else non_null_rows.filter(leading_key <= upper_bound)
    )


def _count_by_fingerprint(pair: TablePair) -> DataFrame:
    return (
        pair.stacked()
        .groupBy(*pair.keys, fingerprint(pair.columns).alias("_print"))
        .agg(
            F.count_if(F.col(IN_SOURCE)).alias("source_copies"),
            F.count_if(~F.col(IN_SOURCE)).alias("target_copies"),
        )
    )


def _classify_difference() -> Column:
    return first_matching_label(
        {
            "missing": F.col("target_copies") < F.col("source_copies"),
            "extra": F.col("source_copies") == 0,
            "changed": F.col("changed_columns") != "",
            "duplicated": F.col("target_copies") > F.col("source_copies"),
        }
    )


def _classify_mismatch_cause(
    source_value: Column, target_value: Column, target_type: DataType
) -> Column:
    """Classify the cause of a mismatch between two values that are already known to differ."""
    causes = {
        "null_introduced": target_value.isNull(),
        "null_filled": source_value.isNull(),
    }
    if isinstance(target_type, StringType):
        causes = {
            "empty_vs_null": F.concat_ws("", source_value, target_value) == "",
            **causes,
            "trailing_spaces": F.rtrim(source_value) == F.rtrim(target_value),
            "truncation": source_value.startswith(target_value),
            "encoding": F.regexp_replace(source_value, r"[^\x00-\x7F]", "?")
            == target_value,
        }
    elif isinstance(target_type, DecimalType):
        causes["rounding"] = F.round(source_value, target_type.scale) == target_value
    elif isinstance(target_type, (DateType, TimestampType, TimestampNTZType)):
        causes["time_dropped"] = (
            source_value.cast("date").cast(target_type) == target_value
        )
    return first_matching_label(causes, "other")
