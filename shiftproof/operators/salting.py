"""Key salting to mitigate data skew by distributing hot keys across tasks.

Spark only splits a skewed partition once it reaches hundreds of megabytes, and never in a full
outer join. This module sketches the most frequent keys in one pass over the key columns and assigns
each a salt count proportional to its frequency. Sketch accuracy affects only how evenly the work
is distributed, never the result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import all_not_null
from shiftproof.functions.text import column_named
from shiftproof.operators.keyed import lookup
from shiftproof.operators.shapes import coalesce_for_sketching

_SALT = "_salt"
_MAX_SALTED_KEYS = 1_000
_SKETCHED_KEYS = 10_000
# Assign more salts than a key's share of tasks, because several salts may hash to the same task.
_SALTS_PER_TASK = 4


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    sketched: DataFrame | None = None,
) -> DataFrame:
    """Run a salted `lookup` on two large tables, replicating only hot-key rows of `lookup_df`.

    `sketched` is an optional DataFrame that has the same hot keys as `rows` but is cheaper to scan.
    """
    num_salts = _salt_count(sketched or rows, keys)
    if num_salts is None:
        return lookup(rows, lookup_df, keys, how, nulls_match)
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(keys))
    salted_df = _with_salt(rows, num_salts)
    replicated_df = _replicate_per_salt(lookup_df, num_salts)
    return lookup(salted_df, replicated_df, [*keys, _SALT], how, nulls_match=True).drop(
        _SALT
    )


def salted_full_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join `rows`, which may be skewed, to `lookup_df`, which has one row per key.

    A lookup row is replicated only if its key exists in `rows`. Replicas with no match for their
    salt are therefore redundant and are dropped.
    """
    num_salts = _salt_count(rows, keys)
    if num_salts is None:
        return rows.join(lookup_df, list(keys), "full")
    # Safe to broadcast: the size is bounded by the number of salted keys.
    hot_keys_df = F.broadcast(
        rows.filter(num_salts > 1).select(*keys, num_salts.alias("_salts")).distinct()
    )
    replicated_df = _replicate_per_salt(
        lookup_df.join(hot_keys_df, list(keys), "left"), F.coalesce("_salts", F.lit(1))
    )
    return (
        _with_salt(rows, num_salts)
        .withColumn("_in_rows", F.lit(True))
        .join(replicated_df, [*keys, _SALT], "full")
        .filter(F.col("_in_rows") | F.col("_salts").isNull())
        .drop(_SALT, "_salts", "_in_rows")
    )


def clustered(
    rows: DataFrame, columns: Sequence[str], sketched: DataFrame | None = None
) -> DataFrame:
    """Rebalance for a partitioned write, using as few tasks per partition as its size allows."""
    num_salts = _salt_count(sketched or rows, columns)
    if num_salts is None:
        return rows.hint("rebalance", *columns)
    return _with_salt(rows, num_salts).hint("rebalance", *columns, _SALT).drop(_SALT)


def _salt_count(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count, or None if no key needs salting."""
    # Cast so that both sides of a join hash identically even if their key types differ.
    key_schema = rows.select(*keys).schema.toNullable()
    key_hash = F.xxhash64(
        *[F.col(field.name).try_cast(field.dataType) for field in key_schema]
    )
    sketch_args = map(F.lit, (_MAX_SALTED_KEYS, _SKETCHED_KEYS))
    sketch = F.call_function("approx_top_k", key_hash, *sketch_args)
    row_count, top_keys = coalesce_for_sketching(rows).agg(F.count("*"), sketch).first()

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_salts = min(num_partitions * _SALTS_PER_TASK, row_count)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in top_keys:
        if (num_salts := total_salts * count // row_count) > 1:
            hashes_by_salt_count[num_salts].append(hash_value)
    cases = [
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _with_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    # Unlike a random salt, a hash is deterministic across task retries. The partition ID spreads
    # out exact duplicates. Map columns are excluded because Spark cannot hash them.
    hashable_columns = [
        column_named(name) for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
    return rows.withColumn(
        _SALT, F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    )


def _replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
