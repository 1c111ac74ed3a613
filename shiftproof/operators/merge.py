"""Merge a batch of rows into an existing target table.

The target is often thousands of times larger than the batch. If the caller supplies a row count
and the batch is small, its keys are broadcast and only the matching target rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shiftproof.functions.logic import first_matching_label, replace_where
from shiftproof.functions.text import column_named
from shiftproof.operators.salting import salted_full_join, salted_lookup

ROW_ACTION = "_row_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

MAX_BROADCAST_KEYS = 200_000


def find_matched_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the target rows whose key is in the batch. Batch keys must be unique."""
    if _is_broadcastable(batch_rows):
        return target.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")
    return salted_lookup(target, batch.select(*keys), keys, "left_semi")


def new_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the batch rows whose key is not in the target. Null keys never match."""
    existing_keys = target.select(*keys)
    if _is_broadcastable(batch_rows):
        existing_keys = find_matched_rows(existing_keys, batch, keys, batch_rows)
    return batch.join(existing_keys.distinct(), list(keys), "left_anti")


def merged_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the target with the batch upserted and each row tagged with its `ROW_ACTION`.

    Batch keys must be unique and non-null. Every matched target row is updated, keeping any columns
    absent from the batch; unmatched batch rows are inserted. If `version` columns are given, only
    rows with an older version are updated, so late and replayed batches are safe.
    """
    if not _is_broadcastable(batch_rows):
        return _upsert_by_join(target, batch, keys, version)
    merged = _upsert_by_join(
        find_matched_rows(target, batch, keys, batch_rows), batch, keys, version
    )
    unmatched = target.join(F.broadcast(batch.select(*keys)), list(keys), "left_anti")
    return merged.unionByName(unmatched.withColumn(ROW_ACTION, F.lit(KEPT)))


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows by key into balanced range partitions. A hot key may span several partitions."""
    salt = F.xxhash64(F.spark_partition_id(), *map(column_named, df.columns))
    partitioned = df.withColumn("_scatter", salt).repartitionByRange(*keys, "_scatter")
    return partitioned.sortWithinPartitions(*keys).drop("_scatter")


def find_added_fields(target: StructType, batch: StructType) -> list[StructField]:
    """Return the batch fields missing from the target schema, ignoring case."""
    existing_names = {name.lower() for name in target.names}
    return [
        StructField(f.name, f.dataType)
        for f in batch
        if f.name.lower() not in existing_names
    ]


def _is_broadcastable(batch_rows: int | None) -> bool:
    return batch_rows is not None and batch_rows <= MAX_BROADCAST_KEYS


def _upsert_by_join(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    aliases = {
        name: f"_offered_{index}"
        for index, name in enumerate(batch.drop(*keys).columns)
    }
    aliased_batch = batch.withColumnsRenamed(aliases).withColumn(
        "_in_batch", F.lit(True)
    )
    is_new = F.col("_in_target").isNull()
    should_upsert = F.col("_in_batch")
    if version:
        batch_version = F.struct(
            *[F.col(aliases[name]).alias(name) for name in version]
        )
        should_upsert &= is_new | (batch_version > F.struct(*version))
    updates = replace_where(
        should_upsert, {name: F.col(alias) for name, alias in aliases.items()}
    )
    action = first_matching_label({INSERTED: is_new, UPDATED: should_upsert}, KEPT)
    return (
        salted_full_join(
            target.withColumn("_in_target", F.lit(True)), aliased_batch, keys
        )
        .withColumns({**updates, ROW_ACTION: action})
        .select(*target.columns, ROW_ACTION)
    )
