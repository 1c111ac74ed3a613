"""Write micro-batches to target tables.

Spark replays the uncommitted micro-batch after a restart, so every sink in this package is
idempotent: applying a batch twice has the same result as applying it once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftproof.operators.merge import new_rows
from shiftproof.session import run_concurrently
from shiftproof.sources.file_table import FileTable


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, *handlers: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Run all handlers concurrently on each micro-batch, caching it to avoid recomputation."""
    spark = stream_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Coalescing also drops the batch's sort order, which would make caching fail in Spark 4.1.
        cached_df = batch_df.coalesce(
            max(shuffle_partitions, spark.sparkContext.defaultParallelism)
        ).persist()
        try:
            run_concurrently(spark, lambda handler: handler(cached_df), handlers)
        finally:
            cached_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def upsert_aggregate(
    aggregate_df: DataFrame,
    table: FileTable,
    keys: Sequence[str],
    checkpoint: str,
    retain: Column | bool = True,
) -> DataStreamWriter:
    """Upsert a streaming aggregate into `table`, keeping only the rows that satisfy `retain`."""
    table.create(aggregate_df.schema)

    def upsert_batch(updates_df: DataFrame) -> None:
        # count() evaluates every partition, which the stream requires to commit its state.
        if update_count := updates_df.count():
            # Without rebalancing, every partition would add a small file in every batch.
            table.merge(
                updates_df.hint("rebalance"),
                keys,
                batch_rows=update_count,
                retain=retain,
            )

    return for_each_batch(aggregate_df, checkpoint, upsert_batch)


def append_deduplicated(table: FileTable, df: DataFrame, id_column: str) -> None:
    """Append rows whose ID is not already in the table. Rows sharing an ID must be identical.

    Deduplicating against the table catches arbitrarily late duplicates without growing streaming
    state. Only IDs within the batch's min/max range are read, which skips older files.
    """
    min_id, max_id, row_count = df.agg(
        F.min(id_column), F.max(id_column), F.count("*")
    ).first()
    if row_count:
        existing_df = table.read().filter(F.col(id_column).between(min_id, max_id))
        table.append(new_rows(df.distinct(), existing_df, [id_column], row_count))
