"""Replay a stored table as a stream to backfill a streaming job from historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shiftproof.scratch import new_scratch_path

_MAX_FILES_PER_BATCH = 10_000


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Stream a Parquet table with the given schema in about `num_batches` micro-batches.

    File streams consume whole files, so a table with too few is first split into smaller files in
    the shared scratch directory. Otherwise it is read in place. Very large tables use more
    micro-batches so that each one still fits in the cluster's cache.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(source_df.count() / num_batches)
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    files_per_batch = min(
        math.ceil(len(source_df.inputFiles()) / num_batches), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def process_available(writer: DataStreamWriter) -> None:
    """Process all data available since the writer's last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
