"""Scratch space on shared storage, so intermediate data survives the loss of an executor."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), required except in local mode."""
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiftproof-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/shiftproof/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the scratch directory and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer the
    actual data size instead of estimates that compound at each step.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
