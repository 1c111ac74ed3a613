"""Tests that intermediate results are written to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from shiftproof.scratch import (
    SCRATCH_DIR_SETTING,
    materialize,
    new_scratch_path,
    get_scratch_dir,
)


def mock_cluster_session(conf):
    """Mock a cluster session with only the attributes needed to resolve the scratch directory."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_uses_configured_scratch_dir():
    session = mock_cluster_session({SCRATCH_DIR_SETTING: "hdfs:///scratch/"})
    assert new_scratch_path(session, "step").startswith(
        "hdfs:///scratch/shiftproof/step-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_SETTING):
        get_scratch_dir(mock_cluster_session({}))


def test_materialized_dataframe_reads_from_scratch_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_scratch_dir(spark).removeprefix("file:") in path for path in files
    )
