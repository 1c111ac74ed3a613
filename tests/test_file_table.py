from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shiftproof.sources.storage import Journal, Location
from tests.support import assert_rows_equal, inject_failure, table

ROW_SCHEMA = "id bigint, name string"


@pytest.fixture
def target(warehouse):
    return warehouse.table("people")


def test_reading_missing_table_raises(target):
    assert not target.exists()
    with pytest.raises(FileNotFoundError):
        target.read()


def test_failed_write_preserves_existing_rows(spark, target):
    target.replace(table(spark, ROW_SCHEMA, [(1, "old")]))
    new_df = spark.range(100, numPartitions=4).withColumn("name", F.lit("new"))

    with pytest.raises(Exception, match="lost the source"):
        target.replace(inject_failure(new_df, "id", 99))
    assert_rows_equal(target.read(), [(1, "old")])

    target.replace(new_df)
    assert target.read().count() == 100


def test_reads_are_snapshot_isolated(spark, target):
    target.replace(table(spark, ROW_SCHEMA, [(1, "old")]))
    snapshot_df = target.read()
    target.replace(table(spark, ROW_SCHEMA, [(2, "new")]))

    assert_rows_equal(snapshot_df, [(1, "old")])
    assert len(target.superseded_files()) == len(snapshot_df.inputFiles())


def test_schema_evolution_is_case_insensitive_and_additive(spark, target):
    target.append(table(spark, ROW_SCHEMA, [(1, "ann")]))
    target.append(table(spark, "city string, ID bigint", [("here", 2)]))

    assert target.read().columns == ["id", "name", "city"]
    assert_rows_equal(target.read(), [(1, "ann", None), (2, None, "here")])


def test_column_type_change_raises(spark, target):
    target.append(table(spark, ROW_SCHEMA, [(1, "ann")]))
    with pytest.raises(ValueError, match="bigint in the target"):
        target.append(table(spark, "id string", [("2",)]))


def test_merge_rewrites_only_files_with_matching_keys(spark, target):
    target.small_table_bytes = 0
    target.append(table(spark, ROW_SCHEMA, [(1, "far")]))
    unmatched_files = set(target.read().inputFiles())
    target.append(
        table(spark, ROW_SCHEMA, [(2, "a"), (2, "b"), (None, "c")]).coalesce(1)
    )
    matched_files = set(target.read().inputFiles()) - unmatched_files

    target.merge(table(spark, ROW_SCHEMA, [(2, None), (3, "new")]), ["id"])

    files = set(target.read().inputFiles())
    assert unmatched_files <= files and not matched_files & files
    other_rows = [(1, "far", "kept"), (None, "c", "kept"), (3, "new", "inserted")]
    assert_rows_equal(
        target.read_with_actions(), [(2, None, "updated")] * 2 + other_rows
    )


def test_merge_preserves_unmatched_files_from_same_commit(spark, target):
    target.small_table_bytes = 0
    target.replace(spark.range(4, numPartitions=4).withColumn("name", F.lit("old")))
    files_before = set(target.read().inputFiles())

    for key in (0, 1):
        target.merge(table(spark, ROW_SCHEMA, [(key, "new")]), ["id"])

    assert_rows_equal(target.read(), [(0, "new"), (1, "new"), (2, "old"), (3, "old")])
    assert len(files_before.intersection(target.read().inputFiles())) == 2
    assert len(target.superseded_files()) == 2


def test_narrow_key_range_after_large_merge_rewrites_few_files(
    spark, target, configure
):
    shuffle_conf = {"spark.sql.shuffle.partitions": "16"}
    configure(
        {**shuffle_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    target.small_table_bytes = 0
    hot_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    target.replace(
        spark.range(9000, numPartitions=8).select(hot_key, F.lit("old").alias("name"))
    )
    target.merge(spark.range(12_000).withColumn("name", F.lit("new")), ["id"])
    stats_df = (
        target.read()
        .groupBy(F.input_file_name())
        .count()
        .agg(F.max("count"), F.count("*"))
    )
    (max_file_rows, file_count), files_before = stats_df.first(), set(
        target.read().inputFiles()
    )

    target.merge(
        table(spark, ROW_SCHEMA, [(key, "newer") for key in range(5000, 5050)]), ["id"]
    )

    assert max_file_rows < 2000 and file_count > 12
    assert len(files_before.difference(target.read().inputFiles())) <= 2
    assert target.row_counts() == (14_999, 0)


def test_row_counts_scans_only_changed_files(spark, target):
    target.small_table_bytes = 0
    target.replace(spark.range(4, numPartitions=2).withColumn("name", F.lit("old")))
    assert target.row_counts() == (4, 4)
    target.merge(table(spark, ROW_SCHEMA, [(3, "new"), (4, "new")]), ["id"])
    (unchanged_file,) = (
        target.read().filter("id = 0").select(F.input_file_name()).first()
    )
    Path(urlparse(unchanged_file).path).write_text(
        "Corrupted on purpose, so that opening it fails."
    )

    assert target.row_counts() == (5, 1)
    target.append(table(spark, ROW_SCHEMA, [(9, "new")]))
    assert target.row_counts() == (6, 1)


def test_merge_supports_column_named_row_action(spark, target):
    for rows in ([(1, "pay"), (2, "ship")], [(2, "return")]):
        target.merge(table(spark, "id int, row_action string", rows), ["id"])
    assert_rows_equal(target.read(), [(1, "pay"), (2, "return")])
    assert target.row_counts() == (2, 0)


def test_merge_supports_table_with_only_key_columns(spark, target):
    for rows in ([(1, 1)], [(1, 1), (1, 2)]):
        target.merge(table(spark, "a int, b int", rows), ["a", "b"])
    assert_rows_equal(
        target.read_with_actions(), [(1, 1, "updated"), (1, 2, "inserted")]
    )


@pytest.mark.parametrize("partitions", [[], ["name"]])
def test_merge_into_clone_preserves_source_files(spark, target, tmp_path, partitions):
    source_path = str(tmp_path / "the original")
    table(spark, ROW_SCHEMA, [(1, "ann"), (2, "bob")]).write.partitionBy(
        *partitions
    ).parquet(source_path)
    source_files = list(tmp_path.rglob("*.parquet"))
    target.small_table_bytes = 0

    target.clone(source_path)
    target.merge(table(spark, ROW_SCHEMA, [(2, "eve")]), ["id"])

    assert_rows_equal(target.read(), [(1, "ann"), (2, "eve")])
    assert all(path.exists() for path in source_files)
    assert not any("original" in path for path in target.superseded_files())


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    first_writer, second_writer = (Journal(Location(spark, tmp_path)) for _ in range(2))
    first_writer.append({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"}, after=0)
    assert second_writer.latest() == (1, {"by": "first"})
