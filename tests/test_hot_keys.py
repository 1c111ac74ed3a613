"""Tests for data skew: results must be exact and hot keys must be split across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftproof.operators import ordering
from shiftproof.operators.keyed import lookup
from shiftproof.operators.merge import merged_rows, new_rows
from shiftproof.operators.salting import clustered, salted_full_join, salted_lookup
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, table


@pytest.fixture
def hot_rows(spark, configure):
    """Return a small DataFrame with a third of its rows on one key; scale AQE thresholds to fit."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id"))
    return (
        spark.range(30_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "value")
    )


@pytest.fixture
def events(spark, configure):
    """Return a DataFrame with skewed group sizes and force many shuffle partitions."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    teams = [None, None, 1, 1, 1, 1, *range(2, 6)]
    scores = [None, None, *range(40)]
    rows = [
        (rng.choice(teams), event_id, rng.choice(scores)) for event_id in range(600)
    ]
    return table(spark, "team int, id int, score int", rows)


def test_lookup_between_aggregations_uses_skew_join(hot_rows):
    max_df = hot_rows.groupBy("key").agg(F.max("value").alias("greatest"))
    joined_df = lookup(hot_rows, max_df, ["key"])
    counts_df = joined_df.groupBy("key").agg(
        F.count_if(F.col("value") < F.col("greatest"))
    )
    assert "skew=true" in get_executed_plan(counts_df)


def test_salted_lookup_supports_struct_key_and_map_column(spark):
    df = spark.range(100).selectExpr(
        "struct(least(id, 1) AS part) AS key", "map(id, 1) AS tags"
    )
    lookup_df = table(
        spark, "key struct<part: long>, name string", [({"part": 1}, "hot")]
    )
    assert_rows_equal(
        salted_lookup(df, lookup_df, ["key"]).select("name"),
        [(None,), *[("hot",)] * 99],
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_unsalted_lookup(spark, how, nulls_match):
    df = table(spark, "key bigint", zip([None, 1, 2] * 50 + [3, 4]))
    lookup_df = table(
        spark, "key int, name string", [(None, "none"), (1, "hot"), (3, "cold")]
    )
    expected = collect_rows(lookup(df, lookup_df, ["key"], how, nulls_match))
    assert_rows_equal(salted_lookup(df, lookup_df, ["key"], how, nulls_match), expected)


def test_salted_full_join_matches_unsalted_join(spark):
    df = table(spark, "key bigint", zip([None, 1, 2] * 50 + [3, 4])).coalesce(1)
    lookup_df = table(
        spark,
        "key int, name string",
        [(None, "-"), (1, "hot"), (3, "cold"), (5, "new")],
    )
    assert_rows_equal(
        salted_full_join(df, lookup_df, ["key"]),
        collect_rows(df.join(lookup_df, "key", "full")),
    )


@pytest.mark.parametrize("operator", [merged_rows, new_rows])
def test_batch_size_hint_changes_plan_but_not_result(spark, hot_rows, operator):
    batch_df = table(spark, "key bigint, value bigint", [(0, 1), (2, None), (3, 3)])
    baseline_df = operator(target=hot_rows, batch=batch_df, keys=["key"])
    hinted_df = operator(target=hot_rows, batch=batch_df, keys=["key"], batch_rows=3)

    assert_rows_equal(hinted_df, collect_rows(baseline_df))
    assert "LeftSemi, BuildRight" in get_executed_plan(hinted_df)


def test_merge_distributes_hot_key_without_aqe(spark, configure, hot_rows):
    configure({"spark.sql.adaptive.enabled": "false"})
    batch_df = spark.range(0, 40_000, 4).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert max_partition_fraction(merged_rows(hot_rows, batch_df, ["key"])) < 0.1


def test_clustering_for_partitioned_write_distributes_hot_key(configure, hot_rows):
    configure(
        {"spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false"}
    )
    assert max_partition_fraction(hot_rows.hint("rebalance", "key")) > 0.3
    assert max_partition_fraction(clustered(hot_rows, ["key"])) < 0.1


def test_null_safe_lookup_is_opt_in(spark):
    df = table(spark, "key int", [(None,)])
    lookup_df = table(spark, "key int, name string", [(None, "x")])
    assert_rows_equal(lookup(df, lookup_df, ["key"]), [(None, None)])
    assert_rows_equal(lookup(df, lookup_df, ["key"], nulls_match=True), [(None, "x")])


@pytest.mark.parametrize("group", [["team"], []])
def test_with_row_number_matches_window_row_number(events, group):
    expected = events.withColumn(
        "n", F.row_number().over(Window.partitionBy(*group).orderBy("id"))
    )
    assert_rows_equal(
        ordering.with_row_number(events, group, ["id"], "n"), collect_rows(expected)
    )


def test_with_rank_matches_window_rank(events):
    window = Window.partitionBy("team").orderBy(F.desc_nulls_last("score"))
    expected = events.withColumn("rank", F.rank().over(window))
    assert_rows_equal(
        ordering.with_rank(events, ["team"], "score", "rank"), collect_rows(expected)
    )


def test_with_previous_matches_window_lag(events):
    events = events.withColumn("score", F.when(F.col("score") < 20, F.col("score")))
    window = Window.partitionBy("team").orderBy("id")
    expected = collect_rows(events.withColumn("last", F.lag("score").over(window)))
    assert_rows_equal(
        ordering.with_previous(events, ["team"], ["id"], "score", "last"), expected
    )


def test_with_row_number_splits_large_group_across_partitions(events):
    numbered_df = ordering.with_row_number(events, ["team"], ["id"], "n")
    rows = collect_rows(numbered_df.select("team", "n", F.spark_partition_id()))
    assert len({partition_id for team, _, partition_id in rows if team == 1}) >= 3
