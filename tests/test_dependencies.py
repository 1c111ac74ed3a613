import random

import pytest
from pyspark.sql import functions as F

from shiftproof.jobs import get_equivalent_sql
from shiftproof.jobs.schemas.queries import independent_table_groups, table_load_order
from shiftproof.operators import graphs
from shiftproof.operators.dependencies import (
    resolve_hierarchy_levels,
    independent_sets,
    load_waves,
)
from shiftproof.operators.small_graphs import compute_load_groups
from shiftproof.scratch import materialize
from shiftproof.sources.folder import read_table
from tests.support import assert_rows_equal, run_sql, table


def random_graph(seed, size):
    rng = random.Random(seed)
    nodes = [f"t{i}" for i in range(size)]
    return {node: rng.sample(nodes, rng.choice([0, 1, 1, 1, 2])) for node in nodes}


def brute_force_groups_and_waves(graph):
    reachable = {node: {node, *parents} for node, parents in graph.items()}
    for intermediate in graph:
        for node in graph:
            if intermediate in reachable[node]:
                reachable[node] |= reachable[intermediate]
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in graph
    }
    waves = {}
    for node in sorted(graph, key=lambda node: len(reachable[node])):
        waves[node] = 1 + max(
            (waves[other] for other in reachable[node] - components[node]), default=0
        )
    return {node: (min(components[node]), waves[node]) for node in graph}


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrames materialized by the graph algorithms."""
    materialized_dfs = []

    def record_and_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", record_and_materialize)
    return materialized_dfs


def test_in_memory_solver_matches_brute_force():
    for seed in range(200):
        graph = random_graph(seed, 25)
        assert compute_load_groups(graph) == brute_force_groups_and_waves(graph)


def test_in_memory_solver_handles_chains_beyond_recursion_limit():
    chain = {str(i): [str(i - 1)] if i else [] for i in range(20_000)}
    assert compute_load_groups(chain)["19999"] == ("19999", 20_000)


@pytest.mark.parametrize("max_per_task", [0, 3])
def test_distributed_strong_components_match_brute_force(spark, max_per_task):
    graph = {
        f"{seed}{node}": [f"{seed}{parent}" for parent in parents]
        for seed in range(12)
        for node, parents in random_graph(seed, 15).items()
    }
    edges = [(node, parent) for node, parents in graph.items() for parent in parents]
    assignments = brute_force_groups_and_waves(graph)
    expected = {(node, assignments[node][0]) for edge in edges for node in edge}
    edges_df = table(spark, "node string, parent string", edges)
    assert_rows_equal(graphs.strong_components(edges_df, max_per_task), expected)


@pytest.mark.parametrize(
    ("operator", "job"),
    [(load_waves, table_load_order), (independent_sets, independent_table_groups)],
)
def test_results_match_sql_when_schema_exceeds_task_limit(
    spark, sample_tables, operator, job
):
    catalog_df = read_table(spark, sample_tables, "catalog_columns")
    _, expected = run_sql(sample_tables, get_equivalent_sql(job))
    assert_rows_equal(operator(catalog_df, max_per_task=20), expected)


def test_deep_hierarchies_resolve_in_few_passes(spark, passes):
    rooted_rows = [(i, i - 1 if i else None) for i in range(1000)]
    cycle_rows = [(-i, -(i % 500) - 1) for i in range(1, 501)]
    unrooted_rows = [(2000, -1), (3000, 9999), (3001, 3000)]
    employees_df = table(
        spark, "id int, boss int", rooted_rows + cycle_rows + unrooted_rows
    )

    expected = [(i, "rooted", 0, i) for i in range(1000)]
    expected += [(i, "cyclic", None, None) for i in (*range(-500, 0), 2000)]
    expected += [(3000, "orphaned", 3000, 0), (3001, "orphaned", 3000, 1)]
    assert_rows_equal(resolve_hierarchy_levels(employees_df, "id", "boss"), expected)
    assert len(passes) <= 12


def test_strong_components_converge_in_few_passes_on_chained_cycles(spark, passes):
    forward_edges = [(i, i + 1) for i in range(399)]
    back_edges = [(dst, src) for src, dst in forward_edges if dst != 200]
    components_df = graphs.strong_components(
        table(spark, "node int, parent int", forward_edges + back_edges), 300
    )

    assert_rows_equal(components_df, [(i, i // 200 * 200) for i in range(400)])
    assert len(passes) <= 40


def test_longest_paths_converge_in_few_passes_with_shortcut_edges(spark, passes):
    parent_col = F.explode(F.array(F.col("id") - 1, F.lit(0))).alias("parent")
    edges_df = spark.range(1, 200, numPartitions=1).select(
        F.col("id").alias("node"), parent_col
    )
    assert_rows_equal(graphs.longest_paths(edges_df), [(i, i) for i in range(200)])
    assert len(passes) <= 10
