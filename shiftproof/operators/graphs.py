"""Graph algorithms implemented as iterative joins, for graphs of any size.

A graph is an edge list with `node` and `parent` columns of the same orderable type. Each iteration
is materialized to the shared folder. Traversals use pointer jumping instead of advancing one edge
at a time, so a chain of n edges takes about log2(n) iterations.

Iterations shrink a graph or split it into subgraphs. Once a subgraph has at most `max_per_task`
edges, it needs no further iterations and is solved in a single task.
"""

from collections.abc import Iterator
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shiftproof.functions.logic import build_struct
from shiftproof.operators import small_graphs
from shiftproof.operators.keyed import lookup
from shiftproof.operators.salting import salted_lookup
from shiftproof.operators.shapes import union_all
from shiftproof.scratch import materialize

_ROWS_PER_BATCH = 10_000
# Iterations allowed for labels to converge, beyond those a simple chain of all edges would need.
_EXTRA_PASSES = 4

# Serialize the solver with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_graphs)


def split_by_size(
    edges: DataFrame, max_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into those whose `part` fits in one task and the rest (None if all parts fit)."""
    large_parts = (
        edges.groupBy("part")
        .count()
        .where(F.col("count") > max_per_task)
        .select("part")
    )
    if large_parts.isEmpty():
        return edges, None
    return lookup(edges, large_parts, ["part"], "left_anti"), lookup(
        edges, large_parts, ["part"], "left_semi"
    )


def solve_graphs_in_tasks(edges: DataFrame) -> DataFrame:
    """Return the strongly connected `component` and `wave` (1-based, parents first) of each `node`.

    Each `part` is solved as an independent graph. A task holds one part in memory at a time.
    """
    result_columns = [
        F.col("node").alias("component"),
        F.lit(1).cast("long").alias("wave"),
    ]
    schema = edges.select("part", "node", *result_columns).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for part, part_rows in groupby(rows, lambda row: row[0]):
            graph = small_graphs.build_parent_graph(row[1:] for row in part_rows)
            for node, assignment in small_graphs.compute_load_groups(graph).items():
                yield part, node, *assignment

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignments = iter_assignments(batches)
        while rows := list(islice(assignments, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    partitioned = edges.select("part", "node", "parent").repartition("part")
    return partitioned.sortWithinPartitions("part").mapInArrow(solve_partition, schema)


def resolve_parent_chains(edges: DataFrame) -> DataFrame:
    """Follow each node's single parent pointer to the root of its chain.

    Returns each `node` with its root (`top`), the `steps` to it, and whether the chain is `broken`
    because the root's parent does not exist. All three are null if the chain leads into a cycle.
    """
    nodes = edges.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    is_root = F.col("known").isNull()
    iterations = [
        materialize(
            salted_lookup(edges, nodes, ["parent"]).select(
                "node",
                F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("top"),
                (~is_root).cast("long").alias("steps"),
                F.when(is_root, F.col("parent").isNotNull()).alias("broken"),
            )
        )
    ]
    is_resolved = F.col("broken").isNotNull()
    # An acyclic chain has nodes at every distance from its root. So once an iteration resolves no
    # node, all remaining nodes are in a cycle or lead into one.
    while (
        iterations[-1].agg(F.bool_or(is_resolved) & F.bool_or(~is_resolved)).first()[0]
    ):
        pointers = union_all(
            [*(df.where(is_resolved) for df in iterations[:-1]), iterations[-1]]
        )
        next_hops = pointers.select(
            F.col("node").alias("top"), F.struct("*").alias("next")
        )
        joined = salted_lookup(
            iterations[-1].where(~is_resolved), next_hops, ["top"], "inner"
        )
        steps = (F.col("steps") + F.col("next.steps")).alias("steps")
        iterations.append(
            materialize(joined.select("node", "next.top", steps, "next.broken"))
        )
    cyclic_nodes = iterations[-1].where(~is_resolved).select("node")
    return union_all([*(df.where(is_resolved) for df in iterations), cyclic_nodes])


def connected_components(edges: DataFrame, max_per_task: int = 0) -> DataFrame:
    """Label each `node` on an edge with the smallest node in its weakly connected `component`.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees.
    """
    components = _get_nodes(edges).withColumn("component", F.col("node"))
    edges = materialize(_drop_self_loops_and_duplicates(edges))
    while edges.count() > max_per_task:
        min_neighbour = F.min("parent")
        tree_parent = F.when(min_neighbour < F.col("node"), min_neighbour).alias(
            "parent"
        )
        tree_edges = _symmetrize_edges(edges).groupBy("node").agg(tree_parent)
        roots = resolve_parent_chains(tree_edges).select(
            "node", F.col("top").alias("component")
        )
        components = materialize(_relabel_by_component(components, "component", roots))
        edges = materialize(contract_edges(edges, roots))
    # In a symmetric graph, the strongly connected components are the connected components.
    remaining_components = solve_graphs_in_tasks(
        _symmetrize_edges(edges).withColumn("part", F.lit(0))
    )
    return _relabel_by_component(components, "component", remaining_components)


def strong_components(edges: DataFrame, max_per_task: int = 0) -> DataFrame:
    """Label each `node` on an edge with the smallest node in its strongly connected `component`.

    Each node is labelled with the smallest node reachable forward and the smallest reachable
    backward. If both are the same node, it belongs to that node's component. An edge between
    different labels lies on no cycle and is dropped for the next iteration. Labels are ordered by
    hash, which splits long chains evenly.

    On a chain of cycles, traversals go back and forth and labels converge slowly. In that case the
    cycles found so far are contracted and propagation restarts with a new seed. The iteration
    limit doubles if the contraction removed less than a quarter of the edges.
    """
    components = _get_nodes(edges).withColumn("component", F.col("node"))
    unsolved = _drop_self_loops_and_duplicates(edges)
    max_iterations = edges.count().bit_length() + _EXTRA_PASSES
    seeds = count()
    while unsolved is not None:
        unsolved = materialize(unsolved.select("node", "parent"))
        labels, converged = _propagate_labels_bidirectionally(
            unsolved, max_iterations, next(seeds)
        )
        on_cycle = F.col("ahead") == F.col("behind")
        cycles = labels.where(on_cycle).select(
            "node", F.col("ahead").alias("component")
        )
        if converged:
            remaining_edges = _filter_edges_with_equal_labels(
                unsolved, labels.where(~on_cycle)
            )
        else:
            remaining_edges = contract_edges(unsolved, cycles).withColumn(
                "part", F.lit(0)
            )
            if remaining_edges.count() > unsolved.count() * 3 / 4:
                max_iterations *= 2
        small_subgraphs, unsolved = split_by_size(
            materialize(remaining_edges), max_per_task
        )
        components = _relabel_by_component(components, "component", cycles)
        components = materialize(
            _relabel_by_component(
                components, "component", solve_graphs_in_tasks(small_subgraphs)
            )
        )
    min_nodes = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return _relabel_by_component(components, "component", min_nodes)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the `length` of the longest path from each `node` to a root in an acyclic graph."""
    paths, _ = _propagate_labels(edges, label=F.lit(0), until_stable="length")
    return paths.select("node", F.col("length").cast("long"))


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct edges between components."""
    relabelled = _relabel_by_component(
        _relabel_by_component(edges, "node", components), "parent", components
    )
    return _drop_self_loops_and_duplicates(relabelled)


def _filter_edges_with_equal_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    parts = labels.select("node", F.struct("ahead", "behind").alias("part"))
    labelled_edges = lookup(edges, parts, ["node"], "inner")
    return lookup(
        labelled_edges, parts.toDF("parent", "part"), ["parent", "part"], "left_semi"
    )


def _propagate_labels_bidirectionally(
    edges: DataFrame, max_iterations: int, seed: int
) -> tuple[DataFrame, bool]:
    def orient_edges(is_forward: bool, src: str, dst: str) -> DataFrame:
        endpoints = [
            build_struct(forward=is_forward, id=F.col(name)) for name in (src, dst)
        ]
        return edges.select(endpoints).toDF("node", "parent")

    bidirectional_edges = orient_edges(True, "node", "parent").union(
        orient_edges(False, "parent", "node")
    )
    label = build_struct(
        priority=F.xxhash64(F.lit(seed), "node.id"), id=F.col("node.id")
    )
    is_forward = F.col("node.forward")
    min_label_id = F.col("least.id")
    state, converged = _propagate_labels(
        bidirectional_edges, label, "least", max_iterations
    )
    labels = state.groupBy(F.col("node.id").alias("node")).agg(
        F.min(F.when(is_forward, min_label_id)).alias("ahead"),
        F.min(F.when(~is_forward, min_label_id)).alias("behind"),
    )
    return materialize(labels), converged


def _propagate_labels(
    edges: DataFrame,
    label: Column,
    until_stable: str,
    max_iterations: int | None = None,
) -> tuple[DataFrame, bool]:
    """Find each node's minimum reachable label (`least`) and its longest walk's `length` and `end`.

    Every iteration reads all parents, so the `until_stable` column has converged once an iteration
    leaves it unchanged; the returned flag reports whether it did. The length is stored as a double
    because it grows exponentially without bound on a cycle.
    """
    state = _get_nodes(edges).select(
        "node",
        label.alias("least"),
        F.lit(0.0).alias("length"),
        F.col("node").alias("end"),
    )
    for iteration in count(1):
        parent_hops = edges.select(
            "node", F.col("parent").alias("end"), F.lit(1.0).alias("length")
        )
        hops = parent_hops.unionByName(state.drop("least"))
        next_hops = state.select(
            F.col("node").alias("end"), F.struct("*").alias("next")
        )
        joined = lookup(hops, next_hops, ["end"], "inner")
        length = (F.col("length") + F.col("next.length")).alias("length")
        candidates = joined.select("node", "next.least", length, "next.end")
        next_state = materialize(
            union_all([candidates, state.withColumn("before", F.col(until_stable))])
            .groupBy("node")
            .agg(
                F.min("least").alias("least"),
                F.max(F.struct("length", "end")).alias("longest"),
                F.max("before").alias("before"),
            )
            .select("node", "least", "longest.*", "before")
        )
        state = next_state.drop("before")
        converged = next_state.where(F.col(until_stable) != F.col("before")).isEmpty()
        if converged or iteration == max_iterations:
            return state, converged


def _relabel_by_component(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup(rows, labels, [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").union(edges.select("parent", "node"))


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("node", "parent")).alias("node")).distinct()


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "parent")
        .where(F.col("node") != F.col("parent"))
        .distinct()
    )
