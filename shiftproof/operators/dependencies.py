"""Derive the load order of tables and rows from foreign keys.

Foreign keys never cross schemas, so each schema with few enough references is solved in a single
task, and many schemas run in parallel. Larger schemas use the join-based algorithms in `graphs`,
which produce the same results at any size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import first_matching_label
from shiftproof.operators import graphs
from shiftproof.operators.catalog import FOREIGN_KEY, filter_source_entries
from shiftproof.operators.keyed import lookup
from shiftproof.operators.salting import salted_lookup
from shiftproof.scratch import materialize

MAX_REFERENCES_PER_TASK = 50_000

_TABLE_KEY = ["schema_name", "table_name"]

# Takes a large graph and the per-task edge limit; returns each node's `component` and `wave`.
_Solver = Callable[[DataFrame, int], DataFrame]


def load_waves(
    catalog: DataFrame, max_per_task: int = MAX_REFERENCES_PER_TASK
) -> DataFrame:
    """Topologically sort the source tables into load waves, parents first.

    Tables with circular references form one load group and share a wave. As with self-referencing
    tables, their constraints must be deferred until the data is loaded.
    """
    tables = _get_source_tables(catalog)
    references = materialize(_get_table_references(catalog))
    assignments = materialize(
        _resolve_dependencies(references, max_per_task, _compute_waves_by_joins)
    )
    self_references = references.filter(F.col("table_name") == F.col("parent"))
    return (
        _with_group_totals(tables, assignments, group_size=F.count("*"))
        .join(self_references, _TABLE_KEY, "left")
        .select(
            *_TABLE_KEY,
            F.col("group_name").alias("load_group"),
            "group_size",
            F.coalesce("wave", F.lit(1)).cast("int").alias("wave"),
            ((F.col("group_size") > 1) | F.col("parent").isNotNull()).alias(
                "defer_constraints"
            ),
        )
    )


def independent_sets(
    catalog: DataFrame, max_per_task: int = MAX_REFERENCES_PER_TASK
) -> DataFrame:
    """Split each schema's tables into connected components by foreign key, with their sizes."""
    references = materialize(_get_table_references(catalog))
    # In a symmetric graph, the strongly connected components are the connected components.
    symmetric_references = references.union(
        references.select("schema_name", "parent", "table_name")
    )
    assignments = materialize(
        _resolve_dependencies(
            symmetric_references, 2 * max_per_task, _compute_components_by_joins
        )
    )
    sizes = {"set_tables": F.count("*"), "set_rows": F.sum("table_rows")}
    grouped = _with_group_totals(_get_source_tables(catalog), assignments, **sizes)
    return grouped.select(*_TABLE_KEY, F.col("group_name").alias("set_name"), *sizes)


def resolve_hierarchy_levels(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Resolve the hierarchy defined by a self-referencing foreign key, to any depth.

    A chain is 'rooted' if it ends at a row without a parent, 'orphaned' if it ends at a row whose
    parent does not exist, and 'cyclic' if it leads into a cycle. Loading rows in ascending
    `load_level` order loads every parent before its children.
    """
    chains = graphs.resolve_parent_chains(
        df.select(key, parent_key).toDF("node", "parent")
    )
    states = {"orphaned": F.col("broken"), "rooted": ~F.col("broken")}
    return chains.select(
        F.col("node").alias(key),
        first_matching_label(states, "cyclic").alias("chain_state"),
        F.col("top").alias("top_id"),
        F.col("steps").cast("int").alias("load_level"),
    )


def _get_source_tables(catalog: DataFrame) -> DataFrame:
    return (
        filter_source_entries(catalog)
        .groupBy("schema_name", F.upper("table_name").alias("table_name"))
        .agg(F.greatest(F.max("table_rows"), F.lit(0)).alias("table_rows"))
    )


def _get_table_references(catalog: DataFrame) -> DataFrame:
    references = (
        filter_source_entries(catalog)
        .select(
            "schema_name",
            F.upper("table_name").alias("table_name"),
            F.inline("key_refs"),
        )
        .filter(F.col("constraint_type") == FOREIGN_KEY)
        .select(*_TABLE_KEY, F.upper("referenced_table").alias("parent"))
        .distinct()
    )
    known_tables = _get_source_tables(catalog).select(
        "schema_name", F.col("table_name").alias("parent")
    )
    return lookup(references, known_tables, ["schema_name", "parent"], "left_semi")


def _with_group_totals(
    tables: DataFrame, assignments: DataFrame, **totals: Column
) -> DataFrame:
    group_key = ["schema_name", "group_name"]
    group_name = F.coalesce("group_name", "table_name")
    assigned = tables.join(assignments, _TABLE_KEY, "left").withColumn(
        "group_name", group_name
    )
    group_totals = assigned.groupBy(group_key).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return lookup(assigned, group_totals, group_key)


def _resolve_dependencies(
    references: DataFrame, max_per_task: int, join_solver: _Solver
) -> DataFrame:
    """Return the `group_name` and `wave` of every referencing or referenced table."""
    edges = references.select(*_TABLE_KEY, "parent").toDF("part", "node", "parent")
    small_schemas, large_schemas = graphs.split_by_size(edges, max_per_task)
    assignments = graphs.solve_graphs_in_tasks(small_schemas)
    if large_schemas is not None:
        assignments = assignments.unionByName(
            _resolve_with_numeric_ids(large_schemas, max_per_task, join_solver)
        )
    return assignments.toDF(*_TABLE_KEY, "group_name", "wave")


def _resolve_with_numeric_ids(
    edges: DataFrame, max_per_task: int, join_solver: _Solver
) -> DataFrame:
    """Solve all large schemas as one graph using numeric IDs, which join much faster than names."""
    tables = edges.select(
        "part", F.explode(F.array("node", "parent")).alias("node")
    ).distinct()
    ids = materialize(tables.withColumn("id", F.monotonically_increasing_id()))
    for endpoint in ("node", "parent"):
        with_id = salted_lookup(
            edges, ids.withColumnRenamed("node", endpoint), ["part", endpoint]
        )
        edges = with_id.withColumn(endpoint, F.col("id")).drop("id")
    solved = join_solver(materialize(edges.drop("part")), max_per_task)
    with_names = materialize(ids.join(solved.withColumnRenamed("node", "id"), "id"))
    component_names = with_names.groupBy("component").agg(F.min("node").alias("least"))
    return lookup(with_names, component_names, ["component"]).select(
        "part", "node", F.col("least").alias("component"), "wave"
    )


def _compute_waves_by_joins(edges: DataFrame, max_per_task: int) -> DataFrame:
    components = materialize(graphs.strong_components(edges, max_per_task))
    depths = graphs.longest_paths(materialize(graphs.contract_edges(edges, components)))
    waves = depths.select(
        F.col("node").alias("component"), (F.col("length") + 1).alias("wave")
    )
    return lookup(components, waves, ["component"])


def _compute_components_by_joins(edges: DataFrame, max_per_task: int) -> DataFrame:
    return graphs.connected_components(edges, max_per_task).withColumn("wave", F.lit(1))
