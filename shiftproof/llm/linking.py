"""Shared helpers for near-duplicate detection: tiled pairwise comparison and match clustering."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.operators.graphs import connected_components
from shiftproof.operators.keyed import lookup
from shiftproof.scratch import materialize

TILE_KEY = ["first_slab", "second_slab"]
# Iterative joins contract the graph until its edge count is at most this limit.
LINKS_PER_TASK = 50_000


def assign_tiles(
    rows: DataFrame, bucket_keys: Sequence[str], slab_rows: int
) -> DataFrame:
    """Assign rows to bounded-size tiles so each pair in a bucket is compared in exactly one tile.

    A bucket of up to `slab_rows` rows is a single tile. Larger buckets are hash-partitioned on
    their distinct `node` values into slabs of roughly that size. Each `slab` forms one tile with
    itself and one with every other slab; the latter only require cross-slab comparisons. Tiles are
    distributed across tasks.
    """
    slab_counts = rows.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / slab_rows).cast("int").alias("slabs")
    )
    # Materialize the few oversized buckets so Spark has size stats and can avoid shuffling `rows`.
    oversized_buckets = materialize(slab_counts.filter(F.col("slabs") > 1))
    num_slabs = F.coalesce("slabs", F.lit(1))
    return (
        lookup(rows, oversized_buckets, bucket_keys)
        .withColumn("slab", F.pmod(F.xxhash64("node"), num_slabs).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_slabs - 1)))
        .withColumns(
            dict(
                zip(
                    TILE_KEY,
                    (F.least("slab", "partner"), F.greatest("slab", "partner")),
                )
            )
        )
        .drop("slabs", "partner")
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union `left` and `right` pairwise and return each node's union-find root.

    The input `roots` is mutated and must not be reused. The result lets a task emit one edge per
    node, to its root, regardless of how many pairs it found.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `leader` column with the minimum `first` value in each node's connected component.

    Both inputs are read more than once, so callers should materialize them first.
    """
    components = connected_components(edges.select("node", "parent"), LINKS_PER_TASK)
    connected_nodes = materialize(
        nodes.select("node", "first").join(components, "node")
    )
    component_leaders = connected_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_leaders = lookup(connected_nodes, component_leaders, ["component"]).select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
