"""Near-duplicate embedding detection using collision-counting locality-sensitive hashing (LSH).

Unit vectors are projected onto random directions and sorted along each. Two vectors collide in a
projection if one falls within the window centered on the other. A pair at the similarity threshold
collides with a known probability, so its collision count is binomial. Cosine similarity is computed
only for candidate pairs that reach a minimum collision count derived from the target recall.

Each task counts collisions for one tile: a block (slab) of queries against a block of rows. This is
still quadratic, because a window covers a fixed fraction of all rows. When it reduces work, large
label groups are first split into small buckets by random hyperplanes. Bucketing is repeated with
new hyperplanes until a pair at the threshold shares a bucket with the target recall, so the recall
guarantee holds at any input size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import holds, null_to_zero, build_struct
from shiftproof.functions.text import column_named
from shiftproof.llm.linking import (
    TILE_KEY,
    union_roots,
    assign_tiles,
    with_component_leaders,
)
from shiftproof.operators.keyed import lookup
from shiftproof.operators.salting import salted_lookup
from shiftproof.scratch import materialize

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
_WINDOW_RADII = 1.5
_COUNTING, _HALVING = 0, 1
_BUCKET_BITS = 63
# Sized so that the collision counts for one query batch against a block fit in the CPU cache.
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Configuration for collision-counting LSH.

    Pairs with cosine similarity equal to `threshold` are found with probability `recall`, and more
    similar pairs with higher probability. More `projections` leave fewer candidates to verify.
    `bucket_rows` is the maximum average bucket size. Each task holds two blocks of about
    `slab_rows` rows; larger blocks reduce shuffle volume.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    bucket_rows: int = 512
    slab_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall must lie between 0 and 1")
        if not (1 <= self.projections <= 255 and 1 <= self.bucket_rows <= 4096):
            raise ValueError("Use 1 to 255 projections and buckets of 1 to 4096 rows")
        if self.slab_rows < 1:
            raise ValueError("Slabs must not be empty")

    @property
    def half_window(self) -> float:
        """Maximum distance between two projected values that counts as a collision."""
        return _WINDOW_RADII * math.sqrt(2 - 2 * self.threshold)

    @property
    def least_collisions(self) -> int:
        """Minimum collisions for a candidate pair: the highest cutoff meeting the target recall."""
        p = math.erf(_WINDOW_RADII / math.sqrt(2))
        n = self.projections
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self._allowed_loss for cdf in accumulate(binomial_pmf))

    def repetitions(self, num_bits: int) -> int:
        """Return the number of bucketing repetitions needed to meet the target recall."""
        same_bucket_prob = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return (
            math.ceil(math.log(self._allowed_loss) / math.log1p(-same_bucket_prob))
            if num_bits
            else 1
        )

    @property
    def least_halvings(self) -> int:
        """Minimum hash bits needed to compare fewer than half the pairs across all repetitions."""
        viable_bit_counts = (
            n for n in range(_BUCKET_BITS) if 2 * self.repetitions(n) < 2**n
        )
        return next(viable_bit_counts, _BUCKET_BITS)

    def lines(self, rng_stream: int, dimensions: int, count: int) -> np.ndarray:
        """Return a matrix with one random direction per column, identical in every task."""
        return np.random.default_rng([self.seed, rng_stream]).standard_normal(
            (dimensions, count)
        )

    @property
    def _allowed_loss(self) -> float:
        """False negative budget per stage, split evenly between bucketing and counting."""
        return (1 - self.recall) / 2


def cluster_embeddings(
    df: DataFrame,
    config: CollisionCountingConfig = CollisionCountingConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Return each row's ID, `n_links` (its neighbor count), `component_id` (the smallest ID in its
    component) and `kept` (whether its ID equals `component_id`).

    Two vectors are neighbors if they have the same label and dimension and their cosine similarity,
    computed in double precision, is at least the threshold. If `label_column` is None, all rows
    share one label. A row has no neighbors if its label is null, or if its vector is null, empty or
    all zeros, or contains a null or non-finite element.

    There is one output row per input row, so empty input gives empty output. Duplicate rows count
    as neighbors of each other and have the same `kept` value. A null ID represents a component only
    if the component has no other ID.
    """
    label = column_named(label_column) if label_column else F.lit(0)
    vector = column_named(vector_column)
    embeddings = df.select(
        column_named(id_column).alias("id"),
        label.alias("label"),
        F.when(_is_finite_nonzero(vector), vector).alias("vector"),
    )
    # Collapse all identical vectors into a single node before the pairwise comparison.
    grouped = embeddings.dropna(subset=["label", "vector"]).groupBy("label", "vector")
    unique_vectors = grouped.agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    # Join rows back to their nodes on a 128-bit hash to avoid shuffling the vectors again.
    digest = build_struct(low=F.xxhash64("vector"), high=F.xxhash64(F.lit(1), "vector"))
    node_columns = {"node": F.monotonically_increasing_id(), "digest": digest}
    nodes = materialize(unique_vectors.withColumns(node_columns))

    edges = materialize(_build_similarity_edges(nodes, config))
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_leaders(nodes.drop("vector"), edges).join(
        degrees, "node", "left"
    )
    hashed_embeddings = embeddings.withColumn(
        "digest", F.when(F.col("vector").isNotNull(), digest)
    )
    component_id = F.coalesce("leader", "id")
    return salted_lookup(
        hashed_embeddings.drop("vector"), components, ["label", "digest"]
    ).select(
        F.col("id").alias(id_column),
        (null_to_zero("partners") + null_to_zero(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: holds(F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _build_similarity_edges(
    nodes: DataFrame, config: CollisionCountingConfig
) -> DataFrame:
    """Return each matched node's root (`parent`) and neighbor count (`partners`) per tile."""

    @F.arrow_udf("array<long>")
    def assign_buckets_udf(vectors: pa.Array, num_bits: pa.Array) -> pa.Array:
        return _assign_buckets(vectors, num_bits.to_numpy(), config)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(
            tile.sort_by([("slab", "ascending"), ("node", "ascending")]), config
        )

    nodes_with_dims = nodes.withColumn("dimensions", F.size("vector"))
    required_bits = F.ceil(F.log2(F.count("*") / config.bucket_rows))
    num_bits = F.when(required_bits >= config.least_halvings, required_bits).otherwise(
        0
    )
    vector_spaces = nodes_with_dims.groupBy("label", "dimensions").agg(
        F.min("node").alias("space"),
        F.count("*").alias("size"),
        num_bits.alias("halvings"),
    )
    multi_node_spaces = materialize(vector_spaces.filter(F.col("size") > 1))
    buckets = assign_buckets_udf("vector", "halvings").alias("buckets")
    comparable_nodes = lookup(
        nodes_with_dims, multi_node_spaces, ["label", "dimensions"], "inner"
    )
    bucketed = materialize(
        comparable_nodes.select("space", "node", "copies", "vector", buckets)
    )

    exploded = (
        bucketed.select("*", F.posexplode("buckets").alias("repetition", "bucket"))
        .withColumn("earlier_buckets", F.slice("buckets", 1, F.col("repetition")))
        .drop("buckets")
    )
    bucket_keys = ["space", "repetition", "bucket"]
    tiles = assign_tiles(exploded, bucket_keys, config.slab_rows).groupBy(
        *bucket_keys, *TILE_KEY
    )
    return tiles.applyInArrow(find_edges, "node long, parent long, partners long")


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    # Rescale first so that squaring very large or small values does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_buckets(
    vectors: pa.ListArray, bit_counts: np.ndarray, config: CollisionCountingConfig
) -> pa.Array:
    """Return each vector's bucket for every repetition, using one sign bit per hyperplane."""
    shapes = np.column_stack([vectors.value_lengths().to_numpy(), bit_counts])
    buckets = [None] * len(vectors)
    for dimensions, num_bits in np.unique(shapes, axis=0).tolist():
        indices = np.flatnonzero((shapes == (dimensions, num_bits)).all(axis=1))
        repetitions = config.repetitions(num_bits)
        hyperplanes = config.lines(_HALVING, dimensions, repetitions * num_bits)
        sign_bits = (_l2_normalize(vectors.take(indices)) @ hyperplanes > 0).reshape(
            len(indices), repetitions, num_bits
        )
        for index, row_bits in zip(indices, sign_bits):
            buckets[index] = row_bits @ (1 << np.arange(num_bits))
    return pa.array(buckets, pa.list_(pa.int64()))


def _find_tile_edges(tile: pa.Table, config: CollisionCountingConfig) -> pa.Table:
    """Match the tile's query block against its reference block. Query rows must come first."""
    unit_vectors = _l2_normalize(tile["vector"].combine_chunks())
    earlier_buckets = _to_matrix(tile["earlier_buckets"].combine_chunks())
    nodes, row_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "slab")
    )
    queries, references = (
        np.flatnonzero(block_ids == tile[name][0].as_py()) for name in TILE_KEY
    )

    projections = unit_vectors @ config.lines(
        _COUNTING, unit_vectors.shape[1], config.projections
    )
    roots = np.arange(len(nodes))
    neighbor_counts = np.zeros(len(nodes), np.int64)
    for query, candidates in _find_candidates(projections, queries, references, config):
        # Count a pair only in the first bucket it shares, to avoid double counting.
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[query]).all(axis=1)
        ]
        neighbors = candidates[
            unit_vectors[candidates] @ unit_vectors[query] >= config.threshold
        ]
        if len(neighbors):
            neighbor_counts[query] += row_counts[neighbors].sum()
            neighbor_counts[neighbors] += row_counts[query]
            roots = union_roots(roots, np.full_like(neighbors, query), neighbors)
    edges = pa.table(
        {"node": nodes, "parent": nodes[roots], "partners": neighbor_counts}
    )
    return edges.filter(neighbor_counts > 0)


def _find_candidates(
    projections: np.ndarray,
    queries: np.ndarray,
    references: np.ndarray,
    config: CollisionCountingConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query index with the higher reference indices that meet the collision cutoff."""
    windows = [
        _compute_window_bounds(values[queries], values[references], config.half_window)
        for values in projections.T
    ]
    min_collisions = config.least_collisions
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        remaining = slice(np.searchsorted(references, queries[start]), None)
        collision_counts = np.zeros(
            (len(queries[batch]), len(references[remaining])), np.uint8
        )
        for ranks, lower, upper in windows:
            collision_counts += (
                (lower[batch] <= ranks[remaining]) & (ranks[remaining] < upper[batch])
            ).view(np.uint8)
        candidate_mask = (collision_counts >= min_collisions) & (
            queries[batch, None] < references[remaining]
        )
        for offset in np.flatnonzero(candidate_mask.any(axis=1)):
            yield queries[start + offset], references[remaining][candidate_mask[offset]]


def _compute_window_bounds(
    centers: np.ndarray, values: np.ndarray, half_window: float
) -> list[np.ndarray]:
    """Return the value ranks and each window's [lower, upper) rank bounds for one projection."""
    sorted_values = np.sort(values)
    ranks = np.searchsorted(sorted_values, values)
    lower = np.searchsorted(sorted_values, centers[:, None] - half_window)
    upper = np.searchsorted(sorted_values, centers[:, None] + half_window, "right")
    return [
        array.astype(np.min_scalar_type(len(values))) for array in (ranks, lower, upper)
    ]
