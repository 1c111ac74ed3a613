"""SimHash near-duplicate detection using a segment-popcount embedding.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one
bit changes one coordinate by at most one, so the Manhattan distance between two points is a lower
bound on the Hamming distance. A grid range join finds all candidate pairs within the maximum
distance, and their fingerprints are then compared exactly.

Two points in range can differ in at most `max_distance` blocks of axes. One grid is built for each
combination of that many blocks, with cells that are unbounded along those blocks and one unit wide
along all other axes, so any two points in range share a cell in at least one grid.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import build_struct
from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import text_or_empty
from shiftproof.llm.linking import (
    TILE_KEY,
    union_roots,
    assign_tiles,
    with_component_leaders,
)
from shiftproof.operators.keyed import lookup
from shiftproof.operators.salting import salted_lookup
from shiftproof.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 50_000
# Shuffling a point into one more grid costs about as much as this many comparisons.
_COMPARISONS_PER_ROW = 100


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for matching texts whose shingle fingerprints differ in at most `max_distance` bits.

    `segment_bits` and `slab_rows` affect only performance: shorter segments are more selective,
    and a task compares about two slabs of rows from a skewed cell at a time.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    slab_rows: int = 1_000

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("Segments must have 2, 4, 8 or 16 bits")
        if not 0 <= self.max_distance < _FINGERPRINT_BITS // self.segment_bits:
            raise ValueError(
                "The distance must be below the number of segments, and not negative"
            )
        if min(self.shingle_words, self.slab_rows) < 1:
            raise ValueError("Shingles and slabs must not be empty")


def cluster_by_simhash(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its cluster.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms
    a single shingle, and long texts are not truncated. A null or empty text has fingerprint 0, and
    tied bits resolve to 0. Every row gets a result, and duplicate rows get the same one. The
    `component_id` is null only if all ids in the cluster are null. Empty input yields no rows.
    """
    members = _fingerprint_documents(docs, config, id_column, text_column)
    return salted_lookup(
        members, _group_by_fingerprint(members, config), ["node"]
    ).select(
        F.col("member.id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per `cluster_by_simhash` cluster.

    The texts go through one join. Only rows duplicated on both id and text are then aggregated.
    """
    members = _fingerprint_documents(docs, config, id_column, text_column)
    leader_nodes = _group_by_fingerprint(members, config).filter(
        F.col("first") == F.col("leader")
    )
    leaders = leader_nodes.select(F.col("leader").alias("member"))
    counts = materialize(members.groupBy("member").count().join(leaders, "member"))
    unique = counts.filter(F.col("count") == 1)
    duplicated = counts.filter(F.col("count") > 1)

    rows = docs.select(
        _member_key(id_column, text_column).alias("member"), F.struct("*").alias("row")
    )
    deduplicated = lookup(rows, unique, ["member"], "left_semi")
    if not duplicated.isEmpty():
        representative = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        duplicate_rows = lookup(rows, duplicated, ["member"], "left_semi")
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("member").agg(representative)
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return `node`-to-`parent` edges with the same connected components as all pairs in range.

    `nodes` holds distinct fingerprints in `node`. Each task emits at most one edge per fingerprint.
    """
    point = _encode_segment_counts(F.col("node"), config.segment_bits).alias("point")
    grid_masks = F.lit(_build_grid_masks(nodes.count(), config)).cast("array<long>")
    exploded = nodes.select("node", point).withColumn("grid", F.explode(grid_masks))
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    tiles = (
        assign_tiles(
            exploded.select("node", "point", cell.alias("cell")),
            ["cell"],
            config.slab_rows,
        )
        .groupBy("cell", *TILE_KEY)
        .agg(F.collect_list(F.struct("node", "point")).alias("members"))
        .filter(F.size("members") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_similar_pairs(batch["members"], config.max_distance)
            for batch in batches
        )

    sorted_tiles = tiles.select(F.sort_array("members").alias("members"))
    return sorted_tiles.mapInArrow(find_edges, "node long, parent long").distinct()


def _member_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes duplicate ids by text hash and sorts null ids last."""
    id_ = column_named(id_column)
    return build_struct(
        unnamed=id_.isNull(), id=id_, digest=F.xxhash64(text_or_empty(text_column))
    )


def _fingerprint_documents(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.as_py(), config.shingle_words) for text in texts
        )
        return pa.array(fingerprints, pa.int64())

    node = compute_fingerprints(text_or_empty(text_column).cast("binary")).alias("node")
    return materialize(
        docs.select(_member_key(id_column, text_column).alias("member"), node)
    )


def _group_by_fingerprint(members: DataFrame, config: SimHashConfig) -> DataFrame:
    """Deduplicate fingerprints before any comparison, then add each node's component leader."""
    nodes = materialize(members.groupBy("node").agg(F.min("member").alias("first")))
    return with_component_leaders(
        nodes, materialize(build_fingerprint_edges(nodes, config))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _encode_segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    In this encoding, the Manhattan distance between two points equals their Hamming distance.
    """

    def encode_segment(shift: int) -> Column:
        segment = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(
            (1 << segment_bits) - 1
        )
        unary = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.bit_count(segment))
            - 1
        )
        return F.shiftleft(unary, shift)

    return reduce(
        lambda a, b: a.bitwiseOR(b),
        map(encode_segment, range(0, _FINGERPRINT_BITS, segment_bits)),
    )


def _build_grid_masks(points: int, config: SimHashConfig) -> list[int]:
    """Return one bitmask per grid, selecting the axes along which its cells are one unit wide.

    More blocks give finer cells but more grids, so the block count depends on the number of points.
    """
    bits = config.segment_bits
    distance = config.max_distance
    axes = _FINGERPRINT_BITS // bits
    collision_prob = comb(2 * bits, bits) / 4**bits

    def cost_per_point(blocks: int) -> float:
        points_per_cell = points * collision_prob ** (
            axes * (blocks - distance) / blocks
        )
        return comb(blocks, distance) * (_COMPARISONS_PER_ROW + points_per_cell / 2)

    blocks = min(range(distance + 1, axes + 1), key=cost_per_point)
    axis_masks = np.int64((1 << bits) - 1) << np.arange(0, _FINGERPRINT_BITS, bits)
    block_masks = [
        int(np.bitwise_or.reduce(axis_masks[i::blocks])) for i in range(blocks)
    ]
    return [
        reduce(operator.or_, masks)
        for masks in combinations(block_masks, blocks - distance)
    ]


def _find_similar_pairs(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return node-to-root edges, comparing members `offset` apart across all tiles at once."""
    nodes, points = (field.to_numpy() for field in tiles.flatten().flatten())
    sizes = tiles.value_lengths().to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(nodes))
    roots = np.arange(len(nodes))
    for offset in count(1):
        left = left[left + offset < tile_ends[left]]
        if not len(left):
            break
        candidates = left[
            _hamming_distance(points[left], points[left + offset]) <= max_distance
        ]
        matches = candidates[
            _hamming_distance(nodes[candidates], nodes[candidates + offset])
            <= max_distance
        ]
        roots = union_roots(roots, matches, matches + offset)
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[has_parent], nodes[roots][has_parent]], ["node", "parent"]
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
