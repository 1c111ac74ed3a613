import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shiftproof.llm import linking, simhash
from shiftproof.llm.embedding_dedup import CollisionCountingConfig, cluster_embeddings
from shiftproof.llm.linking import TILE_KEY, assign_tiles
from shiftproof.llm.queries import near_duplicate_texts, near_duplicate_vectors
from shiftproof.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    documents,
    write_temp_tables,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def label_connected_components(adjacency):
    """Label each node with the smallest index in its connected component.

    The adjacency matrix must be symmetric with a true diagonal.
    """
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def within_hamming_distance(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_text_clusters_match_brute_force(spark, sample_tables, tmp_path):
    overlapping_texts = [
        generate_prose(1, n_words)
        for n_words in (*range(300, 400, 2), 120_000, 120_500)
    ]
    texts = [*load_sample_texts(spark, sample_tables), "a b c d", *overlapping_texts]
    fingerprints = [reference_simhash(text) for text in texts]
    clusters = label_connected_components(within_hamming_distance(fingerprints, 3))
    data_dir = write_temp_tables(tmp_path, documents=documents(spark, texts))
    expected = [(i, f"{fingerprints[i]:016x}", clusters[i]) for i in range(len(texts))]
    assert len(set(clusters)) < len(set(fingerprints))
    assert_rows_equal(near_duplicate_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("settings", "comparisons_per_row"),
    [
        (SimHashConfig(slab_rows=40), 100),
        (SimHashConfig(), 1e-5),
        (SimHashConfig(max_distance=5, segment_bits=4), 100),
        (SimHashConfig(max_distance=1, segment_bits=16), 100),
    ],
)
def test_grid_join_preserves_connected_components(
    spark, monkeypatch, settings, comparisons_per_row
):
    monkeypatch.setattr(simhash, "_COMPARISONS_PER_ROW", comparisons_per_row)
    rng = np.random.default_rng(7)
    random_centres = rng.integers(2**64, size=300, dtype="u8").tolist()
    centres = [0] * 150 + [2**64 - 1] * 150 + random_centres * 4
    bit_flips = (
        rng.choice(64, rng.integers(6), replace=False).tolist() for _ in centres
    )
    fingerprints = sorted(
        {
            centre ^ sum(1 << bit for bit in bits)
            for centre, bits in zip(centres, bit_flips)
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in collect_rows(
        build_fingerprint_edges(table(spark, "node long", zip(signed)), settings)
    ):
        left, right = map(signed.index, edge)
        adjacency[left, right] = adjacency[right, left] = True
    assert label_connected_components(adjacency) == label_connected_components(
        within_hamming_distance(fingerprints, settings.max_distance)
    )


def test_splits_skewed_cell_into_small_tiles(spark):
    df = spark.range(3000).selectExpr("id AS node", "least(id, 1) AS cell")
    tiles = assign_tiles(df, ["cell"], 300).groupBy("cell", *TILE_KEY).count()
    assert (
        tiles.count() == 1 + math.comb(11, 2)
        and tiles.agg(F.max("count")).first()[0] < 700
    )


def test_deduplication_keeps_one_row_per_text_cluster(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    rows = [
        (5, text_a),
        *[(3, text_a.upper())] * 2,
        (None, text_a),
        (None, text_b),
        (3, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "member place node leader"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df, [collect_rows(docs)[i] for i in (1, 4, 5)])
    expected_clusters = [
        (5, 3),
        (3, 3),
        (3, 3),
        (None, 3),
        (None, None),
        (3, 3),
        (9, 3),
    ]
    assert_rows_equal(cluster_by_simhash(docs).drop("fingerprint"), expected_clusters)
    assert (
        drop_near_duplicates(docs.limit(0)).isEmpty()
        and cluster_by_simhash(docs.limit(0)).isEmpty()
    )


def brute_force_cosine_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    clusters = label_connected_components(adjacency)
    return [
        (i, adjacency[i].sum() - 1, cluster, i == cluster)
        for i, cluster in enumerate(clusters)
    ]


def make_vector_df(spark, vectors, labels):
    return table(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


@pytest.mark.parametrize(
    ("bucket_rows", "slab_rows"), [(4096, 8192), (60, 120), (30, 60)]
)
def test_vector_clusters_match_brute_force(spark, bucket_rows, slab_rows):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((100, 32))[[*[0] * 400, *rng.integers(100, size=700)]]
    vectors = centres + rng.standard_normal(centres.shape) * rng.uniform(
        0, 0.35, (1100, 1)
    )
    vectors = np.vstack([vectors, vectors[:200]])
    labels = (np.arange(1300) % 4 == 0).astype(int)
    settings = CollisionCountingConfig(
        recall=1 - 1e-7, bucket_rows=bucket_rows, slab_rows=slab_rows
    )
    clusters_df = cluster_embeddings(make_vector_df(spark, vectors, labels), settings)
    assert_rows_equal(clusters_df, brute_force_cosine_groups(vectors, labels))


@pytest.mark.parametrize(
    ("recall", "bucket_rows"), [(0.9, 512), (0.9, 128), (0.9999, 128)]
)
def test_meets_recall_at_threshold_without_false_positives(spark, recall, bucket_rows):
    planes = np.linalg.qr(np.random.default_rng(9).standard_normal((3000, 64, 2))).Q
    cosines = np.repeat([0.93 + 1e-9, 0.93 - 1e-9], [2500, 500])[:, None]
    paired_vectors = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    vectors_df = make_vector_df(
        spark, np.vstack([planes[..., 0], paired_vectors]), np.zeros(6000, int)
    )
    clusters_df = cluster_embeddings(
        vectors_df, CollisionCountingConfig(recall=recall, bucket_rows=bucket_rows)
    )
    edge_counts = np.array(
        collect_rows(clusters_df.orderBy("vec_id").select("n_links"))
    )
    assert (
        edge_counts[:2500].mean() >= recall - 0.001 and not edge_counts[2500:3000].any()
    )


def test_distributed_connected_components_merges_long_vector_chain(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 0)
    offsets = np.random.default_rng(10).permutation(60)
    vectors = np.array(
        [
            [float(offset <= axis < offset + 20) for axis in range(80)]
            for offset in offsets
        ]
    )
    clusters_df = cluster_embeddings(
        make_vector_df(spark, vectors, np.arange(60)), label_column=None
    )
    assert_rows_equal(
        clusters_df,
        [(i, 1 + (0 < offset < 59), 0, i == 0) for i, offset in enumerate(offsets)],
    )


def test_degenerate_vectors_form_singleton_clusters(spark, tmp_path):
    degenerate_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *((i, vector, 1) for i, vector in enumerate(degenerate_vectors)),
        *[
            (20, [1.0, 1.0], None),
            (21, [1.0, 1.0], None),
            (22, [1.0, 1.0], 2),
            (23, [1.0], 1),
        ],
        *[
            (30, [1e300, 1e300], 1),
            (30, [1e300, 1e300], 1),
            (None, [1e-300, 1e-300], 1),
        ],
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "id vector node kept"
    )
    singleton_rows = [
        (i, 0, i, True) for i in [*range(len(degenerate_vectors)), 20, 21, 22, 23]
    ]
    clustered_rows = [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    data_dir = write_temp_tables(tmp_path, embeddings=vectors_df)
    assert_rows_equal(
        near_duplicate_vectors(spark, data_dir), [*singleton_rows, *clustered_rows]
    )
    assert cluster_embeddings(vectors_df.limit(0)).isEmpty()
