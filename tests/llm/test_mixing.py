import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shiftproof.llm import mixing
from shiftproof.llm.mixing import assign_cyclic_weights, mix_sources, with_copies
from shiftproof.llm.queries import source_mix
from shiftproof.sources.folder import read_table
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

CORPUS_SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, sizes):
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    return table(
        spark,
        CORPUS_SCHEMA,
        [(i, "w " * n, source) for i, (source, n) in enumerate(rows)],
    )


def make_weights(spark, weights):
    return table(spark, "source string, weight double", weights.items())


def reference_allocation(sizes, weights):
    targets, uncapped = {}, dict(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            name: 3 * size
            for name, size in uncapped.items()
            if scale * weights[name] > 3 * size
        }
        if not capped:
            return targets | {name: scale * weights[name] for name in uncapped}
        targets |= capped
        uncapped = {name: size for name, size in uncapped.items() if name not in capped}


def test_sample_mix_meets_targets_with_exponentially_tilted_rates(spark, sample_tables):
    docs = read_table(spark, sample_tables, "documents")
    mixed_df = source_mix(spark, sample_tables)
    rows_by_source = defaultdict(list)
    for row in mixed_df.join(docs, "doc_id").collect():
        assert row.size == len(row.text.encode().split())
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    targets = reference_allocation(
        sizes, {name: i % 3 + 1 for i, name in enumerate(sorted(sizes))}
    )
    for name, rows in rows_by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[name],
            pytest.approx(targets[name]),
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[name], abs=0.1
        )
        assert sum(row.taken for row in rows) == pytest.approx(targets[name], rel=0.05)
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 3]
        assert min(tilts) == pytest.approx(max(tilts))
    assert_native_plan(mixed_df)


def test_iteratively_redistributes_excess_from_capped_sources(spark):
    sizes = {
        "tiny": [1, 9],
        "small": [50, 70],
        None: [*range(1, 41)],
        "wordless": [0],
        "off": [50],
    }
    weights = make_weights(
        spark, {"tiny": 2, "small": 1, None: 1, "wordless": 5, "unused": 9, "off": 0}
    )
    mixed_df = with_copies(make_corpus(spark, sizes), weights)
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.sum(F.col("copies") * F.col("size"))
    )
    expected = {"tiny": 30, "small": 360, None: 610, "wordless": 0, "off": 0}
    for source, target, n_words in collect_rows(totals_df):
        assert (
            target == pytest.approx(expected.pop(source)) and abs(n_words - target) <= 5
        )
    assert not expected


def test_rates_converge_for_extreme_sizes_and_weights(spark):
    sizes = {"huge": [1, 2, 300_000], "nearly_full": [1, 1, 5, 150_000]}
    mixed_df = with_copies(
        make_corpus(spark, sizes), make_weights(spark, {"huge": 1e-6, "nearly_full": 1})
    )
    totals_df = mixed_df.groupBy("target").agg(F.sum(F.col("rate") * F.col("size")))
    assert all(
        n_words == pytest.approx(target, abs=0.1)
        for target, n_words in collect_rows(totals_df)
    )


def test_tie_breaking_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs = make_corpus(spark, {"hot": [10] * 3000, "cold": [10] * 1000})
    weights = make_weights(spark, {"hot": 1, "cold": 1})
    baseline = collect_rows(
        with_copies(docs, weights).select("doc_id", "source", "copies")
    )
    copy_counts = Counter(row[1:] for row in baseline)
    assert copy_counts == {("hot", 0): 1000, ("hot", 1): 2000, ("cold", 2): 1000}
    monkeypatch.setattr(mixing, "_MOST_BROADCAST_CLASSES", 0)
    assert_rows_equal(
        with_copies(docs.repartition(7), weights).select("doc_id", "source", "copies"),
        baseline,
    )


def test_duplicate_rows_with_null_ids_meet_targets_and_preserve_columns(spark):
    rows = (
        [(None, "a b", "hot")] * 3000
        + [(None, "c d", None)] * 1000
        + [(1, None, "hot")]
    )
    docs = with_conflicting_columns(
        table(spark, CORPUS_SCHEMA, rows), "row copies size class plan"
    )
    mixed_df = mix_sources(docs, make_weights(spark, {"hot": 1, None: 1}))
    row_counts = Counter(collect_rows(mixed_df.select("text", "copies")))
    assert mixed_df.columns == docs.columns
    assert row_counts == {
        ("a b", "theirs"): pytest.approx(2000, rel=0.05),
        ("c d", "theirs"): 2000,
    }


def test_output_columns_overwrite_conflicting_input_columns(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, {"a": [4]}), "size class plan luck"
    )
    mixed_df = with_copies(docs, make_weights(spark, {"a": 1}), share=2)
    assert collect_rows(mixed_df.select("size", "plan", "copies")) == [(4, "theirs", 2)]


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_corpus(spark, {None: [1], "é": [1], "a": [1, 1], "Z": [1]})
    assert_rows_equal(
        assign_cyclic_weights(docs, 3), [("Z", 1), ("a", 2), ("é", 3), (None, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, assign_cyclic_weights(docs, 3)).isEmpty()
