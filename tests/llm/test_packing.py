import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftproof.llm.packing import (
    TOKEN_TYPE,
    PackingConfig,
    pack_documents,
    build_training_sequences,
)
from shiftproof.llm.queries import packed_pieces
from shiftproof.llm.tiers import schedule_balanced_steps, pack_by_tier, compact_windows
from tests.llm.corpus import (
    documents,
    write_temp_tables,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, initial_plan, collect_rows, table


def group_pieces(pieces, order_col, *key_cols):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_col]):
        groups[tuple(piece[name] for name in key_cols)].append(piece)
    return groups


def check_contiguous_length(pieces, position_col):
    *starts, total = accumulate((piece.length for piece in pieces), initial=0)
    assert [piece[position_col] for piece in pieces] == starts
    return total


def get_window_layouts(windows):
    return sorted(
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    )


def test_packs_each_token_once_into_full_sequences(
    spark, sample_tables, tmp_path, encode
):
    texts = [
        *load_sample_texts(spark, sample_tables),
        generate_prose(1, 100_000),
        " a" * 2047,
        " a" * 2048,
    ]
    packed_df = packed_pieces(
        spark, write_temp_tables(tmp_path, documents=documents(spark, texts))
    )
    assert initial_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.collect()
    pieces_by_doc = group_pieces(pieces, "start", "doc_id")
    for doc_id, text in enumerate(texts):
        token_ids = np.array([*encode(text), 1], TOKEN_TYPE)
        assert check_contiguous_length(pieces_by_doc[doc_id,], "start") == len(
            token_ids
        )
        for piece in pieces_by_doc[doc_id,]:
            checksum = zlib.crc32(token_ids[piece.start : piece.start + piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
    sequences = group_pieces(pieces, "offset", "sequence_id").values()
    padding = [
        sequence[0].tier - check_contiguous_length(sequence, "offset")
        for sequence in sequences
    ]
    assert min(padding) == 0 and np.count_nonzero(padding) <= 1
    assert {piece.tier for piece in pieces} == {512, 1024, 2048}


def test_long_windows_are_filled_from_shorter_tiers():
    windows = pack_by_tier([21, 9, 7, 4, 3, 2, 2], (4, 16))
    assert get_window_layouts(windows) == [
        (16, [5, 4, 3, 2, 2]),
        (16, [9, 7]),
        (16, [16]),
    ]
    assert get_window_layouts(pack_by_tier([13, 3, 3, 1], (4, 16))) == [
        (4, [3, 1]),
        (16, [13, 3]),
    ]


def test_compaction_splits_least_filled_window_to_fill_gaps():
    windows = compact_windows(pack_by_tier([14, 14, 5], (16,)))
    assert get_window_layouts(windows) == [(16, [1]), (16, [14, 2]), (16, [14, 2])]


def test_steps_balance_tokens_and_attention_cost_across_ranks():
    lengths = np.random.default_rng(5).lognormal(5, 1, 20_000).astype(int) + 1
    tiers = (512, 2048)
    steps = list(
        schedule_balanced_steps(
            compact_windows(pack_by_tier(lengths.tolist(), tiers)), tiers, 4
        )
    )
    total_max_cost = 0
    total_mean_cost = 0
    partial_steps = 0
    for step in steps:
        rank_tokens, rank_costs = Counter(), Counter()
        for rank, window in step:
            rank_tokens[rank] += window.size
            rank_costs[rank] += window.attention_cost()
        assert len({window.size for _, window in step}) == 1
        partial_steps += rank_tokens != dict.fromkeys(range(4), 2048)
        total_max_cost = total_max_cost + max(rank_costs.values())
        total_mean_cost = total_mean_cost + rank_costs.total() / 4
    assert partial_steps <= len(tiers) and total_max_cost < 1.02 * total_mean_cost


def test_sharding_is_independent_of_input_partitioning(spark, tokenizer_path):
    docs_df = documents(spark, [generate_prose(seed % 50, 20) for seed in range(300)])
    config = PackingConfig(tiers=(64, 128), shard_bytes=5000)
    pieces = collect_rows(pack_documents(docs_df, tokenizer_path, 1, config))
    assert_rows_equal(
        pack_documents(docs_df.repartition(7), tokenizer_path, 1, config), pieces
    )


def test_heavily_duplicated_row_is_packed_in_bounded_shards(
    spark, tokenizer_path, encode
):
    rows = [(7, "one two three")] * 2000 + [(None, None), (8, "")]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "id copy tokens shard"
    )
    config = PackingConfig(tiers=(8, 16), shard_bytes=500)
    pieces = pack_documents(docs_df, tokenizer_path, 70_000, config).collect()
    reassembled = {
        key: np.frombuffer(
            b"".join(piece.tokens for piece in doc_pieces), TOKEN_TYPE
        ).tolist()
        for key, doc_pieces in group_pieces(pieces, "start", "doc_id", "copy").items()
    }
    expected_duplicates = {
        (7, copy): [*encode("one two three"), 70_000] for copy in range(2000)
    }
    assert reassembled == expected_duplicates | {(None, 0): [70_000], (8, 0): [70_000]}
    sequences = group_pieces(pieces, "offset", "sequence_id").values()
    assert all(
        check_contiguous_length(sequence, "offset") <= sequence[0].tier
        for sequence in sequences
    )
    assert pack_documents(docs_df.limit(0), tokenizer_path, 1).isEmpty()


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_distributed_across_tasks(spark, configure, tokenizer_path, hot_id):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_rows = [
        (hot_id, generate_prose(max(seed, 1000), 10)) for seed in range(1200)
    ]
    docs_df = table(
        spark, "doc_id long, text string", [*skewed_rows, *[(1, "one"), (2, "two")] * 2]
    )
    config = PackingConfig(tiers=(64, 128), shard_bytes=3000)
    packed_df = pack_documents(docs_df, tokenizer_path, 1, config)
    pieces = packed_df.withColumn("task", F.spark_partition_id()).collect()
    copy_counts = Counter(
        (piece.doc_id, piece.copy) for piece in pieces if piece.start == 0
    )
    expected = {hot_id: 1200, 1: 2, 2: 2}
    assert copy_counts == {
        (doc_id, copy): 1
        for doc_id, row_count in expected.items()
        for copy in range(row_count)
    }
    assert max(Counter(piece.task for piece in pieces).values()) < 0.3 * len(pieces)
    repacked_df = pack_documents(docs_df.repartition(3), tokenizer_path, 1, config)
    assert_rows_equal(repacked_df, [piece[:-1] for piece in pieces])


def test_sequences_are_assembled_and_padded(spark, tokenizer_path, encode):
    config = PackingConfig(tiers=(8,), close_gaps=False)
    pieces_df = pack_documents(
        documents(spark, ["a", "b c d"]), tokenizer_path, 1, config
    )
    (sequence,) = build_training_sequences(pieces_df, pad_id=300).collect()
    token_ids = np.frombuffer(sequence.tokens, TOKEN_TYPE).tolist()
    assert (token_ids, sequence.offsets) == (
        [*encode("b c d"), 1, *encode("a"), 1, 300, 300],
        [0, 4],
    )


def test_tiers_must_be_ascending():
    with pytest.raises(ValueError, match="rising"):
        PackingConfig(tiers=(1024, 512))
