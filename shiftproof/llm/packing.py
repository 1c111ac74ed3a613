"""Hierarchical multi-length packing of documents into training sequences.

Documents are tokenized map-side and hash-partitioned into evenly sized shards, which also mixes
their sources. Each shard is packed independently: see `tiers` for the layout.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import schema_with_id, text_or_empty
from shiftproof.llm.tiers import schedule_balanced_steps, pack_by_tier, compact_windows
from shiftproof.llm.vocabularies import WordEncoder, read_byte_bpe
from shiftproof.llm.words import WordCache, rebatch_by_size, split_words
from shiftproof.operators.keyed import lookup
from shiftproof.operators.ordering import with_row_number
from shiftproof.scratch import materialize

TOKEN_TYPE = np.dtype("<u4")
_PIECE_COLUMNS = (
    "copy long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, rank int, tokens binary"
)
# Copies of a document go to separate shards so that they do not share a sequence. From this many
# copies on they stay together, as ever smaller shards would be mostly padding.
_MIN_SALTED_COPIES = 4
# Per-row overhead added to the text size, which bounds the row count of a shard of tiny texts.
_ROW_BYTES = 100
_IDS_PER_SHARD = 1 << 36
_PIECES_PER_BATCH = 500


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths in ascending order (`tiers`) and devices per training step (`ranks`).

    With `close_gaps`, a few documents are split so that each shard pads at most one sequence;
    without it, only documents longer than the largest tier are split. A shard holds about
    `shard_bytes` of text, and its last step of each tier may be incomplete.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    close_gaps: bool = True
    shard_bytes: int = 16 << 20

    def __post_init__(self):
        if not self.tiers or any(a >= b for a, b in pairwise((0, *self.tiers))):
            raise ValueError("Tiers must be positive and rising")
        if min(self.ranks, self.shard_bytes) < 1:
            raise ValueError("Ranks and shard size must be positive")


class _Document(NamedTuple):
    shard: int
    id: object
    copy: int
    tokens: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Every token, including the trailing `eos_id`, belongs to exactly one piece. A piece has the
    document's id and `doc_tokens`, its `start` and `length` within the document, and its `tokens`
    as little-endian 32-bit ids. It is placed at `offset` in sequence `sequence_id`, which has
    length `tier` and is assigned to device `rank` in step `step_id`. The result is independent of
    row order and partitioning, so task retries are deterministic.

    A null or empty text yields only the EOS token, and a long one spans multiple sequences. Length
    ties are broken by id. Every row is packed: rows with the same id, including null, are numbered
    from 0 in `copy`, across multiple tasks if the id is skewed. Empty input yields no pieces.
    """
    texts = docs.select(
        column_named(id_column).alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    total_bytes, skewed_ids = _measure_size_and_skew(texts, config.shard_bytes)
    salted = _salt_skewed_ids(texts, skewed_ids)
    tokenized, token_dtype = _tokenize_texts(salted, tokenizer_path, eos_id)
    sharded = _partition_by_shard(tokenized, total_bytes // config.shard_bytes + 1)
    schema = schema_with_id(texts, _PIECE_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Document(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for shard, documents in groupby(rows, attrgetter("shard")):
            sequence_ids = count(shard * _IDS_PER_SHARD)
            step_ids = count(shard * _IDS_PER_SHARD)
            for pool in _iter_packing_pools(documents, 2 * config.shard_bytes):
                pieces = _pieces(pool, token_dtype, config, sequence_ids, step_ids)
                while chunk := list(islice(pieces, _PIECES_PER_BATCH)):
                    yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return sharded.mapInArrow(pack_partition, schema).withColumnRenamed("id", id_column)


def build_training_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `tokens` padded to its tier and its piece `offsets`."""
    sequences = pieces.groupBy("step_id", "rank", "sequence_id", "tier").agg(
        F.sort_array(F.collect_list(F.struct("offset", "tokens"))).alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    tokens = F.rpad(concatenated, F.col("tier") * TOKEN_TYPE.itemsize, padding)
    assembled = sequences.withColumns(
        {"offsets": F.col("pieces.offset"), "tokens": tokens}
    )
    return assembled.drop("pieces")


def _measure_size_and_skew(texts: DataFrame, shard_bytes: int) -> tuple[int, DataFrame]:
    """Return the total size in bytes and the skewed ids whose duplicates would overflow a shard."""
    size = F.sum(F.octet_length("text") + _ROW_BYTES)
    is_skewed = (F.count("*") > _MIN_SALTED_COPIES) & (size > shard_bytes)
    by_id = texts.groupBy("id").agg(size.alias("size"), is_skewed.alias("crowded"))
    groups = by_id.groupBy("crowded", F.when(F.col("crowded"), F.col("id")).alias("id"))
    sizes = materialize(groups.agg(F.sum("size").alias("size")))
    return sizes.agg(F.sum("size")).first()[0] or 0, sizes.where("crowded").select("id")


def _salt_skewed_ids(texts: DataFrame, skewed_ids: DataFrame) -> DataFrame:
    """Add a `copy` number to rows with skewed ids as a partitioning salt. Other rows get null."""
    if skewed_ids.isEmpty():
        return texts.withColumn("copy", F.lit(None).cast("long"))
    non_skewed = lookup(texts, skewed_ids, ["id"], "left_anti", nulls_match=True)
    skewed = lookup(texts, skewed_ids, ["id"], "left_semi", nulls_match=True)
    # `place` is only a tiebreaker so identical rows can span slices. Their order has no effect.
    indexed = materialize(skewed.withColumn("place", F.monotonically_increasing_id()))
    numbered = with_row_number(indexed, ["id"], [F.xxhash64("text"), "place"], "number")
    salted = numbered.select("id", "text", (F.col("number") - 1).alias("copy"))
    return non_skewed.unionByName(salted, allowMissingColumns=True)


def _tokenize_texts(
    texts: DataFrame, tokenizer_path: str, eos_id: int
) -> tuple[DataFrame, np.dtype]:
    """Encode texts as binary `tokens` in the narrowest dtype; return the DataFrame and dtype."""
    tokenizer = read_byte_bpe(tokenizer_path)
    token_dtype = np.min_scalar_type(max(eos_id, tokenizer["highest_id"])).newbyteorder(
        "<"
    )
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(broadcast_tokenizer.value)
        cache = WordCache(lambda words: encoder.encode(words)[0])
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"])
            cached_tokens, indices = cache.look_up(words.values)
            word_tokens = cached_tokens.take(indices)
            ends = word_tokens.offsets.to_numpy()[words.offsets.to_numpy()[1:]]
            token_ids = np.insert(
                word_tokens.values.to_numpy().astype(token_dtype), ends, eos_id
            )
            text_tokens = np.split(token_ids, ends + np.arange(1, len(ends) + 1))[:-1]
            tokens = pa.array([ids.tobytes() for ids in text_tokens], pa.binary())
            yield batch.drop_columns("text").append_column("tokens", tokens)

    return (
        texts.mapInArrow(tokenize, schema_with_id(texts, "copy long, tokens binary")),
        token_dtype,
    )


def _partition_by_shard(tokenized: DataFrame, num_buckets: int) -> DataFrame:
    """Hash-partition documents in a single shuffle and sort each partition by shard.

    The shuffle co-locates the few rows of each non-skewed id, which then get their `copy` numbers.
    """
    bucket = F.pmod(F.xxhash64("id", "copy"), num_buckets)
    partitioned = tokenized.withColumn("hand", bucket).repartition("hand")
    id_window = Window.partitionBy("hand", "id").orderBy("tokens")
    copy = F.coalesce("copy", F.row_number().over(id_window) - 1)
    shard = F.col("hand") * _MIN_SALTED_COPIES + F.least(
        "copy", F.lit(_MIN_SALTED_COPIES - 1)
    )
    numbered = partitioned.withColumn("copy", copy).withColumn("shard", shard)
    return numbered.select(*_Document._fields).sortWithinPartitions(
        "shard", "id", "copy"
    )


def _iter_packing_pools(
    documents: Iterable[_Document], max_bytes: int
) -> Iterator[list[_Document]]:
    """Yield a shard's documents as one pool, or as several if hash skew made it oversized."""
    pool, pool_bytes = [], 0
    for document in documents:
        if pool_bytes > max_bytes:
            yield pool
            pool, pool_bytes = [], 0
        pool.append(document)
        pool_bytes += len(document.tokens) + _ROW_BYTES
    yield pool


def _pieces(
    pool: list[_Document],
    token_dtype: np.dtype,
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple]:
    tokens = [np.frombuffer(document.tokens, token_dtype) for document in pool]
    windows = pack_by_tier([len(doc_tokens) for doc_tokens in tokens], config.tiers)
    if config.close_gaps:
        windows = compact_windows(windows)
    for step, step_id in zip(
        schedule_balanced_steps(windows, config.tiers, config.ranks), step_ids
    ):
        for (rank, window), sequence_id in zip(step, sequence_ids):
            offset = 0
            for length, idx, start in window.pieces:
                source = pool[idx].id, pool[idx].copy, start, length, len(tokens[idx])
                placement = sequence_id, offset, window.size, step_id, rank
                yield *source, *placement, tokens[idx][start : start + length].astype(
                    TOKEN_TYPE
                ).tobytes()
                offset += length
