"""Token counting with a fast path that skips BPE merges for pre-tokens that are a single token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import schema_with_id, text_or_empty
from shiftproof.llm.vocabularies import WordEncoder, read_byte_bpe
from shiftproof.llm.words import WordCache, rebatch_by_size


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes`, `n_tokens` and `n_whole` (tokens that needed no merge).

    Counts match the byte-level BPE tokenizer in the JSON file, without inserted special tokens,
    padding or truncation. Special tokens in the text count as one token each. Null text is treated
    as empty and has no tokens. Rows are counted independently without a shuffle, so duplicate rows
    are preserved and empty input gives empty output. Texts of any length are counted in full.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer_path))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        cache = WordCache(lambda words: _counts(encoder, words))
        for batch in rebatch_by_size(batches):
            n_tokens, n_whole = cache.totals(batch["text"]).astype(np.int64).T
            result = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )
            yield result.append_column("n_whole", pa.array(n_whole))

    text = text_or_empty(text_column)
    texts = docs.select(
        column_named(id_column).alias("id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text).alias("text"),
    )
    schema = schema_with_id(texts, "n_bytes long, n_tokens long, n_whole long")
    return texts.mapInArrow(count_partition_tokens, schema).withColumnRenamed(
        "id", id_column
    )


def _counts(encoder: WordEncoder, words: pa.Array) -> pa.Array:
    ids, n_whole = encoder.encode(words)
    counts = np.column_stack([ids.value_lengths(), n_whole]).astype(np.int32)
    return pa.FixedSizeListArray.from_arrays(counts.ravel(), 2)
