import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shiftproof.llm import words
from shiftproof.llm.queries import document_token_counts
from shiftproof.llm.token_counts import count_tokens
from shiftproof.llm.vocabularies import read_byte_bpe, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    write_temp_tables,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, initial_plan, collect_rows, table


def test_counts_match_tokenizers_library(spark, sample_tables, tmp_path, encode):
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'sé日😀1.,!<|",
        "  ",
        "\n\n",
        "<|endoftext|>",
    ]
    rng = random.Random(4)
    fuzz_texts = ["".join(rng.choices([*fragments, "the"], k=12)) for _ in range(5000)]
    fuzz_texts += [
        "".join(rng.choices("aeinrst", k=length % 40)) for length in range(3000)
    ]
    fuzz_texts += [
        f"{chr(codepoint)} the{chr(codepoint)}n" for codepoint in range(0x500)
    ]
    long_texts = [
        generate_prose(1, 700_000),
        "x" * 100_000,
        " " * 100_000,
        " a" * 512,
        " a" * 513,
    ]
    texts = [*load_sample_texts(spark, sample_tables), *fuzz_texts, *long_texts]
    folder = write_temp_tables(tmp_path, documents=documents(spark, texts))
    sizes = [(len((text or "").encode()), len(encode(text))) for text in texts]
    counts_df = document_token_counts(spark, folder).drop("n_whole")
    assert_rows_equal(
        counts_df,
        [
            (i, n_bytes, n_tokens, n_tokens > 512)
            for i, (n_bytes, n_tokens) in enumerate(sizes)
        ],
    )
    assert "Exchange" not in initial_plan(counts_df)


def test_vocab_entry_unreachable_by_merges_is_not_a_whole_token(spark, tmp_path):
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert vocab.keys() - map(bytes.decode, read_byte_bpe(path)["whole_tokens"]) == {
        "abc"
    }
    assert_rows_equal(
        count_tokens(documents(spark, ["abc", "ab"]), path),
        [(0, 3, 2, 0), (1, 2, 1, 1)],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(
    spark, tokenizer_path
):
    df = table(spark, "doc_id string, text string", [(None, "the end")] * 2)
    docs_df = with_conflicting_columns(df, "id n_tokens")
    assert collect_rows(count_tokens(docs_df, tokenizer_path)) == [(None, 7, 2, 2)] * 2
    assert count_tokens(docs_df.limit(0), tokenizer_path).isEmpty()
    assert collect_rows(count_tokens(documents(spark, [None]), tokenizer_path)) == [
        (0, 0, 0, 0)
    ]


@pytest.mark.parametrize(("room", "computed"), [(1000, 3), (0, 4)])
def test_word_cache_avoids_recomputation_within_capacity(monkeypatch, room, computed):
    monkeypatch.setattr(words, "_MEMO_BYTES", room)
    cache_misses = []
    cache = words.WordCache(
        lambda new_words: cache_misses.extend(new_words) or pc.binary_length(new_words)
    )
    for batch in ([b"a", b"bb", b"a"], [b"ccc", b"bb"]):
        values, indices = cache.look_up(pa.array(batch, pa.large_binary()))
        assert values.take(indices).to_pylist() == list(map(len, batch))
    assert len(cache_misses) == computed
