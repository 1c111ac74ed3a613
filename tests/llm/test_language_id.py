import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftproof.llm.language_id import identify_languages, train_language_models
from shiftproof.llm.lattice import Lattice, build_trie
from shiftproof.llm.queries import language_predictions
from shiftproof.sources.folder import read_table
from tests.llm.corpus import documents, write_temp_tables, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

PIECES = [b"a", b"b", b"c", b"ab", b"ba", b"aa", b"aba", b"abab"]
WORDS = [b"abab", b"a", b"aaaaaa", b"abcababa", b"c", b"baab"]
PROBABILITIES = np.random.default_rng(6).dirichlet(np.ones(len(PIECES)), 2).T


def segmentations(word, language):
    """Yield (piece IDs, probability) for every segmentation of the word."""
    if not word:
        yield [], 1.0
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            for suffix_ids, probability in segmentations(word[len(piece) :], language):
                yield [piece_id, *suffix_ids], probability * PROBABILITIES[
                    piece_id, language
                ]


def likelihood(word, language):
    return sum(probability for _, probability in segmentations(word, language))


def make_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows)


def test_forward_pass_sums_over_all_segmentations():
    actual = Lattice(build_trie(PIECES), pa.array(WORDS)).log_likelihoods(
        np.log(PROBABILITIES)
    )
    expected = [
        [math.log(likelihood(word, language)) for language in (0, 1)] for word in WORDS
    ]
    assert actual == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    languages = np.arange(len(WORDS)) % 2
    counts = np.arange(len(WORDS)) + 1
    actual = np.zeros_like(PROBABILITIES)
    expected = np.zeros_like(PROBABILITIES)
    lattice = Lattice(build_trie(PIECES), pa.array(WORDS))
    lattice.add_expected_uses(actual, np.log(PROBABILITIES), languages, counts)
    for word, language, count in zip(WORDS, languages, counts):
        for piece_ids, probability in segmentations(word, language):
            weight = count * probability / likelihood(word, language)
            np.add.at(expected[:, language], piece_ids, weight)
    assert actual == pytest.approx(expected)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs = read_table(spark, sample_tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    masked_df = docs.withColumn(
        "lang", F.when(held_out, "leaked").otherwise(F.col("lang"))
    )
    predicted = language_predictions(
        spark, write_temp_tables(tmp_path, documents=masked_df)
    )
    rows = predicted.join(docs, "doc_id").collect()
    match_counts = Counter(row.lang_pred == row.lang for row in rows if row.held_out)
    assert (
        len(rows) == docs.count() and match_counts[True] >= 0.97 * match_counts.total()
    )
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in rows)


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark):
    rows = [
        ("abab ab", "one"),
        ("cdcd cd", "two"),
        (None, "three"),
        ("12", "four"),
        ("ef", None),
    ]
    models = train_language_models(make_labelled_df(spark, rows), [b"ab", b"cd"])
    assert models.languages == ["one", "two"]
    texts = ["AB", "ab " * 100_000 + "cd " * 200_000, "ab" * 200_000, None, "", "12 ?!"]
    predicted = identify_languages(documents(spark, texts), models)
    expected = [("one", 1.0), ("two", 0.8), ("one", 1.0), *[("und", 0.0)] * 3]
    assert (
        collect_rows(
            predicted.orderBy("doc_id").select("lang_pred", F.round("score", 1))
        )
        == expected
    )


def test_long_foreign_word_and_numbers_do_not_dominate_prediction(spark):
    models = train_language_models(
        make_labelled_df(spark, [("ab ab", "one"), ("cd cd 7", "two")]), []
    )
    texts = ["ab ab ab " + "cd" * 50, "ab" + " 7" * 50]
    predicted = identify_languages(documents(spark, texts), models)
    assert_rows_equal(predicted.select("lang_pred"), [("one",)] * 2)


def test_handles_ties_duplicates_conflicting_columns_and_empty_input(spark):
    tied_df = with_conflicting_columns(
        make_labelled_df(spark, [("ab", "y"), ("ab", "x")]), "language word count"
    )
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", [(None, "ab")] * 2), "id score"
    )
    models = train_language_models(tied_df, [])
    assert_rows_equal(identify_languages(docs, models), [(None, "x", 0.5)] * 2)
    assert identify_languages(docs.limit(0), models).isEmpty()
    untrained = train_language_models(tied_df.limit(0), [])
    assert_rows_equal(identify_languages(docs, untrained), [(None, "und", 0.0)] * 2)
