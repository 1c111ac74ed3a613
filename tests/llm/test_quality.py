import re
from collections import Counter

import pytest

from shiftproof.llm.quality import Rule, filter_quality_documents, with_quality_metrics
from shiftproof.llm.queries import quality_verdicts
from shiftproof.sources.folder import read_table
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    write_temp_tables,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table


def reference_base_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_metrics_match_python_reference(spark, sample_tables, tmp_path):
    long_texts = [
        generate_prose(1, 200_000),
        "again " * 200_000,
        "x" * 1_000_000,
        "... " * 100_000 + "x",
    ]
    texts = [
        *load_sample_texts(spark, sample_tables),
        "a a a",
        "a a a a",
        "a b c\na b c",
        *long_texts,
    ]
    verdicts_df = quality_verdicts(
        spark, write_temp_tables(tmp_path, documents=documents(spark, texts))
    )
    expected = [
        (doc_id, *reference_base_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(verdicts_df.drop("kept", "failed_rules"), expected)
    assert verdicts_df.filter("base_failed and kept").isEmpty()


# Each text deliberately violates exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 49),
    "odd_word_length": generate_prose(2) + " " + "z" * 900,
    "many_symbols": generate_prose(3) + " a" + "#" * 9,
    "few_lettered_words": generate_prose(4) + " " + " ".join(map(str, range(100, 140))),
    "many_capitals": generate_prose(5).upper(),
    "few_stop_words": " ".join(
        word for word in generate_prose(6, 120).split() if len(word) > 4
    ),
    "repeated_phrases": " ".join([generate_prose(7, 30)] * 2),
    "repeated_lines": generate_prose(8) + "\nmenu\nmenu\nmenu\nmenu",
    "mostly_bullets": "\n".join(
        f"- {generate_prose(seed, 20)}" for seed in range(9, 13)
    ),
    "many_cut_lines": f"{generate_prose(13)}..\n{generate_prose(14)}",
}


def test_each_rule_flags_only_its_own_violation(spark):
    metrics_df = with_quality_metrics(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), generate_prose(0, 50)])
    )
    expected = [*(([name], False) for name in LOW_QUALITY_TEXTS), ([], True)]
    assert (
        collect_rows(metrics_df.orderBy("doc_id").select("failed_rules", "kept"))
        == expected
    )


def test_rules_agree_with_sample_labels(spark, sample_tables):
    labels_df = read_table(spark, sample_tables, "labels")
    verdicts_df = (
        quality_verdicts(spark, sample_tables)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_rows(verdicts_df.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


@pytest.mark.parametrize(("text", "kept"), [("a #", True), ("a ##", False), ("", True)])
def test_ratio_passes_at_threshold_or_with_zero_denominator(spark, text, kept):
    rules = [Rule("symbols", "n_symbols", per="n_words", most=0.5)]
    assert collect_rows(
        with_quality_metrics(documents(spark, [text]), rules).select("kept")
    ) == [(kept,)]


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [
        (None, generate_prose(1)),
        (1, generate_prose(2)),
        (1, generate_prose(2)),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "kept row n_words"
    )
    filtered_df = filter_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, collect_rows(docs_df)[:3])
    assert filter_quality_documents(docs_df.limit(0)).isEmpty()
    assert filter_quality_documents(docs_df, rules=[]).count() == len(rows)
    assert_native_plan(filtered_df, shuffles=0)


def test_output_columns_overwrite_conflicting_input_columns(spark):
    metrics_df = with_quality_metrics(
        with_conflicting_columns(documents(spark, [generate_prose(1)]), "KEPT fields")
    )
    assert collect_rows(metrics_df.select("kept", "fields")) == [(True, "theirs")]
