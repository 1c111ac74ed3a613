from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from shiftproof.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_temp_tables,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table

# The email address is synthetic.
TEXT_WITH_PII = f"{generate_prose(100)} Write to kim@mail.example.com today."


def make_corpus(spark):
    clean_texts = [generate_prose(seed, 60 + seed) for seed in range(60)]
    texts = [
        *clean_texts,
        TEXT_WITH_PII,
        generate_prose(101, 30_000),
        clean_texts[0],
        f"{generate_prose(101, 30_000)} End.",
        "# " * 90,
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    results = [make_corpus(spark)]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    docs_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    assert_rows_equal(filtered_df, collect_rows(docs_df.filter("doc_id < 64")))
    assert_rows_equal(deduplicated_df, collect_rows(docs_df.filter("doc_id < 62")))
    redacted_text = TEXT_WITH_PII.replace("kim@mail.example.com", "[EMAIL]")
    assert_rows_equal(
        redacted_df.exceptAll(deduplicated_df),
        [(60, redacted_text, "en", "a", len(redacted_text))],
    )
    assert mixed_df.subtract(redacted_df).isEmpty()
    assert set(Counter(collect_rows(mixed_df.filter("source = 'a'"))).values()) == {3}

    token_counts_df = (
        packed_df.groupBy("doc_id", "copy").agg(F.sum("length")).drop("copy")
    )
    assert_rows_equal(
        token_counts_df,
        [(row.doc_id, len(encode(row.text)) + 1) for row in mixed_df.collect()],
    )
    assert_rows_equal(
        run(spark, write_temp_tables(tmp_path, documents=docs_df)),
        collect_rows(packed_df),
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_extra_columns(spark, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1)])
    ]
    edge_case_df = table(spark, DOCUMENTS_SCHEMA, [*rows, *rows, (None,) * 5])
    docs_df = with_conflicting_columns(
        edge_case_df, "id row kept spans copies size member tokens start"
    )
    result_df = stage(spark, docs_df, "")
    assert len(collect_rows(result_df)) > 0
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert run(
        spark, write_temp_tables(tmp_path, documents=table(spark, DOCUMENTS_SCHEMA, []))
    ).isEmpty()
