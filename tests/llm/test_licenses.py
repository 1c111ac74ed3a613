import random
import re

import pytest

from shiftproof.llm.license_templates import NOTICES, TEMPLATES, Template
from shiftproof.llm.licenses import scan_licenses
from shiftproof.llm.queries import license_findings
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    write_temp_tables,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table


def tokenize(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_findings(text, templates, threshold, block_words):
    """Return the word count and the findings from comparing every block with every template."""
    words, findings = tokenize(text), []
    for template in templates:
        template_words = tokenize(template.text)
        for i in range(0, len(words), 1 if template.verbatim else block_words // 2):
            if template.verbatim:
                score = float(words[i : i + len(template_words)] == template_words)
            else:
                score = len({*template_words} & {*words[i : i + block_words]}) / len(
                    {*template_words}
                )
            if score >= threshold:
                findings.append((i, template.text, template.label, score))
    return len(words), sorted(findings)


def assert_matches_brute_force(spark, texts, *scan_args):
    scanned = scan_licenses(documents(spark, texts), *scan_args).orderBy("doc_id")
    results = collect_rows(scanned.select("n_words", "findings"))
    for text, (n_words, findings) in zip(texts, results, strict=True):
        assert (n_words, [tuple(f.values()) for f in findings]) == brute_force_findings(
            text, *scan_args
        )


def test_similarity_join_matches_brute_force(spark, sample_tables):
    notices = [
        f"{generate_prose(i, 7 * i)} {notice.text} {generate_prose(i)}"
        for i, notice in enumerate(NOTICES)
    ]
    assert_matches_brute_force(
        spark, [*load_sample_texts(spark, sample_tables), *notices], TEMPLATES, 0.8, 80
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_candidate_filters_keep_all_matches_at_any_threshold(spark, threshold):
    rng = random.Random(2)
    vocabulary = "abcdefghijklmnop"

    def generate_text(length):
        return " ".join(rng.choices(vocabulary, range(1, 17), k=length))

    templates = [
        Template(f"t{i}", generate_text(i % 10 + 1), verbatim=i % 3 == 0)
        for i in range(20)
    ]
    assert_matches_brute_force(
        spark, [generate_text(length) for length in range(90)], templates, threshold, 20
    )


def test_locates_license_names_and_detects_reworded_notices(spark, tmp_path):
    reworded = NOTICES[3].text.replace("permitted", "allowed").replace(" ", "\n", 5)
    texts = [
        "The MIT\nLicense, not the license of MIT; an apache-license too. CC BY-SA",
        f"{generate_prose(1, 100_000)} {reworded}",
        "MİT license, public general license",
        None,
    ]
    findings_df = license_findings(
        spark, write_temp_tables(tmp_path, documents=documents(spark, texts))
    )
    assert_rows_equal(
        findings_df,
        [
            (0, 15, 2, 1, 9, "apache,mit", "apache,cc-by-sa,mit", 1.0),
            (1, 100_021, 0, None, None, "", "bsd", 18 / 19),
            (2, 5, 0, None, None, "", "", 0.0),
            (3, 0, 0, None, None, "", "", 0.0),
        ],
    )
    assert_native_plan(findings_df)


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, "MIT License"), (None, "MIT License"), (None, "nothing")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "document token score"
    )
    scanned = scan_licenses(docs).selectExpr("doc_id", "size(findings)", "score")
    assert_rows_equal(scanned, [(None, 1, 1.0), (None, 1, 1.0), (None, 0, 0.0)])
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_rejects_template_longer_than_half_a_block(spark):
    with pytest.raises(ValueError, match="half a block"):
        scan_licenses(documents(spark, ["x"]), block_words=20)
