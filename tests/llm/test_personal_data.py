"""PII detection and redaction tests. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from shiftproof.llm.personal_data import redact_personal_data, with_personal_data
from shiftproof.llm.queries import personal_data_findings
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    write_temp_tables,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(digits(text)))
    )
    return 13 <= len(digits(text)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_findings(text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_regex_reference(spark, sample_tables, tmp_path):
    fragments = "a@b.cc _ . @ - + ( ) 😀 é x 1 25 256 0007 1.2.3.4 4111111111111111 +4930123456".split()
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=25)) for _ in range(1500)
    ]
    texts = [
        *load_sample_texts(spark, sample_tables),
        *fuzz_texts,
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
    ]
    folder = write_temp_tables(tmp_path, documents=documents(spark, texts))
    findings = collect_rows(
        personal_data_findings(spark, folder).orderBy("doc_id").drop("doc_id")
    )
    for text, (*base_findings, spans) in zip(texts, findings, strict=True):
        *expected, expected_spans = reference_findings(text or "")
        assert base_findings == expected and spans.startswith(expected_spans), text


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "from 10.0.0.1": [("ip", 0.7)],
        "Server 10.0.0.1": [("ip", 1.0)],
        "observer 10.0.0.1": [("ip", 0.7)],
        "10.0.0.1 is the version": [("ip", 0.55)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111 1111 1111 1112": [],
        "4111 1111 1111 1111": [("card", 0.75)],
        "card 4111 1111 1111 1111 12/31": [("pan", 0.9)],
        "order 7 4111111111111111": [],
        "+1 (202) 555-0100": [("phone", 0.7)],
        "+1 (202) 555-0100 4111111111111111": [("pan", 0.55), ("tel", 0.55)],
        "my SSN is 123-45-6789": [("ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "call (202) 555-0100": [("landline", 0.65)],
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': [("secret", 0.6)],
        "AKIA" + "EXAMPLE0" * 2: [("apikey", 0.8)],
        "Password=example123": [("password", 0.6)],
        "password: forgotten": [],
        "commit 0a1b2c3d4e5f6a7b8c9d0e1f": [],
    }
    findings = collect_rows(
        with_personal_data(documents(spark, cases)).select("text", "spans")
    )
    assert {
        text: [(s["kind"], s["score"]) for s in spans] for text, spans in findings
    } == cases


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "a@b.cc": "[EMAIL]",
        "\ufeff😀 a@b.cc\ufeff é 10.0.0.1.": "\ufeff😀 [EMAIL]\ufeff é [IP].",
        "10.0.0.1@b.cc, then x@10.0.0.2.org!": "[EMAIL], then [EMAIL]!",
        "+49 30 10.0.0.1@b.cc end": "[PHONE] end",
    }
    redacted_df = redact_personal_data(documents(spark, cases))
    assert_rows_equal(redacted_df, enumerate(cases.values()))
    assert_native_plan(redacted_df, shuffles=0)


def test_redacts_long_texts_without_overflow_or_quadratic_time(spark):
    non_pii_texts = [
        "a" * 1_000_000,
        "7" * 300_000,
        "7 " * 200_000,
        "+1" + " " * 300_000,
    ]
    docs_df = documents(
        spark, ["é a@b.cc " * 50_000, "a@b" + ".c" * 100_000, *non_pii_texts]
    )
    expected = ["é [EMAIL] " * 50_000, "[EMAIL]", *non_pii_texts]
    assert_rows_equal(redact_personal_data(docs_df), enumerate(expected))


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    df = table(spark, "doc_id long, text string", [(None, "a@b.cc")] * 2)
    docs_df = with_conflicting_columns(df, "spans fields")
    findings_df = with_personal_data(docs_df).selectExpr(
        "doc_id", "fields", "size(spans)"
    )
    assert collect_rows(findings_df) == [(None, "theirs", 1)] * 2
    assert_rows_equal(
        redact_personal_data(docs_df).select("text", "spans"),
        [("[EMAIL]", "theirs")] * 2,
    )
    assert with_personal_data(docs_df.limit(0)).isEmpty()
