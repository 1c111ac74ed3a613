"""Invariant tests for jobs that return estimates, runtime metrics or free-form text."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftproof.jobs.loading.queries import load_mode_metrics
from shiftproof.jobs.order_system import ORDERS
from shiftproof.jobs.profiling.queries import approx_length_quantiles
from shiftproof.jobs.runs.queries import explain_failures
from shiftproof.jobs.validation.queries import (
    approx_distinct_compare,
    key_range_checksums,
)
from shiftproof.operators.mapping_review import suggest_target_types
from shiftproof.operators.redaction import redact
from shiftproof.plans.validation import status_of
from shiftproof.sources.folder import read_table, table_path
from tests.support import assert_rows_equal, collect_rows, run_sql, table

GUIDED_CHECKS = (
    "Row Count Match;Checksum Match;Null PK;Duplicate PK;NULL Count;Column Count;Distinct Values;"
    "MIN;MAX;SUM;Max String Length;Rejected Rows"
).split(";")


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_records(folder, table_name):
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def read_unpadded_orders(folder, table_name):
    def strip_padding(value):
        return value.rstrip(" ") if isinstance(value, str) else value

    return [
        tuple(strip_padding(row[c]) for c in ORDERS.target_columns)
        for row in read_records(folder, table_name)
    ]


def test_range_checksums_match_row_level_comparison(spark, folder):
    counts_by_range = defaultdict(lambda: (Counter(), Counter()))
    for side, name in enumerate(["src_orders", "tgt_orders"]):
        for order in read_unpadded_orders(folder, name):
            counts_by_range[order[0] and order[0] // 50_000 * 50_000][side][order] += 1
    expected = [
        (
            start,
            source.total(),
            target.total(),
            source == target,
            status_of(source == target),
        )
        for start, (source, target) in counts_by_range.items()
    ]

    digests_match = F.col("source_digest") == F.col("target_digest")
    result_df = key_range_checksums(spark, folder)
    assert_rows_equal(
        result_df.select(*result_df.columns[:3], digests_match, "status"), expected
    )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    tables = {"source": "src_orders", "target": "tgt_orders"}
    orders_by_side = {
        side: read_unpadded_orders(folder, name) for side, name in tables.items()
    }
    estimates = {
        row.column_name: row for row in approx_distinct_compare(spark, folder).collect()
    }

    for position, name in enumerate(ORDERS.target_columns):
        estimate = estimates[name]
        for side, orders in orders_by_side.items():
            values = [
                order[position] for order in orders if order[position] is not None
            ]
            assert estimate[f"{side}_filled"] == len(values)
            assert estimate[f"{side}_distinct"] == pytest.approx(
                len(set(values)), rel=0.02
            )
        smaller, larger = sorted([estimate.source_distinct, estimate.target_distinct])
        assert estimate.suspect == (10 * (larger - smaller) > larger)


def test_approx_length_quantiles_are_within_tolerance(spark, folder):
    table_by_column = {
        "notes": "src_orders",
        "resume_text": "src_employees",
        "code_text": "code_objects",
    }
    quantiles = approx_length_quantiles(spark, folder).collect()

    assert len(quantiles) == 9
    for name, percentile, count, max_length, length in quantiles:
        texts = [row[name] for row in read_records(folder, table_by_column[name])]
        lengths = sorted(len(text) for text in texts if text is not None)
        assert (count, max_length) == (len(lengths), max(lengths, default=None))
        assert length in (lengths or [None])
        assert bisect_left(lengths, length) <= (percentile + 0.5) / 100 * count
        assert bisect_right(lengths, length) >= (percentile - 0.5) / 100 * count


def test_load_mode_counters_are_exact(spark, folder):
    _, expected = run_sql(
        folder,
        """
        WITH modes (mode) AS (VALUES ('append'), ('truncate_reload'), ('upsert'), ('incremental')),
        read AS (
            SELECT mode, order_id,
                   (abs(round(total_amount, 2)) >= 1e8 OR length(notes) > 200) IS TRUE AS bad,
                   NOT bad AND mode <> 'truncate_reload'
                       AND (order_id IN (SELECT order_id FROM tgt_orders)) IS TRUE AS known
            FROM modes LEFT JOIN src_orders ON mode <> 'incremental' OR row_scn > 9000000000
        )
        SELECT mode, count(order_id), count(order_id) FILTER (NOT bad AND NOT known) AS written,
               count(*) FILTER (known AND mode <> 'append'),
               count(*) FILTER (known AND mode = 'append'), count(*) FILTER (bad),
               written + if(mode = 'truncate_reload', 0, (SELECT count(*) FROM tgt_orders)),
               if(bool_or(bad), 'PARTIAL', 'SUCCESS')
        FROM read
        GROUP BY mode
        """,
    )
    metrics_df = load_mode_metrics(spark, folder)

    assert_rows_equal(metrics_df.drop("duration_sec", "rows_per_sec"), expected)
    for row in metrics_df.collect():
        assert row.duration_sec > 0
        rows_loaded = row.rows_written + row.rows_updated
        assert row.rows_per_sec * row.duration_sec == pytest.approx(rows_loaded)


def test_every_failed_check_is_explained_with_its_values(spark, folder):
    failed_checks = {
        (run["run_id"], check_number): defaultdict(lambda: None, check or {})
        for run in read_records(folder, "run_reports")
        for check_number, check in enumerate(run["check_results"] or [], start=1)
        if not check or check["status"] != "PASS"
    }
    explanations = collect_rows(explain_failures(spark, folder))

    assert sorted(row[:2] for row in explanations) == sorted(failed_checks)
    for run_id, check_number, name, key, explanation in explanations:
        check = failed_checks[run_id, check_number]
        assert name == check["check_name"]
        matching_prefixes = (
            prefix for prefix in GUIDED_CHECKS if (name or "").startswith(prefix)
        )
        assert key == next(matching_prefixes, "other")
        assert "cause" in explanation and "Impact" in explanation
        assert all(
            (check[field] or "") in explanation
            for field in ("source_value", "target_value")
        )


def test_suggestions_match_or_beat_most_frequent_baseline_on_holdout(
    spark, sample_tables
):
    def normalize_type(data_type):
        return data_type.upper().replace(" ", "")

    labelled = [
        row
        for row in read_records(sample_tables, "column_mappings")
        if row["target_type"]
    ]
    approved = [mapping for mapping in labelled if mapping["approved"]]
    holdout = {mapping["mapping_id"]: mapping for mapping in approved[::4]}
    label_counts = defaultdict(Counter)
    for mapping in approved:
        if mapping["mapping_id"] not in holdout:
            label_counts[normalize_type(mapping["source_type"])][
                normalize_type(mapping["target_type"])
            ] += 1
    baseline = {
        source: max(sorted(counts), key=counts.get)
        for source, counts in label_counts.items()
    }

    is_holdout = F.col("mapping_id").isin(*holdout)
    mappings_df = read_table(spark, sample_tables, "column_mappings").withColumns(
        {name: F.when(~is_holdout, F.col(name)) for name in ("approved", "target_type")}
    )
    suggestions = dict(
        collect_rows(
            suggest_target_types(mappings_df).select("mapping_id", "suggested_type")
        )
    )

    ground_truth = [
        (
            mapping_id,
            normalize_type(mapping["source_type"]),
            normalize_type(mapping["target_type"]),
        )
        for mapping_id, mapping in holdout.items()
    ]
    correct_count = sum(
        suggestions[mapping_id] == label for mapping_id, _, label in ground_truth
    )
    assert correct_count >= sum(
        baseline.get(source) == label for _, source, label in ground_truth
    )
    assert correct_count > len(ground_truth) / 2


def test_suggestions_fall_back_to_type_family_then_all_types(spark):
    schema = "mapping_id int, source_type string, target_type string, approved boolean"
    training = [(0, "NUMBER(5)", "int", True)] + [(0, "DATE", "DATETIME2", True)] * 2
    pending = [
        (1, "number (5)", "X", False),
        (2, "NUMBER(7)", None, None),
        (3, "BLOB", "X", False),
    ]

    assert_rows_equal(
        suggest_target_types(table(spark, schema, training + pending)),
        [(1, True, "INT", 0.5), (2, False, "INT", 0.5), (3, False, "DATETIME2", 0.5)],
    )
    untrained_df = suggest_target_types(table(spark, schema, pending))
    assert_rows_equal(
        untrained_df, [(mapping_id, False, None, None) for mapping_id in (1, 2, 3)]
    )


def test_redaction_is_idempotent_and_handles_very_long_word(spark):
    # The email address and phone number are synthetic.
    long_word = "a" * 2_000_000
    text_df = table(
        spark, "text string", [(f"{long_word} ann@mail.example 555-555-0100",)]
    )
    redacted_df = redact(text_df, text_columns=["text"])

    assert collect_rows(redacted_df) == [(f"{long_word} [REDACTED] [REDACTED]", 2)]
    assert redact(redacted_df, text_columns=["text"]).first().redactions == 0
