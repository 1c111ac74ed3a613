"""Test comparison invariants that hold for any pair of tables."""

import math
import random
from datetime import date
from decimal import Decimal, localcontext
from itertools import zip_longest

import pytest

from shiftproof.operators import differences
from shiftproof.operators.differences import (
    compare_first_keys,
    key_differences,
    filter_mismatched_buckets,
)
from shiftproof.operators.exact_sums import compute_exact_sums
from shiftproof.operators.pairs import TablePair
from shiftproof.operators.reconcile import (
    pair_checks,
    compute_portable_checksum,
    compare_range_checksums,
    compute_range_deviations,
)
from shiftproof.sources.folder import read_table
from tests.support import assert_rows_equal, evaluate, collect_rows, scanned_rows, table

ROW_SCHEMA = "id bigint, a string, b string"


def test_mixed_type_table_matches_itself_after_repartition(spark, awkward_tables):
    employees_df = read_table(spark, awkward_tables, "src_employees")
    pair = TablePair.of(
        employees_df, employees_df.repartition(3), ["employee_id", "email"]
    )
    assert {check.status for check in pair_checks(pair).collect()} == {"PASS"}
    assert key_differences(pair).isEmpty()


def test_wide_table_is_reconciled_per_column(spark):
    types = ["int", "string", "decimal(9,2)", "double"]
    columns = [f"CAST(id + {i} AS {types[i % 4]}) AS c{i}" for i in range(150)]
    source_df = spark.range(5, numPartitions=1).selectExpr(columns)
    pair = TablePair.of(source_df, source_df.replace("77", "wrong", "c77"), ["c0"])

    failed_checks_df = pair_checks(pair).filter("status = 'FAIL'").select("check_name")
    assert_rows_equal(failed_checks_df, [("Checksum Match",)])
    assert_rows_equal(key_differences(pair), [(0, "changed", 1, "c77")])


@pytest.mark.parametrize(
    ("source", "target", "status"),
    [
        ([(1, "x", None)], [(1, "x  ", None)], "PASS"),
        ([(1, "x", None)], [(1, None, "x")], "FAIL"),
        ([(1, "xy", "z")], [(1, "x", "yz")], "FAIL"),
        ([(1, "", "z")], [(1, None, "z")], "FAIL"),
        ([(1, "x", "x")] * 2, [(1, "y", "y")] * 2, "FAIL"),
        ([(1, "x", "p"), (2, "y", "q")], [(1, "x", "q"), (2, "y", "p")], "FAIL"),
    ],
)
def test_checksums_detect_differences_except_trailing_spaces(
    spark, source, target, status
):
    pair = TablePair.of(
        table(spark, ROW_SCHEMA, source), table(spark, ROW_SCHEMA, target)
    )
    assert compare_range_checksums(pair, "id", 10).first().status == status
    checksum_df = pair_checks(pair, per_column=False).filter(
        "check_name = 'Checksum Match'"
    )
    assert checksum_df.first().status == status


def test_portable_checksum_is_independent_of_column_types(spark):
    typed_df = table(
        spark,
        "amount decimal(9,2), day date",
        [(Decimal("75000.00"), date(2025, 1, 2))],
    )
    string_df = table(
        spark, "amount string, day string", [("075000 ", "2025-01-02 00:00:00.000000")]
    )
    assert (
        compute_portable_checksum(typed_df).first()
        == compute_portable_checksum(string_df).first()
    )


def test_detects_rounding_between_max_precision_decimals(spark):
    source_df = table(
        spark, "id int, x decimal(38,10)", [(1, Decimal("1.005")), (2, Decimal(7))]
    )
    target_df = table(
        spark, "id int, x decimal(38,2)", [(1, Decimal("1.01")), (2, Decimal(7))]
    )
    assert_rows_equal(
        key_differences(TablePair.of(source_df, target_df, ["id"])),
        [(1, "changed", 1, "x")],
    )


def test_rows_are_matched_on_full_composite_key(spark):
    source_df = table(
        spark, ROW_SCHEMA, [(1, "x", "same"), (1, "y", "old"), (2, "x", "lost")]
    )
    target_df = table(
        spark, "ID int, A string, B string", [(1, "x", "same"), (1, "y", "new")]
    )
    diff_df = key_differences(TablePair.of(source_df, target_df, ["id", "a"]))
    assert_rows_equal(
        diff_df, [(1, "y", "changed", 1, "B"), (2, "x", "missing", 0, "")]
    )


def test_bucket_filter_prunes_rows_and_preserves_differences(spark, awkward_tables):
    order_dfs = [
        read_table(spark, awkward_tables, name) for name in ("src_orders", "tgt_orders")
    ]
    pair = TablePair.of(*order_dfs, ["order_id"])
    filtered_pair = filter_mismatched_buckets(pair, buckets=300)

    assert filtered_pair.source.count() < pair.source.count()
    assert_rows_equal(
        key_differences(filtered_pair), collect_rows(key_differences(pair))
    )


def test_compare_first_keys_handles_heavily_duplicated_key(spark):
    source_df = table(
        spark, ROW_SCHEMA, [(i // 2, "xy"[i % 2], "") for i in range(900)]
    )
    target_df = source_df.filter("id > 0").union(
        table(spark, ROW_SCHEMA, [(0, "x", "other")] * 500)
    )
    expected = [
        (0, "x", 1, 1, "changed"),
        (0, "y", 2, None, "source_only"),
        (1, "x", 3, 2, "match"),
        (1, "y", None, 3, "target_only"),
    ]
    assert_rows_equal(
        compare_first_keys(TablePair.of(source_df, target_df, ["id", "a"]), 3), expected
    )


def test_deviation_equal_to_tolerance_passes(spark):
    source_df, target_df = (
        table(spark, "x decimal(3,2)", [(Decimal(x),)]) for x in ("1.00", "1.01")
    )
    deviations_df = compute_range_deviations(
        TablePair.of(source_df, target_df), ["x"], {"exact": 0, "near": 1}
    )
    assert_rows_equal(
        deviations_df.select("deviation_pct", "exact", "near"), [(1.0, False, True)] * 3
    )


def test_sums_of_doubles_are_exact_at_every_magnitude(spark):
    rng = random.Random(3)
    random_values = [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-323, 308) for _ in range(300)
    ]
    columns = {
        "large": [1e25, 2e25, 9e25, 1.0],
        "small": [1e-30, -3e-30],
        "plain": [0.1, 0.2, math.nan, math.inf],
        "nothing": [-2.5, 2.5, -0.0],
        "overflowing": [-1.7e308, -1.7e308, 5.0],
        "scattered": random_values,
    }
    schema = ",".join(f"{name} double" for name in columns)
    df = table(spark, schema, zip_longest(*columns.values()))
    # Use Spark's string cast because Java formats some doubles with more digits than Python.
    finite_values = [
        x for values in columns.values() for x in values if math.isfinite(x)
    ]
    spark_strings = dict(
        zip(
            finite_values,
            evaluate(spark, lambda x: x.cast("string"), "double", finite_values),
        )
    )
    assert all(float(text) == x for x, text in spark_strings.items())
    with localcontext(prec=1000):
        expected_sums = {
            name: f"{sum(Decimal(spark_strings.get(x, 0)) for x in values).normalize():f}"
            for name, values in columns.items()
        }
    assert_rows_equal(
        compute_exact_sums(df.repartition(3), list(columns)), expected_sums.items()
    )


def test_sum_check_detects_change_in_very_large_doubles(spark):
    source_df, target_df = (
        table(spark, "x double, none float", zip([1e25, value, 9e25, 1.0]))
        for value in (2e25, 5e25)
    )
    sum_checks_df = (
        pair_checks(TablePair.of(source_df, target_df))
        .filter("check_name = 'SUM'")
        .drop("category")
    )
    expected_failure = ("SUM", "x", str(12 * 10**25 + 1), str(15 * 10**25 + 1), "FAIL")
    assert_rows_equal(
        sum_checks_df, [expected_failure, ("SUM", "none", None, None, "PASS")]
    )


def test_rows_with_duplicate_keys_match_if_present_on_both_sides(spark, sample_tables):
    orders_df = read_table(spark, sample_tables, "tgt_orders")
    assert key_differences(TablePair.of(orders_df, orders_df, ["order_id"])).isEmpty()

    source_df = table(spark, ROW_SCHEMA, [(1, "a", "x"), (1, "b", "y")])
    swapped_df = table(spark, ROW_SCHEMA, [(1, "a", "y"), (1, "b", "x")])
    assert_rows_equal(
        key_differences(TablePair.of(source_df, swapped_df, ["id"])),
        [(1, "changed", 2, "a,b")],
    )


def test_compare_first_keys_scans_only_first_files(spark, tmp_path, monkeypatch):
    spark.range(1000, numPartitions=10).selectExpr("id", "'x' AS a").write.parquet(
        f"{tmp_path}/t"
    )
    source_df = spark.read.parquet(f"{tmp_path}/t")
    materialized_dfs = []
    monkeypatch.setattr(
        differences, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    compare_first_keys(TablePair.of(source_df, source_df, ["id"]), 10)
    assert list(map(scanned_rows, materialized_dfs)) == [200]
