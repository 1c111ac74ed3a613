"""Tests for loads driven by reviewed mappings and for recovery of rejected rows."""

from dataclasses import replace
from decimal import Decimal

import pytest

from shiftproof.operators.mapping import ColumnMapping
from shiftproof.plans.from_mappings import build_plans_from_mappings
from shiftproof.plans.loading import load_table
from shiftproof.plans.migration import migrate
from shiftproof.plans.recovery import WidenedColumn, recover_rejected
from shiftproof.plans.spec import LoadMode, MigrationPlan, TablePlan
from tests.dictionaries import mapping, mappings
from tests.support import assert_rows_equal, table

PAYMENTS = TablePlan(
    name="payments",
    source="old_payments",
    columns=[
        ColumnMapping("id", required=True),
        ColumnMapping("memo", max_length=3),
        ColumnMapping("amount", data_type="decimal(4,2)"),
    ],
    keys=["id"],
)


def make_table_plans(spark, *entries):
    return build_plans_from_mappings(
        mappings(spark, *entries), "s", key_of=lambda _: ["ID"]
    )


def truncate_and_reload(spark, warehouse, rows):
    source_df = table(spark, "id long, memo string, amount string", rows)
    return load_table(warehouse, PAYMENTS, source_df, LoadMode.TRUNCATE_RELOAD)


def test_load_from_approved_mappings_cleans_and_validates_rows(spark, warehouse):
    table_plans = make_table_plans(
        spark,
        mapping("t.id", "BIGINT", target_column="no", is_nullable="N"),
        mapping("t.name", "NVARCHAR(9)"),
        mapping("t.name", "varchar2(2)"),
        mapping("t.bonus", "FLOAT", "NUMBER"),
        mapping("t.notice", None, "INTERVAL DAY(2) TO SECOND(0)"),
        mapping("t.secret", approved=None),
        mapping("other.id", schema_name="elsewhere"),
    )
    rows = [
        (1, "😀 ", "9" * 39, -131445),
        (2, None, "9" * 400, 0),
        (3, "", " 1", None),
        (4, "abc", "1", 1),
        (None, "abc", None, 1),
    ]
    source_df = table(spark, "id int, name string, bonus string, notice long", rows)
    plan = MigrationPlan("s", table_plans, LoadMode.TRUNCATE_RELOAD)

    result = migrate(
        warehouse, MigrationPlan.from_json(plan.to_json()), lambda _: source_df
    )

    target_df = warehouse.table("t").read()
    assert (table_plans[0].keys, target_df.columns) == (
        ["no"],
        ["no", "name", "bonus", "notice"],
    )
    expected = [
        (1, "😀 ", 1e39, "-1 12:30:45"),
        (2, None, None, "+0 00:00:00"),
        (3, "", None, None),
    ]
    assert_rows_equal(target_df, expected)
    rejected_df = warehouse.quarantined("t").select("id", "name", "bad_columns")
    assert_rows_equal(rejected_df, [(4, "abc", "name"), (None, "abc", "id,name")])
    assert result.findings.mismatched_tables == ["t"]


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        (mapping("t.id", approved=False), "is approved"),
        (mapping("t.id", "BFILE"), "no usable"),
    ],
)
def test_planning_raises_on_unusable_mappings(spark, entry, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_table_plans(spark, entry)


def test_recovery_widens_columns_minimally_and_is_idempotent(spark, warehouse):
    rows = [(1, "abc", "99.99"), (2, "abcd ", "0"), (3, None, "-" + "9" * 20 + ".995")]
    load_result = truncate_and_reload(spark, warehouse, rows)
    target = warehouse.table(PAYMENTS.name)
    original_files = set(target.read().inputFiles())

    first, second = (
        recover_rejected(warehouse, PAYMENTS, load_result) for _ in range(2)
    )

    assert first == second and (first.target_rows, first.missing_rows) == (3, 0)
    assert first.widened == [
        WidenedColumn("memo", "string(3)", "string(5)"),
        WidenedColumn("amount", "decimal(4,2)", "decimal(23,2)"),
    ]
    expected = [(1, "abc", Decimal("99.99")), (2, "abcd ", 0), (3, None, -(10**20))]
    assert_rows_equal(target.read(), expected)
    assert original_files <= set(target.read().inputFiles())
    assert warehouse.control.state(PAYMENTS.name).last_status == "SUCCESS"


def test_rows_not_fixed_by_widening_remain_missing(spark, warehouse):
    load_result = truncate_and_reload(
        spark, warehouse, [(1, "abcd", "1"), (2, "a", "no number"), (None, "a", "1")]
    )
    recovery = recover_rejected(warehouse, PAYMENTS, load_result)
    state = warehouse.control.state(PAYMENTS.name)
    assert (recovery.missing_rows, state.last_status, state.last_failed_rows) == (
        2,
        "PARTIAL",
        2,
    )
    with pytest.raises(ValueError, match="with a key"):
        recover_rejected(warehouse, replace(PAYMENTS, keys=[]), load_result)
