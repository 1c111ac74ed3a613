import json

import pytest

from shiftproof.jobs.order_system import CUSTOMERS, ORDER_CHANGES
from shiftproof.operators.mapping import ColumnMapping
from shiftproof.plans.drafting import NamingRules, draft_table_plans, infer_primary_key
from shiftproof.plans.spec import LoadMode, MigrationPlan
from shiftproof.sources.folder import Folder
from shiftproof.sources.interfaces import ForeignKey
from tests.support import execute, table


def test_naming_rules_apply_to_tables_columns_and_keys(spark, database):
    execute(
        database,
        "CREATE TABLE site (site_id INT PRIMARY KEY)",
        "CREATE TABLE team_member (member_no INT PRIMARY KEY, led_by INT REFERENCES team_member,"
        " site_id INT REFERENCES site, note_tmp INT)",
    )
    naming = NamingRules("pascal_case", table_prefix="mig_")
    (plan,) = draft_table_plans(
        spark, database, ["TEAM_MEMBER"], naming, ["team_member.note_tmp"]
    )

    assert (plan.name, plan.keys) == ("mig_TeamMember", ["MemberNo"])
    assert plan.target_columns == ["MemberNo", "LedBy", "SiteId"]
    assert plan.columns[-1] == ColumnMapping("NOTE_TMP", "NoteTmp", approved=False)
    assert plan.foreign_keys == [ForeignKey(["LedBy"], "mig_TeamMember")]


def test_column_name_collision_after_renaming_raises(spark, tmp_path):
    table(spark, "orderNo int, order_no int", [(1, 1)]).write.parquet(
        str(tmp_path / "a.parquet")
    )
    (plan,) = draft_table_plans(
        spark, Folder(spark, str(tmp_path)), ["a"], NamingRules("snake_case")
    )
    with pytest.raises(ValueError, match="order_no"):
        plan.require_complete()


@pytest.mark.parametrize(
    ("schema", "rows", "key"),
    [
        ("paid int, a_id int, b_id int", [(1, 1, 1), (2, 2, 1)], ["a_id"]),
        ("paid int, a_id int, b_id int", [(1, 1, 1), (2, 1, 2)], ["a_id", "b_id"]),
        ("paid int, a_id int, b_id int", [(1, 1, 1), (2, None, 2)], []),
        ("code int, name int", [(1, 1), (2, 1)], ["code"]),
        ("code int, name int", [(1, 1), (1, 2)], []),
    ],
)
def test_inferred_primary_key_is_unique_and_non_null(spark, schema, rows, key):
    assert infer_primary_key(table(spark, schema, rows)) == key


def test_plan_round_trips_through_json():
    plan = MigrationPlan(
        "shop", [CUSTOMERS, ORDER_CHANGES], LoadMode.INCREMENTAL, plan_id=4
    )
    document = json.loads(json.dumps(plan.to_json()))

    assert MigrationPlan.from_json(document) == plan
    assert document["tables"][0]["columns"][0] == "customer_id"
