"""Test stored code risk ratings, review advice and deployment tracking against hand-written results."""

from shiftproof.functions.code_text import HIGH_SIGNALS, MEDIUM_SIGNALS
from shiftproof.operators import code_objects
from tests.support import assert_rows_equal, collect_rows, table

OBJECTS_SCHEMA = """
    object_id int, schema_name string, db_side string, object_name string, code_text string,
    draft_text string, approved boolean, deploy_status string, last_ddl_time int
"""


def objects(spark, *rows):
    defaults = {"schema_name": "s", "db_side": "source", "last_ddl_time": 0}
    return table(
        spark,
        OBJECTS_SCHEMA,
        [defaults | {"object_id": i} | row for i, row in enumerate(rows)],
    )


def test_advice_auto_approves_only_unreviewed_low_risk_objects(spark):
    objects_df = objects(
        spark,
        {"code_text": "SELECT cursor_no"},
        {"code_text": None, "approved": False},
        {"code_text": "-- residual"},
        {"code_text": "cursor c is select nvl(a, 0)", "approved": True},
        {"code_text": "FORALL", "db_side": "target"},
    )
    expected = [
        (0, "NONE", "Low", None, True, "auto"),
        (1, "NONE", "Low", None, False, "kept"),
        (2, "DUAL", "Medium", "approve", False, "pending"),
        (3, "CURSOR", "High", "reject", True, "kept"),
        (3, "NVL", "High", "reject", True, "kept"),
    ]
    assert_rows_equal(
        code_objects.build_review_advice(objects_df).drop("guidance"), expected
    )
    shares_df = code_objects.count_constructs_by_schema(objects_df).select(
        "signal_name", "object_share"
    )
    assert_rows_equal(shares_df, [("DUAL", 0.25), ("CURSOR", 0.25), ("NVL", 0.25)])


def test_each_construct_has_distinct_guidance(spark):
    signals = [*HIGH_SIGNALS, *MEDIUM_SIGNALS]
    advice_df = code_objects.build_review_advice(
        objects(spark, {"code_text": " ".join(signals)}, {})
    )
    guidance = dict(collect_rows(advice_df.select("signal_name", "guidance")))
    assert guidance.pop("NONE") is None
    assert len(set(filter(None, guidance.values()))) == len(signals)


def test_drafts_are_compared_with_latest_deployed_definition(spark):
    draft = "CREATE OR ALTER PROC [dbo].[p] AS /* x */ RETURN"
    target_fields = {"db_side": "target"}
    reported_status = {"approved": True, "deploy_status": "deployed"}
    objects_df = objects(
        spark,
        {"object_name": "p", "draft_text": draft, **reported_status},
        {
            "object_name": "P",
            "code_text": "create procedure p as return",
            "last_ddl_time": 1,
        }
        | target_fields,
        {"object_name": "p", "code_text": "older"} | target_fields,
        {"object_name": "P", "draft_text": None},
        {"object_name": "q", "draft_text": draft, **reported_status},
    )
    expected_actions = [(0, 1, "no_change"), (3, 1, "alter"), (4, None, "create")]
    assert_rows_equal(code_objects.build_change_plan(objects_df), expected_actions)
    status_df = code_objects.check_deployment_status(objects_df).select(
        "object_id", "status"
    )
    assert_rows_equal(status_df, [(0, "PASS"), (4, "FAIL")])
