"""Tests for target types, DDL, constraints, blockers and readiness against hand-written results."""

import pytest
from pyspark.sql import functions as F

from shiftproof.functions.target_types import creatable_type, normalized_type
from shiftproof.operators.catalog import (
    propose_mappings,
    score_readiness,
    table_inventory,
)
from shiftproof.operators.constraints import generate_constraint_ddl
from shiftproof.operators.oversight import find_blocked_columns
from shiftproof.operators.target_schema import (
    detect_column_drift,
    compute_row_count_deltas,
    plan_schema_changes,
    generate_table_ddl,
    find_unmapped_target_tables,
)
from tests.dictionaries import catalog, column, mapping, mappings
from tests.support import assert_rows_equal, collect_rows, table


def assert_types(spark, resolve_type, cases):
    type_pairs_df = table(spark, "source string, target string", cases)
    actual = collect_rows(
        type_pairs_df.select(resolve_type(F.col("source"), F.col("target")))
    )
    assert {pair: data_type for pair, (data_type,) in zip(cases, actual)} == cases


def test_normalizes_types_to_target_dialect(spark):
    tz_type = "TIMESTAMP(6) WITH TIME ZONE"
    local_tz_type = "timestamp(6)  with local time  zone"
    cases = {
        (tz_type, tz_type): "DATETIMEOFFSET(7)",
        ("DATE", local_tz_type): "DATETIMEOFFSET(7)",
        ("TIMESTAMP(3)", "DATETIME"): "DATETIME2(7)",
        ("INTERVAL DAY(2) TO SECOND(6)", None): "VARCHAR(50)",
        ("int", None): "INT",
        ("long  raw", " "): "VARBINARY(MAX)",
        ("BFILE", None): None,
        ("BFILE", "varchar2 ( 30 )"): "NVARCHAR(30)",
        ("CHAR(4000)", None): "NCHAR(4000)",
        ("CHAR(4001)", None): "NVARCHAR(MAX)",
        ("NUMBER(5)", "numeric"): "NUMERIC(38,10)",
        ("FLOAT", "DECIMAL"): "DECIMAL",
        ("NUMBER(10, 2)", ""): "DECIMAL(10,2)",
    }
    assert_types(spark, normalized_type, cases)


def test_only_supported_target_types_are_creatable(spark):
    cases = {
        ("VARCHAR2(30 BYTE)", None): "NVARCHAR(30)",
        ("VARCHAR2", None): "NVARCHAR(MAX)",
        ("RAW(8001)", None): "VARBINARY(MAX)",
        ("FLOAT(126)", None): "FLOAT",
        ("DATE", "DATETIME2(0)"): "DATETIME2(0)",
        ("NUMBER(39)", None): None,
        ("NUMBER(5,-2)", None): None,
        ("NUMBER(2,5)", None): None,
        ("INT", "mystery"): None,
    }
    assert_types(spark, creatable_type, cases)


def test_ddl_normalizes_types_and_makes_primary_key_not_null(spark):
    catalog_df = catalog(
        spark,
        column("NEW.ID", primary="pk"),
        column("old.a", db_side="target"),
        column("same.a", db_side="target"),
    )
    mappings_df = mappings(
        spark,
        mapping("new.id", None),
        mapping("new.at", "TIMESTAMP(6) WITH TIME ZONE"),
        mapping("new.secret", approved=False),
        mapping("old.b", is_nullable="N"),
        mapping("same.A"),
        mapping("files.f", None, "BFILE"),
    )
    create_ddl = "CREATE TABLE [s].[new] (\n    [id] INT NOT NULL,\n    [at] DATETIMEOFFSET(7) NULL\n);"
    expected = [
        ("NEW", "create", None, create_ddl),
        ("OLD", "alter", None, "ALTER TABLE [s].[old] ADD\n    [b] INT NULL;"),
        ("SAME", "no_change", None, None),
        ("FILES", "create", "unsupported_type", None),
    ]
    assert_rows_equal(
        generate_table_ddl(mappings_df, catalog_df).drop("schema_name"), expected
    )
    expected_new_columns = [
        ("NEW", "AT,ID"),
        ("OLD", "B"),
        ("SAME", ""),
        ("FILES", "F"),
    ]
    assert_rows_equal(
        plan_schema_changes(mappings_df, catalog_df).select(
            "target_table", "new_columns"
        ),
        expected_new_columns,
    )


def test_invalid_target_constraints_report_blocking_reason(spark):
    catalog_df = catalog(
        spark,
        column("head.id", primary="good"),
        column("head.code"),
        column("head.memo", index_names=["large"]),
        column("old.id", primary="nullable"),
        column("old.id", db_side="target", is_nullable="YES"),
        column("line.a", foreign=("fine", "head.id")),
        column("line.b", foreign=("keyless", "head.code")),
        column("line.c", foreign=("blocked_parent", "old.id")),
        column("line.d", foreign=("wider", "head.id")),
        column("line.e", foreign=("lost", "gone.id")),
        column("line.f", index_names=["unmapped"]),
    )
    default_mappings = map(
        mapping, "head.id head.code old.id line.a line.b line.c line.e".split()
    )
    custom_mappings = [mapping("head.memo", None, "CLOB"), mapping("line.d", "BIGINT")]
    mappings_df = mappings(spark, *default_mappings, *custom_mappings)
    fk_clause = "FOREIGN KEY ([a]) REFERENCES [s].[head] ([id]);"
    assert_rows_equal(
        generate_constraint_ddl(catalog_df, mappings_df).select(
            "constraint_name", "obstacle", "statement"
        ),
        [
            (
                "good",
                None,
                "ALTER TABLE [s].[head] ADD CONSTRAINT [good] PRIMARY KEY ([id]);",
            ),
            ("fine", None, f"ALTER TABLE [s].[line] ADD CONSTRAINT [fine] {fk_clause}"),
            ("large", "unindexable_type", None),
            ("nullable", "nullable_key", None),
            ("keyless", "parent_not_a_key", None),
            ("blocked_parent", "parent_not_a_key", None),
            ("wider", "type_mismatch", None),
            ("lost", "unmapped_parent", None),
            ("unmapped", "unmapped_column", None),
        ],
    )


def test_blockers_depend_on_data_types_not_just_proposed_mappings(spark):
    source_types = {
        "real": "BINARY_FLOAT",
        "sizeless": "VARCHAR2",
        "risky": "LONG",
        "accepted": "LONG",
    }
    source_types |= dict.fromkeys(["untyped", "unmapped", "strange", "narrow"], "INT")
    mappings_df = mappings(
        spark,
        *map(mapping, ["t.real", "t.sizeless", "t.accepted"]),
        mapping("t.risky", approved=None),
        mapping("t.untyped", None),
        mapping("t.strange", "mystery"),
        mapping("t.narrow", "VARCHAR(5)", "VARCHAR2(6)", approved=False),
    )
    catalog_df = catalog(
        spark,
        *[column(f"t.{name}", data_type) for name, data_type in source_types.items()],
    )
    assert dict(
        collect_rows(
            find_blocked_columns(catalog_df, mappings_df).select(
                "column_name", "blockers"
            )
        )
    ) == {
        "SIZELESS": "incomplete_metadata",
        "RISKY": "unapproved_high_risk",
        "UNTYPED": "no_target_type",
        "UNMAPPED": "unmapped",
        "STRANGE": "unsupported_type",
        "NARROW": "unapproved_narrowing",
    }


def test_unmapped_target_tables_report_reason(spark):
    row_counts = {
        "fed": 1,
        "forgotten": 2,
        "widowed": -1,
        "waiting": None,
        "renamed": 5,
    }
    target_columns = [
        column(f" {name}.a", db_side="target", table_rows=n)
        for name, n in row_counts.items()
    ]
    catalog_df = catalog(
        spark, *target_columns, *map(column, ["FED.a", "waiting.a", "renamed.a"])
    )
    mappings_df = mappings(
        spark,
        *map(mapping, ["fed.a", "widowed.a", "renamed.a"]),
        mapping("waiting.a", approved=None),
        mapping("renamed.a", target_table="elsewhere"),
    )
    expected = [
        ("FORGOTTEN", "no_mapping", 2),
        ("RENAMED", "no_mapping", 5),
        ("WIDOWED", "source_gone", None),
        ("WAITING", "not_approved", None),
    ]
    assert_rows_equal(
        find_unmapped_target_tables(mappings_df, catalog_df).drop("schema_name"),
        expected,
    )


@pytest.mark.parametrize(
    ("change", "score", "status"),
    [
        ({}, 100, "Compatible"),
        ({"is_nullable": None}, 90, "Compatible"),
        ({"data_scale": None}, 80, "Review"),
        ({"data_scale": None, "key_refs": None, "index_names": None}, 75, "Review"),
        ({"column_name": "unmapped"}, 60, "High Risk"),
    ],
)
def test_readiness_score_weights_applicable_checks(spark, change, score, status):
    key_column = column(
        "t.id", "NUMBER", "pk", data_precision=10, data_scale=0, index_names=["ix"]
    )
    scores_df = score_readiness(
        catalog(spark, key_column | change), mappings(spark, mapping("t.id"))
    )
    assert collect_rows(scores_df.select("score", "status")) == [(score, status)]


def test_builds_inventory_and_risk_rated_mappings_from_catalog(spark):
    catalog_df = catalog(
        spark,
        column("t.paid", "NUMBER", "pk", data_precision=10, index_names=["pk", "ix"]),
        column("t.head_id", "NUMBER", foreign=("fk", "head.id"), index_names=["ix"]),
    )
    assert_rows_equal(
        table_inventory(catalog_df), [("s", "t", 2, "paid", "head_id", 1, 2)]
    )
    proposed_df = propose_mappings(catalog_df).select("target_type", "risk", "approved")
    assert_rows_equal(
        proposed_df, [("BIGINT", "Low", True), ("DECIMAL(38,10)", "High", False)]
    )


def test_detects_target_column_drift_and_row_count_deltas(spark):
    catalog_df = catalog(
        spark,
        column("t.a", table_rows=7),
        column("t.a", "nvarchar", db_side="target", data_length=5, table_rows=9),
        column("t.extra", db_side="target", table_rows=9),
    )
    mappings_df = mappings(spark, mapping("t.a", "NVARCHAR(6)"), mapping("t.b"))
    expected_drift = [
        ("A", "size_differs"),
        ("B", "missing_column"),
        ("EXTRA", "extra_column"),
    ]
    assert_rows_equal(
        detect_column_drift(mappings_df, catalog_df).select("column_name", "finding"),
        expected_drift,
    )
    expected_delta = ("s", "T", "T", 7, 9, 0, "target_ahead", "Review required")
    assert_rows_equal(
        compute_row_count_deltas(catalog_df, mappings_df), [expected_delta]
    )
