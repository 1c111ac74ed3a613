from decimal import Decimal

import pytest

from shiftproof.operators.type_fit import narrowest_types, numeric_fit, type_risks
from tests.support import assert_rows_equal, table


def text_columns(spark, columns):
    return table(
        spark, ", ".join(f"{name} string" for name in columns), zip(*columns.values())
    )


def test_infers_narrowest_type_from_values(spark):
    cases = {
        "blank": ([None, " "], "NVARCHAR(1)"),
        "code": (["007", "12"], "NVARCHAR(3)"),
        "essay": (["é" * 4001, "1"], "NVARCHAR(MAX)"),
        "flag": (["0", " 1 "], "BIT"),
        "small": (["-9999", "1.000"], "SMALLINT"),
        "medium": (["10000", None], "INT"),
        "large": (["9" * 18, "1"], "BIGINT"),
        "larger": (["9" * 19, "1"], "DECIMAL(19,0)"),
        "price": (["123.4", "0.560"], "DECIMAL(5,2)"),
        "endless": (["9" * 38, "0.5"], "NVARCHAR(38)"),
    }
    df = text_columns(spark, {name: values for name, (values, _) in cases.items()})
    proposed_df = narrowest_types(df, list(cases)).select(
        "column_name", "proposed_type"
    )
    assert_rows_equal(
        proposed_df, [(name, expected) for name, (_, expected) in cases.items()]
    )


def test_checks_overflow_before_rounding(spark):
    amounts = [None, *map(Decimal, ["99.99", "-99.991", "100", "0.010"])]
    df = table(spark, "amount decimal(6,3)", zip(amounts))
    assert_rows_equal(
        numeric_fit(df, {"amount": (4, 2)}), [("amount", 4, 2, 4, 2, 1, "FAIL")]
    )


def test_type_risk_reflects_most_severe_conversion_issue(spark):
    columns = {
        "points": ["1e3", "32768"],
        "note": ["abc  ", "abcd"],
        "price": ["1.005", "1.500"],
        "age": [" 255 ", ""],
    }
    types = {
        "points": "SMALLINT",
        "note": "NVARCHAR(3)",
        "price": "DECIMAL(5,2)",
        "age": "TINYINT",
    }
    assert_rows_equal(
        type_risks(text_columns(spark, columns), types).drop("target_type"),
        [
            ("points", 1, 1, 0, "High", "unconvertible"),
            ("note", 0, 1, 0, "High", "oversize"),
            ("price", 0, 0, 1, "Medium", "rounded"),
            ("age", 0, 0, 0, "Low", "fits"),
        ],
    )


def test_rejects_unsupported_target_type(spark):
    with pytest.raises(ValueError, match="GEOMETRY"):
        type_risks(text_columns(spark, {"shape": []}), {"shape": "GEOMETRY"})
