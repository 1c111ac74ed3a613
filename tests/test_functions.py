import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import DataType, StringType, TimestampType

from shiftproof.functions.canonical import to_canonical_text
from shiftproof.functions.cleaning import (
    exact_number_text,
    interval_text,
    oversize_number,
)
from shiftproof.functions.code_text import normalised_code
from shiftproof.functions.conversion import convert, date_problem
from shiftproof.functions.json_text import is_json_document
from shiftproof.functions.naming import pascal_case, snake_case
from shiftproof.functions.numbers import sum_of_longs
from shiftproof.functions.scores import score_band, normalize_score
from shiftproof.functions.times import as_instant, as_utc_time, epoch_seconds
from tests.support import evaluate, table


def assert_maps(spark, function, data_type, cases):
    assert dict(zip(cases, evaluate(spark, function, data_type, list(cases)))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "decimal(18,4)",
            {Decimal(1200): "1200", Decimal("-0.5"): "-0.5", Decimal(0): "0"},
        ),
        ("decimal(38,20)", {Decimal("1e-9"): "0.000000001", Decimal(0): "0"}),
        (
            "double",
            {1200.0: "1200", -0.5: "-0.5", 1e10: "10000000000", 1e-5: "0.00001"},
        ),
        (
            "string",
            {
                "+007.50 ": "7.5",
                "-0.0": "0",
                " 7.0": " 7.0",
                "7.0\n": "7.0\n",
                "a ": "a",
            },
        ),
        ("date", {date(2025, 1, 2): "2025-01-02 00:00:00.000000"}),
        (
            "timestamp_ntz",
            {datetime(25, 1, 2, 3, 4, 5, 600): "0025-01-02 03:04:05.000600"},
        ),
        ("binary", {b"\x00\xff": "00ff", None: None}),
    ],
)
def test_canonical_text(spark, configure, ansi, data_type, cases):
    configure({"spark.sql.ansi.enabled": ansi})
    parsed_type = DataType.fromDDL(data_type)
    assert_maps(
        spark, lambda value: to_canonical_text(value, parsed_type), data_type, cases
    )


@pytest.mark.parametrize(
    ("target_type", "cases"),
    [
        ("int", {" +007 ": 7, "2147483648": None, "1.0": None, "1\n": None}),
        (
            "decimal(4,2)",
            {"-0.005": Decimal("-0.01"), "99.995": None, "1e1": None, ".5": None},
        ),
        ("boolean", {"1": True, " 0": False, "true": None}),
        ("date", {"2024-02-29": date(2024, 2, 29), "2024": None, "0000-01-01": None}),
        (
            "timestamp_ntz",
            {"2024-02-29T01:02:03": datetime(2024, 2, 29, 1, 2, 3), "now": None},
        ),
    ],
)
def test_string_conversion_is_strict(spark, target_type, cases):
    parsed_type = DataType.fromDDL(target_type)
    assert_maps(
        spark, lambda text: convert(text, StringType(), parsed_type), "string", cases
    )


@pytest.mark.parametrize(
    "values", [[2**63 - 1] * 5, [-(2**63)] * 5, [-1, 0, 65_536, None], []]
)
def test_sum_of_longs_does_not_overflow(spark, values):
    df = table(spark, "value bigint", zip(values))
    expected = sum(filter(None, values)) if values else None
    assert df.agg(sum_of_longs(df.value)).first()[0] == expected


def test_date_problem_classifies_invalid_dates(spark):
    cases = {
        "0001-01-01": None,
        " 9999-12-31 ": None,
        "02024-02-29": None,
        " ": None,
        "2024-2-29": "malformed",
        "0000-01-01": "before_range",
        "-2024-01-01": "before_range",
        "9" * 30 + "-01-01": "after_range",
        "1900-02-29": "no_such_day",
    }
    assert_maps(spark, date_problem, "string", cases)


def test_intervals_are_formatted_with_sign(spark):
    cases = {131_445: "+1 12:30:45", -7: "-0 00:00:07", 0: "+0 00:00:00", None: None}
    assert_maps(spark, interval_text, "bigint", cases)


def test_only_numbers_beyond_38_digits_become_doubles(spark):
    tiny = "0." + "0" * 60 + "30"
    oversized = "1" * 39
    overflowing = "9" * 400
    assert_maps(
        spark, exact_number_text, "string", {tiny: tiny, oversized: None, " 1": None}
    )
    assert_maps(
        spark,
        oversize_number,
        "string",
        {tiny: None, oversized: float(oversized), overflowing: None},
    )


def test_snake_case_and_pascal_case_conversion(spark):
    assert_maps(
        spark, snake_case, "string", {"fooXMLData": "foo_xmldata", "_a1B  c": "a1_b_c"}
    )
    assert_maps(
        spark, pascal_case, "string", {"ORDER_line no": "OrderLineNo", "éÉ": "Éé"}
    )


def test_scores_are_banded_without_rounding(spark):
    cases = {
        "0.95": "direct",
        "9.5": "direct",
        "95": "direct",
        "1": "direct",
        "1." + "0" * 40 + "1": "manual",
        "0.94" + "9" * 40: "good",
    }
    assert_maps(spark, lambda text: score_band(normalize_score(text)), "string", cases)


def test_code_normalization_removes_cosmetic_differences(spark):
    cases = {
        "create or\nalter proc [dbo].[p] -- new\nas /* a\nb */ x": "CREATE PROCEDURE P AS X",
        "alter procs mydbo.p": "ALTER PROCS MYDBO.P",
        "a//**/b/*/c*/d/*e": "A/ B D/*E",
    }
    assert_maps(spark, normalised_code, "string", cases)


def test_json_validation_matches_strict_parser(spark):
    def is_document(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), (dict, list))
        except ValueError:
            return False

    # Fuzz valid documents by mutating each at one random position.
    rng, texts = random.Random(5), set()
    tokens = ["", *"{}[]:,\"' \n\\0-.e", "null", "NaN", '"end"']
    for _ in range(3000):
        text = rng.choice(
            ['{"a": [1, -2.5e3, "x\\n"], "a": {"b": true}}', "[[], {}]", "[0]"]
        )
        pos = rng.randint(0, len(text))
        texts.add(text[:pos] + rng.choice(tokens) + text[pos + rng.randint(0, 1) :])
    texts.update(map("".join, product(["[", "]", "{", "}", ",", '"":', "1"], repeat=5)))
    assert_maps(
        spark, is_json_document, "string", {text: is_document(text) for text in texts}
    )


def test_json_validation_has_no_limit_on_depth_or_digits(spark):
    nested = '[{"a":' * 5000 + "1" + "}]" * 5000
    cases = {
        nested: True,
        nested[:-1]: False,
        nested[:-2] + "]}": False,
        f'{{"a": {"9" * 1200}}}': True,
    }
    assert_maps(spark, is_json_document, "string", cases)


def test_timestamp_conversions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 5)
    seconds = Decimal(int(dst_gap_ts.replace(tzinfo=UTC).timestamp())) + Decimal(
        "0.000005"
    )

    def round_trip(value):
        return as_utc_time(as_instant(value), TimestampType())

    assert_maps(spark, epoch_seconds, "timestamp_ntz", {dst_gap_ts: seconds})
    assert_maps(spark, round_trip, "timestamp_ntz", {dst_gap_ts: dst_gap_ts})
