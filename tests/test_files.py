"""Tests for staging files, key-range partitioning and folder sources."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from shiftproof.plans.drafting import resolve_table_names
from shiftproof.plans.staging import load_staged_files, load_via_staging
from shiftproof.sources.folder import Folder, find_table
from shiftproof.sources.key_ranges import NULL_RANGE, copy_in_ranges
from tests.awkward_tables import TEXTS
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize("schema", ["text string", "text string, other string"])
def test_special_characters_round_trip_through_staging(spark, warehouse, schema):
    characters = [chr(code) for code in (*range(256), 0x2028, 0xFEFF, 0xFFFD, 0xFFFF)]
    texts = [
        *TEXTS,
        "text",
        "%257C",
        *characters,
        *(f"a{character}b" for character in characters),
    ]
    source_df = table(spark, schema, [(text, text) for text in texts])

    load_via_staging(warehouse, "texts", source_df)

    assert_rows_equal(warehouse.table("texts").read(), source_df.collect())


def test_data_types_round_trip_through_staging(spark, warehouse):
    schema = "a binary, b decimal(38,20), c double, d date, e timestamp_ntz, f timestamp, g boolean"
    ts = datetime(1900, 1, 2, 3, 4, 5, 678901)
    rows = [
        (
            b"\0|",
            Decimal("1e-20"),
            0.1,
            date(1, 1, 1),
            ts,
            ts.replace(tzinfo=UTC),
            True,
        ),
        (b"", Decimal(0), 1e300, date(9999, 12, 31), datetime.min, None, False),
        (None,) * 7,
    ]
    load_via_staging(warehouse, "typed", table(spark, schema, rows))
    assert_rows_equal(warehouse.table("typed").read(), rows)


def test_malformed_records_are_quarantined(warehouse, tmp_path):
    staging_dir = tmp_path / "staging"
    staging_dir.mkdir()
    # All records but the first are deliberately malformed.
    (staging_dir / "part.csv").write_text("id|name\n1|ann\nx|bob\n3\n4|a|b\n")

    schema = StructType.fromDDL("id int, name string")
    result = load_staged_files(warehouse, "people", str(staging_dir), schema)

    assert_rows_equal(warehouse.table("people").read(), [(1, "ann")])
    malformed_df = warehouse.quarantined("people").select("unparsed_record")
    assert_rows_equal(malformed_df, [("x|bob",), ("3",), ("4|a|b",)])
    assert (result.status, result.rows_read, result.failed_rows) == ("PARTIAL", 4, 3)


def test_key_ranges_can_be_read_independently(spark, tmp_path):
    min_key, max_key = -(2**63), 2**63 - 1
    keys = [min_key, min_key + 9, min_key + 10, None, None, max_key]
    df = table(spark, "id bigint", zip(keys))
    copy = copy_in_ranges(df, str(tmp_path / "copy"), "id", width=10)

    assert_rows_equal(copy.read_range(0), [(min_key,), (min_key + 9,)])
    assert_rows_equal(copy.read_range(1), [(min_key + 10,)])
    assert_rows_equal(copy.read_range(NULL_RANGE), [(None,), (None,)])
    assert_rows_equal(copy.read_range((max_key - min_key) // 10), [(max_key,)])
    assert copy.ranges().count() == 4


def test_partition_directory_count_is_bounded_for_sparse_keys(spark, tmp_path):
    df = spark.range(5_000).selectExpr("xxhash64(id) AS id")
    copy = copy_in_ranges(df, str(tmp_path / "copy"), "id")

    assert copy.ranges().count() == 5_000
    assert len(list((tmp_path / "copy").glob("from_range=*"))) <= 64


def test_table_name_resolution_is_case_insensitive(spark, sample_tables):
    requested = ["REGION", "Nation", "nope"]
    assert resolve_table_names(Folder(spark, sample_tables), requested) == [
        "nation",
        "region",
    ]
    assert find_table(spark, sample_tables, "nope") is None
