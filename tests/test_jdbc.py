"""Tests for JDBC sources and targets, using embedded Derby in the Spark JVM (no server needed)."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftproof.operators.mapping import ColumnMapping
from shiftproof.plans import loading
from shiftproof.plans.loading import load_table
from shiftproof.plans.spec import LoadMode, TablePlan
from shiftproof.plans.watermarks import filter_after_watermark
from shiftproof.retries import TransientError
from shiftproof.sources.database_table import DatabaseTable
from shiftproof.sources.interfaces import ForeignKey
from shiftproof.sources.jdbc import Database
from shiftproof.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, execute, initial_plan, collect_rows, table

ROW_SCHEMA = "id bigint, amount int"
SOURCE = "id bigint, memo string, scn bigint"
PLAN = TablePlan(
    name="payments",
    source="old_payments",
    columns=[ColumnMapping("id"), ColumnMapping("memo", max_length=3)],
    keys=["id"],
    mark_column="scn",
)


def part_sizes(rows):
    return [
        size for _, size in collect_rows(rows.groupBy(F.spark_partition_id()).count())
    ]


@pytest.fixture
def target(spark, database):
    database.insert(table(spark, ROW_SCHEMA, [(9, 9)]), "payments")
    return DatabaseTable(database, "payments", ["id"])


@pytest.fixture
def live(spark, database, tmp_path):
    return Warehouse(spark, str(tmp_path / "live"), database)


@pytest.mark.parametrize("outlier", [90_000, 2**63 - 1, -(2**62)])
def test_partitioned_read_is_balanced_despite_outliers_and_keeps_null_keys(
    spark, database, outlier
):
    rows = [(None, 0), (outlier, 0), *((key, 1) for key in range(-200, 200))]
    database.insert(table(spark, ROW_SCHEMA, rows), "payments")

    df = replace(database, least_part_rows=10, max_connections=5).read(
        "PAYMENTS", ["id"]
    )

    assert_rows_equal(df, rows)
    sizes = part_sizes(df)
    assert len(sizes) == 5 and max(sizes) < 120


@pytest.mark.parametrize("keys", [["tenant", "line"], ["code"], ["day"], ["at"], []])
def test_partitioned_read_is_balanced_for_any_key_type_or_no_key(spark, database, keys):
    def make_row(line):
        ts = datetime(2025, 1, 1) + timedelta(hours=line, microseconds=line)
        tenant = [None, 1, 1, 2][line % 4]
        return "large object", tenant, line, f"é'{line % 97} {line}", ts.date(), ts

    columns = """
        "memo" CLOB, "tenant" INT, "line" INT, "code" VARCHAR(20), "day" DATE, "at" TIMESTAMP
    """
    execute(database, f"CREATE TABLE lines ({columns})")
    schema = (
        "memo string, tenant int, line int, code string, day date, at timestamp_ntz"
    )
    database.insert(table(spark, schema, map(make_row, range(600))), "lines")

    df = replace(database, least_part_rows=10, max_connections=6).read("lines", keys)

    assert_rows_equal(df, map(make_row, range(600)))
    sizes = part_sizes(df)
    assert len(sizes) >= 5 and max(sizes) <= 150


def test_incremental_read_partitions_delta_evenly(
    spark, database, warehouse, monkeypatch
):
    database.insert(
        table(spark, SOURCE, [(key, "a", key) for key in range(1000)]), PLAN.source
    )
    warehouse.control.update(PLAN.name, last_mark="899")
    deltas = []
    monkeypatch.setattr(
        loading, "materialize", lambda delta: deltas.append(delta) or delta
    )

    source = replace(database, least_part_rows=10, max_connections=4)
    load_table(warehouse, PLAN, source, LoadMode.INCREMENTAL)

    assert list(map(part_sizes, deltas)) == [[25] * 4]


def test_read_accepts_subquery_as_table(database, target):
    query = """(SELECT "id", "amount" * 2 AS scn FROM "payments") changes"""
    assert_rows_equal(database.read(query, ["id"]), [(9, 18)])


def test_watermark_filter_is_pushed_down(spark, database):
    database.insert(table(spark, SOURCE, []), PLAN.source)
    assert "*GreaterThan(scn,7)" in initial_plan(
        filter_after_watermark(PLAN.source_in(database), "scn", "7")
    )


def test_key_discovery_follows_parent_primary_key_order(database):
    execute(
        database,
        "CREATE TABLE head (a INT, b INT, code INT NOT NULL UNIQUE, PRIMARY KEY (b, a))",
        "CREATE TABLE line (x INT, y INT, code INT REFERENCES head (code),"
        " FOREIGN KEY (y, x) REFERENCES head (b, a))",
    )
    assert database.table_names() == ["HEAD", "LINE"]
    assert (database.primary_key("head"), database.primary_key("line")) == (
        ["B", "A"],
        [],
    )
    assert database.foreign_keys("line") == [ForeignKey(["Y", "X"], "HEAD")]


@pytest.mark.parametrize("mode", list(LoadMode))
def test_database_load_matches_file_load(spark, database, live, warehouse, mode):
    existing_df = table(spark, ROW_SCHEMA, [(1, 7), (2, 7), (2, 8), (None, 7)])
    database.insert(existing_df, PLAN.name)
    warehouse.table(PLAN.name).replace(existing_df)
    changes = [(2, "é'x", 1), (3, None, 2), (4, "too long", 3), (None, "", 4)]
    database.insert(table(spark, SOURCE, changes), PLAN.source)

    results = [
        load_table(dest, PLAN, PLAN.source_in(database), mode)
        for dest in (live, warehouse)
    ]

    assert len({replace(result, run_id=0, duration_sec=0) for result in results}) == 1
    assert_rows_equal(
        database.read(PLAN.name), collect_rows(warehouse.table(PLAN.name).read())
    )
    quarantined_df = live.quarantined(PLAN.name).select("memo", "bad_columns")
    assert ("too long", "memo") in collect_rows(quarantined_df)


def test_missing_target_is_created_with_planned_column_lengths(spark, database, live):
    memo_key_plan = replace(PLAN, keys=["memo"])
    for row in [(1, "a", 1), (2, "a", 2)]:
        load_table(live, memo_key_plan, table(spark, SOURCE, [row]), LoadMode.UPSERT)

    assert_rows_equal(database.read(PLAN.name), [(2, "a")])
    with pytest.raises(Py4JJavaError, match="truncation"):
        execute(database, """INSERT INTO "payments" VALUES (3, 'too long')""")


def test_load_interrupted_after_commit_is_not_reapplied(
    spark, database, live, monkeypatch
):
    keyless_plan = replace(PLAN, keys=[])
    source_df = table(spark, SOURCE, [(1, "a", 5)])

    def simulate_crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "publish_quarantine", simulate_crash)
        load_table(live, keyless_plan, source_df, LoadMode.INCREMENTAL_APPEND)

    assert (
        load_table(live, keyless_plan, source_df, LoadMode.INCREMENTAL_APPEND).rows_read
        == 0
    )
    assert_rows_equal(database.read(PLAN.name), [(1, "a")])


def test_rows_staged_twice_by_task_retry_are_written_once(
    spark, database, target, monkeypatch
):
    original_insert = Database.insert
    retried_tables = []

    def duplicate_first_insert(self, rows, name):
        original_insert(self, rows, name)
        if not retried_tables:
            retried_tables.append(name)
            original_insert(self, rows, name)

    monkeypatch.setattr(Database, "insert", duplicate_first_insert)
    target.append(table(spark, ROW_SCHEMA, [(1, 5)]))

    assert retried_tables
    assert_rows_equal(target.read(), [(9, 9), (1, 5)])
    assert not any(name.startswith("stage") for name in database.table_names())


def test_unacknowledged_commit_is_not_reapplied(spark, target, monkeypatch):
    original_publish = DatabaseTable._publish

    def publish_then_disconnect(*args):
        original_publish(*args)
        raise TransientError("The connection dropped")

    monkeypatch.setattr(DatabaseTable, "_publish", publish_then_disconnect)
    target.append(table(spark, ROW_SCHEMA, [(1, 5)]))

    assert_rows_equal(target.read(), [(9, 9), (1, 5)])


def test_constraint_violation_preserves_existing_rows(spark, database, target):
    execute(database, 'ALTER TABLE "payments" ADD CHECK ("amount" > 0)')

    with pytest.raises(Py4JJavaError, match="check constraint"):
        target.replace(table(spark, ROW_SCHEMA, [(1, 5), (2, -5)]))

    assert_rows_equal(target.read(), [(9, 9)])


def test_sql_server_string_columns_use_nvarchar(spark):
    # Dummy URL; the test never opens a connection.
    database = Database(spark, "jdbc:sqlserver://db.example.com")
    types = [database.column_type(StringType(), length) for length in (20, 9000, None)]
    assert types == ["NVARCHAR(20)", "NVARCHAR(MAX)", "NVARCHAR(MAX)"]


def test_repr_omits_credentials(spark):
    # The URL and password are dummy values.
    database = Database(
        spark, "jdbc:example://host;password=hunter2", {"password": "hunter2"}
    )
    assert "hunter2" not in repr(DatabaseTable(database, "payments"))
