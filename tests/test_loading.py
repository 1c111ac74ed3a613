from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark import TaskContext

from shiftproof.operators.mapping import ColumnMapping
from shiftproof.plans.batch import Batch
from shiftproof.plans.loading import (
    LoadFailed,
    summarize_error,
    read_load_reports,
    load_table,
)
from shiftproof.plans.spec import LoadMode, TablePlan
from shiftproof.plans.watermarks import bootstrap_watermark
from shiftproof.sources.file_table import FileTable
from tests.support import assert_rows_equal, collect_rows, table

SOURCE = "id bigint, amount string, scn bigint, arrival int"
TARGET_SCHEMA = "id bigint, amount decimal(4,2), batch int"
PLAN = TablePlan(
    name="payments",
    source="source_payments",
    columns=[ColumnMapping("id"), ColumnMapping("amount", data_type="decimal(4,2)")],
    keys=["id"],
    mark_column="scn",
    arrival_order=["arrival"],
)


@pytest.fixture
def target(spark, warehouse):
    payments = warehouse.table(PLAN.name)
    payments.replace(
        table(spark, TARGET_SCHEMA, [(1, Decimal(1), 7), (2, Decimal(2), 7)])
    )
    return payments


def get_load_counts(result):
    return (
        result.rows_written,
        result.rows_updated,
        result.duplicates_skipped,
        result.failed_rows,
    )


def test_default_mode_appends_first_row_per_new_key(spark, warehouse, target):
    rows = [(1, "9", 1, 1), (3, "4", 1, 3), (3, "3", 2, 2), (3, "bad", 1, 1)]
    result = load_table(warehouse, PLAN, table(spark, SOURCE, rows))

    assert_rows_equal(target.read(), [(1, 1, 7), (2, 2, 7), (3, 3, None)])
    assert (result.status, get_load_counts(result)) == ("PARTIAL", (1, 0, 2, 1))
    assert get_load_counts(load_table(warehouse, PLAN, table(spark, SOURCE, rows))) == (
        0,
        0,
        3,
        1,
    )


@pytest.mark.parametrize("mode", list(LoadMode))
def test_load_is_idempotent(spark, warehouse, target, mode):
    source_df = table(
        spark, SOURCE, [(2, "5.005", 1, 1), (3, None, 2, 2), (4, "100", 3, 3)]
    )
    first_run = load_table(warehouse, PLAN, source_df, mode)
    expected = collect_rows(target.read())
    load_table(warehouse, PLAN, source_df, mode)

    assert sum(get_load_counts(first_run)) == first_run.rows_read == 3
    assert_rows_equal(target.read(), expected)


def test_incremental_load_applies_update_skipped_by_append(spark, warehouse, target):
    source_df = table(spark, SOURCE, [(1, "9", 5, 1)])
    for mode in (LoadMode.APPEND, LoadMode.INCREMENTAL):
        load_table(warehouse, PLAN, source_df, mode)
    assert_rows_equal(target.read(), [(1, 9, 7), (2, 2, 7)])


def test_upsert_fails_on_duplicate_keys_and_records_error(spark, warehouse, target):
    source_df = table(spark, SOURCE, [(5, "1", 1, 1), (5, "2", 2, 2)])
    with pytest.raises(LoadFailed, match="repeat a key"):
        load_table(warehouse, PLAN, source_df, "upsert")

    state = warehouse.control.state(PLAN.name)
    assert state.last_status == "FAILED" and "repeat a key" in state.last_error
    assert target.read().count() == 2


def test_empty_source_skips_full_load_but_not_truncate_reload(spark, warehouse, target):
    empty_df = table(spark, SOURCE, [])
    skipped = load_table(warehouse, PLAN, empty_df, LoadMode.FULL)
    truncated = load_table(warehouse, PLAN, empty_df, LoadMode.TRUNCATE_RELOAD)

    assert (skipped.outcome, skipped.target_rows) == ("Skipped_EmptySource", 2)
    assert (truncated.outcome, truncated.target_rows, truncated.counts_match) == (
        "Succeeded",
        0,
        True,
    )


def test_quarantine_retains_full_source_rows_for_each_run(spark, warehouse):
    source_df = table(spark, SOURCE, [(1, "1", 1, 1), (None, " 1e9", 2, 2)])
    for _ in range(2):
        load_table(warehouse, PLAN, source_df, LoadMode.UPSERT)

    quarantined_df = warehouse.quarantined(PLAN.name)
    assert_rows_equal(
        quarantined_df.drop("run_time"),
        [(None, " 1e9", 2, 2, "id,amount", "payments")] * 2,
    )
    assert quarantined_df.select("run_time").distinct().count() == 2


def test_watermark_advances_past_rejected_rows_and_rerun_reads_nothing(
    spark, warehouse, target
):
    warehouse.control.update(PLAN.name, last_mark="10")
    rows = [(1, "8", 10, 1), (2, "5", 11, 2), (2, "6", 11, 3), (2, "bad", 12, 4)]
    first_run = load_table(
        warehouse, PLAN, table(spark, SOURCE, rows), LoadMode.INCREMENTAL
    )
    rerun = load_table(
        warehouse, PLAN, table(spark, SOURCE, rows), LoadMode.INCREMENTAL
    )

    assert_rows_equal(target.read(), [(1, 1, 7), (2, 6, 7)])
    assert get_load_counts(first_run) == (0, 1, 1, 1)
    assert (rerun.outcome, rerun.rows_read) == ("Skipped_NoDeltaRows", 0)
    watermarks_df = read_load_reports(warehouse).select("previous_mark", "new_mark")
    assert_rows_equal(watermarks_df, [("10", "12"), ("12", "12")])
    assert_rows_equal(
        warehouse.control.read().select("table_name", "last_mark"), [("payments", "12")]
    )


@pytest.mark.parametrize(
    "stop", ["before the target is written", "after the target is written"]
)
def test_restart_after_crash_loads_rows_exactly_once(
    spark, warehouse, target, monkeypatch, stop
):
    warehouse.control.update(PLAN.name, last_mark="0")
    keyless_plan = replace(PLAN, keys=[])
    source_df = table(spark, SOURCE, [(3, "3", 1, 1), (4, "bad", 2, 2)])
    original_append = FileTable.append

    def simulate_crash(self, *args, **kwargs):
        if stop.startswith("after"):
            original_append(self, *args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileTable, "append", simulate_crash)
        load_table(warehouse, keyless_plan, source_df, LoadMode.INCREMENTAL_APPEND)
    assert warehouse.control.state(PLAN.name).last_mark == "0"
    load_table(warehouse, keyless_plan, source_df, LoadMode.INCREMENTAL_APPEND)

    assert_rows_equal(target.read(), [(1, 1, 7), (2, 2, 7), (3, 3, None)])
    assert_rows_equal(warehouse.quarantined(PLAN.name).select("id"), [(4,)])
    assert warehouse.control.state(PLAN.name).last_mark == "2"


@pytest.mark.parametrize("mode", [LoadMode.APPEND, LoadMode.FULL, LoadMode.INCREMENTAL])
def test_task_retries_do_not_affect_rows_or_counts(spark, warehouse, tmp_path, mode):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rows = [(i % 40, str(i), i, i) for i in range(120)]
    table(spark, SOURCE, rows).repartition(2).write.parquet(str(tmp_path / "source"))
    stable_df = spark.read.parquet(str(tmp_path / "source"))
    sources = {
        "steady": stable_df,
        "shaky": stable_df.mapInArrow(fail_first_attempt, SOURCE),
    }

    results = []
    for name, source_df in sources.items():
        warehouse.table(name).replace(
            table(spark, TARGET_SCHEMA, [(1, Decimal(1), 7)] * 9)
        )
        results.append(
            get_load_counts(
                load_table(warehouse, replace(PLAN, name=name), source_df, mode)
            )
        )

    assert results[0] == results[1]
    assert_rows_equal(
        warehouse.table("shaky").read(), collect_rows(warehouse.table("steady").read())
    )
    assert warehouse.quarantined("shaky").count() == 20


def test_summarize_error_redacts_password():
    # The URL and password are dummy values.
    error = ConnectionError(
        "Cannot reach jdbc:example://host;Password=hunter2;user=ann"
    )
    assert summarize_error(error).endswith("host;Password=***;user=ann")


def test_load_reports_schema_changes(spark, warehouse):
    source_df = table(spark, SOURCE, [(1, "1", 1, 1)])
    extended_plan = replace(PLAN, columns=[*PLAN.columns, ColumnMapping("scn")])
    uppercase_plan = replace(
        PLAN, columns=[*PLAN.columns, ColumnMapping("scn", target="SCN")]
    )
    results = [
        load_table(warehouse, plan, source_df)
        for plan in (PLAN, extended_plan, uppercase_plan)
    ]

    changes = [(result.ddl_action, list(result.added_columns)) for result in results]
    assert changes == [
        ("create", ["id", "amount"]),
        ("alter", ["scn"]),
        ("no_change", []),
    ]


def test_unapproved_key_mapping_fails_before_writing(spark, warehouse):
    plan = replace(
        PLAN, columns=[ColumnMapping("id", approved=False), ColumnMapping("amount")]
    )
    with pytest.raises(LoadFailed, match="no approved mapping"):
        load_table(warehouse, plan, table(spark, SOURCE, [(1, "1", 1, 1)]))
    assert not warehouse.table(PLAN.name).exists()


@pytest.mark.parametrize("mode", [LoadMode.APPEND, LoadMode.INCREMENTAL])
def test_column_names_support_spaces_and_special_characters(spark, warehouse, mode):
    source_df = table(
        spark, "`the key#` int, `a.b` string, scn int", [(1, "x", 1), (1, "x", 2)]
    )
    columns = [
        ColumnMapping("THE KEY#"),
        ColumnMapping("a.b", target="a b", max_length=1),
    ]
    plan = TablePlan("odd", "odd", columns, keys=["the key#"], mark_column="scn")
    load_table(warehouse, plan, source_df, mode)
    assert_rows_equal(warehouse.table("odd").read(), [(1, "x")])


def test_bootstrapped_watermark_is_stored_with_warning(
    spark, warehouse, target, caplog
):
    source_df = table(spark, SOURCE, [(9, "1", 41, 1)])
    first_run = bootstrap_watermark(warehouse.control, PLAN, source_df, target.read())
    rerun = bootstrap_watermark(warehouse.control, PLAN, source_df, target.read())

    assert (first_run.mark, first_run.bootstrapped, rerun.bootstrapped) == (
        "41",
        True,
        False,
    )
    assert "no watermark" in caplog.text
    assert load_table(warehouse, PLAN, source_df, LoadMode.INCREMENTAL).rows_read == 0


def test_rows_arriving_during_incremental_load_are_deferred_to_next_run(
    spark, warehouse, monkeypatch
):
    keyless_plan = replace(PLAN, keys=[])
    screen = Batch.screen
    source_df = table(spark, SOURCE, [(1, "1", 1, 1), (2, "2", 2, 2), (3, "bad", 2, 3)])
    with monkeypatch.context() as patch:
        patch.setattr(
            Batch,
            "screen",
            lambda df, *args, **kwargs: screen(df.filter("scn < 2"), *args, **kwargs),
        )
        first_run = load_table(
            warehouse, keyless_plan, source_df, LoadMode.INCREMENTAL_APPEND
        )
    second_run = load_table(
        warehouse, keyless_plan, source_df, LoadMode.INCREMENTAL_APPEND
    )

    assert (get_load_counts(first_run), get_load_counts(second_run)) == (
        (1, 0, 0, 0),
        (1, 0, 0, 1),
    )
    assert_rows_equal(warehouse.table(PLAN.name).read(), [(1, 1), (2, 2)])
