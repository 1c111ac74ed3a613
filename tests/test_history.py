from datetime import datetime

from shiftproof.operators.run_reports import RUN_REPORT_SCHEMA, get_latest_validations
from shiftproof.plans.history import rebuild_control_table, store_check_results
from shiftproof.plans.watermarks import replay_daily_loads
from shiftproof.sources.folder import read_table
from tests.support import assert_rows_equal, collect_rows, table


def report(run_id, *check_names):
    checks = [{"check_name": name} for name in check_names]
    started_at = datetime(2025, 3, run_id)
    return {
        "run_id": run_id,
        "schema_name": "s",
        "started_at": started_at,
        "check_results": checks,
    }


def test_store_check_results_overwrites_only_matching_run(spark, warehouse):
    def store_and_get_latest(*reports):
        results_table = store_check_results(
            warehouse, table(spark, RUN_REPORT_SCHEMA, reports)
        )
        return get_latest_validations(results_table.read()).select(
            "run_id", "check_name"
        )

    assert_rows_equal(
        store_and_get_latest(report(1, "a"), report(2, "b", "c")), [(2, "b"), (2, "c")]
    )
    assert_rows_equal(store_and_get_latest(report(2, "d")), [(2, "d")])
    assert_rows_equal(store_and_get_latest(report(2)), [(1, "a")])


def test_rebuild_control_table_is_idempotent(spark, warehouse, awkward_tables):
    reports_df = read_table(spark, awkward_tables, "run_reports")
    expected = collect_rows(rebuild_control_table(warehouse, reports_df).read())
    assert_rows_equal(rebuild_control_table(warehouse, reports_df).read(), expected)


def test_daily_replay_partitions_deltas_by_run_date_and_stores_watermark(
    spark, warehouse
):
    day1, day2, day3 = (datetime(2025, 3, day) for day in (1, 2, 3))
    rows = [(day1, day1), (day1, day2), (day2, day3)]
    changes_df = table(spark, "changed timestamp_ntz, landed timestamp_ntz", rows)

    runs_df = replay_daily_loads(warehouse, "t", changes_df, "changed", "landed")

    assert_rows_equal(
        runs_df.select("delta_rows", "missed_rows"), [(1, 0), (0, 1), (1, 0)]
    )
    deltas_dir = warehouse.root / "deltas/t"
    assert (deltas_dir / deltas_dir.names()[0]).names() == [
        "run_date=2025-03-01",
        "run_date=2025-03-03",
    ]
    assert warehouse.control.state("t").last_mark == "2025-03-02 00:00:00"
