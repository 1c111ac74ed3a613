"""Analysis of historical run reports: statuses, verdicts, throughput and retries.

A check passes only if its status is exactly 'PASS'. Any other value, including null, is a failure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import (
    FAIL,
    PASS,
    any_of,
    first_matching_label,
    holds,
    null_to_zero,
    pass_or_fail,
)
from shiftproof.functions.text import normalize_identifier
from shiftproof.operators import check_names
from shiftproof.operators.keyed import last_per_key, lookup
from shiftproof.operators.shapes import union_all

RUN_REPORT_SCHEMA = """
    run_id bigint, plan_id bigint, schema_name string, load_mode string,
    started_at timestamp_ntz, completed_at timestamp_ntz,
    table_metrics array<struct<
        source_table: string, target_table: string, rows_read: bigint, rows_written: bigint,
        rows_updated: bigint, duplicates_skipped: bigint, failed_rows: bigint, max_scn: bigint,
        duration_sec: double, error_text: string>>,
    check_results array<struct<
        table_name: string, check_name: string, category: string, source_value: string,
        target_value: string, status: string>>,
    warning_texts array<string>
"""

_RUN_KEY = ["run_id", "schema_name", "started_at"]
_RUN_TABLE_KEY = ["run_id", "table_name"]
_COUNTERS = [
    "rows_read",
    "rows_written",
    "rows_updated",
    "duplicates_skipped",
    "failed_rows",
]
_MIN_DURATION_SEC = 0.001
_MATRIX_COLUMNS = {
    "row_count": check_names.ROW_COUNT,
    "null_pk": check_names.NULL_KEY,
    "duplicate_pk": check_names.DUPLICATE_KEY,
    "checksum": check_names.CHECKSUM,
    "null_count": check_names.NULL_COUNT,
    "column_count": check_names.NON_NULL_COUNT,
    "distinct_values": check_names.DISTINCT_VALUES,
    "min_value": check_names.MIN,
    "max_value": check_names.MAX,
    "sum_value": check_names.SUM,
    "max_length": check_names.MAX_LENGTH,
}


def explode_report_entries(
    reports_df: DataFrame, array_column: str, *run_columns: str
) -> DataFrame:
    """Explode a report array into one row per entry, with its fields and a 1-based `entry_no`."""
    return reports_df.select(
        *run_columns, F.posexplode(array_column).alias("position", "entry")
    ).select(*run_columns, (F.col("position") + 1).alias("entry_no"), "entry.*")


def is_failed_check() -> Column:
    """Return a predicate that matches any check status other than 'PASS', including null."""
    return ~F.col("status").eqNullSafe(PASS)


def status_by_table(reports_df: DataFrame) -> DataFrame:
    """Return passed and failed check counts and the worst status per run and table."""
    aggregates = [F.count("*").alias("checks_total"), *_build_check_aggregates()]
    return _get_table_checks(reports_df).groupBy(_RUN_TABLE_KEY).agg(*aggregates)


def status_by_category(reports_df: DataFrame) -> DataFrame:
    """Return passed and failed check counts and the worst status per run, table and category."""
    category = F.coalesce("category", F.lit("other")).alias("category")
    return (
        _get_table_checks(reports_df)
        .groupBy(*_RUN_TABLE_KEY, category)
        .agg(*_build_check_aggregates())
    )


def status_by_kind(reports_df: DataFrame) -> DataFrame:
    """Pivot the worst status per run and table into one column per check kind (null if not run)."""
    kind = F.col("kind")
    conditions = {column: kind == name for column, name in _MATRIX_COLUMNS.items()}
    conditions["other_checks"] = ~holds(kind.isin(*_MATRIX_COLUMNS.values()))

    def get_worst_status(condition: Column) -> Column:
        any_failed = F.bool_or(F.when(condition, is_failed_check()))
        return first_matching_label({FAIL: any_failed, PASS: ~any_failed})

    return (
        _get_table_checks(reports_df)
        .withColumn("kind", F.trim(F.substring_index("check_name", "(", 1)))
        .groupBy(_RUN_TABLE_KEY)
        .agg(
            *[
                get_worst_status(condition).alias(column)
                for column, condition in conditions.items()
            ]
        )
    )


def compute_run_verdicts(reports_df: DataFrame, *run_columns: str) -> DataFrame:
    """Compute the row, check and table counts and the verdict for each run.

    A run with any warnings gets one additional failed check. Each report row contains all of its
    entries, so no shuffle is needed.
    """

    def sum_counter(counter: str) -> Column:
        values = F.col("table_metrics")[counter]
        zero = F.lit(0).cast("long")
        return null_to_zero(
            F.aggregate(values, zero, lambda acc, value: acc + null_to_zero(value))
        )

    def count_tables(checks: Column) -> Column:
        names = F.filter(
            F.transform(checks["table_name"], lambda name: normalize_identifier(name)),
            _is_table,
        )
        return _array_size_or_zero(F.array_distinct(names))

    checks = F.col("check_results")
    failures = F.col("failures")
    failed_count = _array_size_or_zero(failures) + (
        _array_size_or_zero(F.col("warning_texts")) > 0
    ).cast("long")
    verdicts = {
        FAIL: failed_count > 0,
        "NOT_VALIDATED": _array_size_or_zero(checks) == 0,
    }
    failed_checks = F.filter(checks, lambda check: ~check["status"].eqNullSafe(PASS))
    return reports_df.withColumn("failures", failed_checks).select(
        "run_id",
        *run_columns,
        sum_counter("rows_read").alias("rows_read"),
        (sum_counter("rows_written") + sum_counter("rows_updated")).alias(
            "rows_loaded"
        ),
        sum_counter("failed_rows").alias("rejected_rows"),
        (_array_size_or_zero(checks) - _array_size_or_zero(failures)).alias(
            "checks_passed"
        ),
        failed_count.alias("checks_failed"),
        (count_tables(checks) - count_tables(failures)).alias("tables_passed"),
        count_tables(failures).alias("tables_with_issues"),
        first_matching_label(verdicts, PASS).alias("verdict"),
    )


def summarize_table_copies(reports_df: DataFrame) -> DataFrame:
    """Return the counters, throughput and last row count check status for each table copy."""
    row_count_checks_df = (
        explode_report_entries(reports_df, "check_results", "run_id")
        .withColumn("table_name", normalize_identifier("table_name"))
        .filter(
            F.col("check_name").startswith(check_names.ROW_COUNT)
            & (F.col("table_name") != "")
        )
        .groupBy(_RUN_TABLE_KEY)
        .agg(F.max_by("status", "entry_no").alias("validation"))
    )
    duration = F.greatest(F.nanvl("duration_sec", F.lit(0.0)), F.lit(_MIN_DURATION_SEC))
    throughput = (
        null_to_zero("rows_written") + null_to_zero("rows_updated")
    ) / duration
    return (
        explode_report_entries(reports_df, "table_metrics", "run_id")
        .withColumn("table_name", normalize_identifier("source_table"))
        .transform(lookup, row_count_checks_df, _RUN_TABLE_KEY)
        .select(
            "run_id",
            "entry_no",
            "source_table",
            "target_table",
            *[null_to_zero(counter).alias(counter) for counter in _COUNTERS],
            throughput.alias("rows_per_sec"),
            "validation",
        )
    )


def find_tables_to_retry(reports_df: DataFrame) -> DataFrame:
    """Return each run's failed tables, flagging those that succeeded in a later run of the schema."""
    name = F.col("check_name")
    copies_df = explode_report_entries(reports_df, "table_metrics", *_RUN_KEY).select(
        *_RUN_KEY,
        normalize_identifier("source_table").alias("table_name"),
        F.col("error_text").isNotNull().alias("copy_failed"),
        (F.col("failed_rows") > 0).alias("rows_rejected"),
    )
    checks_df = explode_report_entries(reports_df, "check_results", *_RUN_KEY).select(
        *_RUN_KEY,
        normalize_identifier("table_name").alias("table_name"),
        (is_failed_check() & name.startswith(check_names.ROW_COUNT)).alias(
            "count_mismatch"
        ),
        (is_failed_check() & name.startswith(check_names.CHECKSUM)).alias(
            "checksum_mismatch"
        ),
    )
    failure_flags = [
        "copy_failed",
        "rows_rejected",
        "count_mismatch",
        "checksum_mismatch",
    ]
    tables_df = (
        union_all([copies_df, checks_df])
        .filter(_is_table(F.col("table_name")))
        .groupBy(*_RUN_KEY, "table_name")
        .agg(*[holds(F.bool_or(flag)).alias(flag) for flag in failure_flags])
    )
    has_failure = any_of(map(F.col, failure_flags))
    run_order = F.struct("started_at", "run_id")
    table_key = ["schema_name", "table_name"]
    successful_df = tables_df.filter(~has_failure)
    last_success_df = successful_df.groupBy(table_key).agg(
        F.max(run_order).alias("last_sound")
    )
    is_resolved = holds(F.col("last_sound") > run_order).alias("mended")
    candidates_df = lookup(tables_df.filter(has_failure), last_success_df, table_key)
    return candidates_df.select(*_RUN_TABLE_KEY, *failure_flags, is_resolved)


def get_latest_validations(reports_df: DataFrame) -> DataFrame:
    """Return the check results of each schema's latest run, ignoring runs without checks."""
    validated_df = reports_df.filter(F.array_size("check_results") > 0).select(
        *_RUN_KEY, "check_results"
    )
    latest_df = last_per_key(validated_df, ["schema_name"], ["started_at", "run_id"])
    entries_df = explode_report_entries(latest_df, "check_results", *_RUN_KEY)
    return entries_df.select(
        "run_id", "entry_no", *entries_df.drop("run_id", "entry_no").columns
    )


def _get_table_checks(reports_df: DataFrame) -> DataFrame:
    entries_df = explode_report_entries(reports_df, "check_results", "run_id")
    normalized_df = entries_df.withColumn(
        "table_name", normalize_identifier("table_name")
    )
    return normalized_df.filter(_is_table(F.col("table_name")))


def _is_table(name: Column) -> Column:
    return ~name.isin("", check_names.RUN_SCOPE)


def _build_check_aggregates() -> list[Column]:
    failed_count = F.count_if(is_failed_check())
    return [
        F.count_if(~is_failed_check()).alias("checks_passed"),
        failed_count.alias("checks_failed"),
        pass_or_fail(failed_count == 0).alias("status"),
    ]


def _array_size_or_zero(array_column: Column) -> Column:
    return null_to_zero(F.array_size(array_column)).cast("long")
