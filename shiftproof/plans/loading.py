"""Single-table loads: validate the source, write the target, and record the result."""

import logging
import re
import time
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from shiftproof.functions.text import column_named
from shiftproof.operators.merge import find_added_fields, new_rows
from shiftproof.plans.batch import Batch
from shiftproof.plans.spec import LoadMode, TablePlan
from shiftproof.plans.watermarks import filter_after_watermark, filter_up_to_watermark
from shiftproof.retries import RetryPolicy
from shiftproof.scratch import materialize
from shiftproof.sources.interfaces import CommitMetadata, Source, Target
from shiftproof.sources.warehouse import Run, Warehouse
from shiftproof.statuses import (
    BROKE_OFF,
    FAILED,
    PARTIAL,
    SKIPPED_EMPTY_SOURCE,
    SKIPPED_NO_DELTA,
    SUCCEEDED,
    SUCCESS,
)

log = logging.getLogger(__name__)

_PASSWORD_PATTERN = re.compile(r"(?i)\b(password|pwd)=[^;&\s]*")
_REPORT_KIND = "loads"
_REPORT_SCHEMA = """
    table_name string, load_mode string, run_id bigint, status string, outcome string,
    rows_read bigint, rows_written bigint, rows_updated bigint, duplicates_skipped bigint,
    failed_rows bigint, target_rows bigint, counts_match boolean, previous_mark string,
    new_mark string, ddl_action string, added_columns array<string>, duration_sec double,
    error_text string
"""


@dataclass(frozen=True)
class LoadResult:
    """Status and metrics of one load. Written, updated, skipped and failed rows sum to `rows_read`.

    `rows_written` and `target_rows` are counted from the output files. `counts_match` indicates
    whether an overwritten target has the same row count as its source; it is None in other modes.
    """

    table_name: str
    load_mode: str
    run_id: int
    status: str = SUCCESS
    outcome: str = SUCCEEDED
    rows_read: int = 0
    rows_written: int = 0
    rows_updated: int = 0
    duplicates_skipped: int = 0
    failed_rows: int = 0
    target_rows: int | None = None
    counts_match: bool | None = None
    previous_mark: str | None = None
    new_mark: str | None = None
    ddl_action: str = "no_change"
    added_columns: tuple[str, ...] = ()
    duration_sec: float = 0.0
    error_text: str | None = None


class LoadFailed(RuntimeError):
    """Raised when a load fails. Its `result` has been recorded, and the load is safe to retry."""

    def __init__(self, result: LoadResult):
        super().__init__(f"Loading {result.table_name} failed: {result.error_text}")
        self.result = result


def load_table(
    warehouse: Warehouse,
    plan: TablePlan,
    source: DataFrame | Source,
    mode: LoadMode | str = LoadMode.APPEND,
    run: Run | None = None,
) -> LoadResult:
    """Atomically load `source` into the plan's target, creating the target if it is missing.

    Invalid rows are quarantined without failing the load. They are published, and the watermark
    advances, only after the target is written; if the job stops in between, the next load completes
    both steps. `source` is scanned more than once, so unless it is file-based, the required data is
    first materialized in the shared folder. Given a folder or database `Source`, the load opens
    the plan's table itself and can use the watermark to size the read.
    """
    mode = LoadMode(mode)
    run = run or Run()
    start_time = time.perf_counter()
    try:
        result = _run_load(warehouse, plan, source, mode, run)
    except Exception as error:
        raise LoadFailed(record_failure(warehouse, plan, mode, run, error)) from error
    result = replace(result, duration_sec=time.perf_counter() - start_time)
    _record_success(warehouse, run, result)
    return result


def record_failure(
    warehouse: Warehouse, plan: TablePlan, mode: LoadMode, run: Run, error: Exception
) -> LoadResult:
    """Record a failed load in the control table and the load reports.

    Each failure increments the failed row count, so the rejected-rows check cannot pass afterwards.
    """
    result = LoadResult(
        plan.name, mode, run.id, FAILED, BROKE_OFF, error_text=summarize_error(error)
    )
    log.error("Loading %s failed: %s", plan.name, result.error_text)
    previous_state = warehouse.control.state(plan.name)
    warehouse.control.update(
        plan.name,
        last_status=FAILED,
        last_mode=previous_state.last_mode or mode,
        last_error=result.error_text,
        last_run_id=run.id,
        last_failed_rows=previous_state.last_failed_rows + 1,
    )
    warehouse.write_report(_REPORT_KIND, f"{run.stamp}-{plan.name}", [asdict(result)])
    return result


def read_load_reports(warehouse: Warehouse) -> DataFrame:
    """Return the `LoadResult` of every load into the warehouse as a DataFrame."""
    return warehouse.reports(_REPORT_KIND, _REPORT_SCHEMA)


def summarize_error(error: Exception) -> str:
    """Return the error type and message without stack trace or query plan, redacting passwords."""
    message = str(error).partition("\n\tat ")[0].partition(";\n")[0]
    message = _PASSWORD_PATTERN.sub(r"\1=***", message)
    return f"{type(error).__name__}: {' '.join(message.split())}"


def _run_load(
    warehouse: Warehouse,
    plan: TablePlan,
    source: DataFrame | Source,
    mode: LoadMode,
    run: Run,
) -> LoadResult:
    plan.require_loadable(mode)
    target = plan.target_in(warehouse)
    _finalize_pending_write(warehouse, plan.name, target)
    watermark = warehouse.control.state(plan.name).last_mark
    if not isinstance(source, DataFrame):
        source = plan.source_in(source, watermark if mode.follows_mark else None)
    if mode.follows_mark:
        source = filter_after_watermark(source, plan.mark_column, watermark)
    source = _materialize_source(source, plan)
    batch = Batch.screen(
        source, plan, by_key=not mode.replaces, keys_required=mode.merges
    )
    if mode.follows_mark:
        # Rows arriving after this point are above the new watermark and belong to the next load.
        batch = replace(
            batch,
            source=filter_up_to_watermark(
                source, plan.mark_column, batch.greatest_mark
            ),
        )
    if mode is LoadMode.UPSERT and batch.repeats:
        raise ValueError(
            f"{batch.repeats} source rows repeat a key, so the merge is ambiguous"
        )

    result = LoadResult(
        plan.name,
        mode,
        run.id,
        status=PARTIAL if batch.failed_rows else SUCCESS,
        rows_read=batch.rows_read,
        failed_rows=batch.failed_rows,
        previous_mark=watermark,
        new_mark=_next_watermark(batch, mode) or watermark,
    )
    if not batch.rows_read and (mode is LoadMode.FULL or mode.follows_mark):
        target.create(batch.accepted.schema)
        outcome = SKIPPED_NO_DELTA if mode.follows_mark else SKIPPED_EMPTY_SOURCE
        return replace(result, outcome=outcome, target_rows=target.row_counts().total)

    if batch.failed_rows:
        warehouse.draft_quarantine(plan.name, run, batch.rejected())
    result = _with_schema_change(result, target, batch)
    _write(target, batch, mode, note={"run_id": run.id, "mark": result.new_mark})
    warehouse.publish_quarantine(plan.name, run)
    return _with_counters(result, target, batch, mode)


def _next_watermark(batch: Batch, mode: LoadMode) -> str | None:
    """Return the new watermark, or None for a keyed append so that skipped updates stay pending."""
    return None if mode is LoadMode.APPEND and batch.plan.keys else batch.greatest_mark


def _materialize_source(source: DataFrame, plan: TablePlan) -> DataFrame:
    if source.inputFiles():
        return source
    projected_df = source.select(*map(column_named, plan.source_columns))
    return RetryPolicy().run(lambda: materialize(projected_df))


def _finalize_pending_write(
    warehouse: Warehouse, table_name: str, target: Target
) -> None:
    """Publish the quarantine and update the control table for a committed but unrecorded load."""
    metadata = target.note
    last_success_run_id = warehouse.control.state(table_name).last_success_run_id
    if metadata and metadata["run_id"] > (last_success_run_id or 0):
        run = Run(metadata["run_id"])
        warehouse.publish_quarantine(table_name, run)
        warehouse.control.update(
            table_name, last_mark=metadata["mark"], last_success_run_id=run.id
        )


def _write(target: Target, batch: Batch, mode: LoadMode, note: CommitMetadata) -> None:
    keys = batch.plan.keys
    if mode.replaces:
        target.replace(batch.accepted, note)
    elif mode.merges:
        target.merge(batch.newest_per_key(), keys, note, batch.kept_rows)
    elif keys and target.exists():
        inserts_df = new_rows(
            batch.earliest_per_key(), target.read(), keys, batch.kept_rows
        )
        target.append(inserts_df, note)
    else:
        target.append(batch.earliest_per_key(), note)


def _with_schema_change(result: LoadResult, target: Target, batch: Batch) -> LoadResult:
    target_schema = target.schema
    added_columns = tuple(
        field.name for field in find_added_fields(target_schema, batch.accepted.schema)
    )
    if not added_columns:
        return result
    return replace(
        result,
        ddl_action="alter" if target_schema.fields else "create",
        added_columns=added_columns,
    )


def _with_counters(
    result: LoadResult, target: Target, batch: Batch, mode: LoadMode
) -> LoadResult:
    target_rows, rows_written = target.row_counts()
    rows_updated = batch.kept_rows - rows_written if mode.merges else 0
    return replace(
        result,
        rows_written=rows_written,
        rows_updated=rows_updated,
        duplicates_skipped=batch.accepted_rows - rows_written - rows_updated,
        target_rows=target_rows,
        counts_match=target_rows == batch.rows_read if mode.replaces else None,
    )


def _record_success(warehouse: Warehouse, run: Run, result: LoadResult) -> None:
    warehouse.control.update(
        result.table_name,
        last_mark=result.new_mark,
        last_status=result.status,
        last_mode=result.load_mode,
        last_error=None,
        last_run_id=run.id,
        last_success_run_id=run.id,
        last_row_count=result.rows_written + result.rows_updated,
        last_rows_read=result.rows_read,
        last_duplicates_skipped=result.duplicates_skipped,
        last_failed_rows=result.failed_rows,
    )
    warehouse.write_report(
        _REPORT_KIND, f"{run.stamp}-{result.table_name}", [asdict(result)]
    )
    log.info("Loaded %s: %s", result.table_name, result)
