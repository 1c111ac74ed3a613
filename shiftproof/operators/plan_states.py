"""Reconstruct and validate the lifecycle of migration plans from their audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import all_not_null, any_of, first_matching_label, holds
from shiftproof.functions.text import normalize_identifier
from shiftproof.functions.times import epoch_seconds
from shiftproof.operators.ordering import with_previous
from shiftproof.operators.service_log import JOB_RUNS, WEEK
from shiftproof.statuses import BROKE_OFF, SUCCEEDED

INITIAL_STATE = "DRAFT"
# Maps each plan state to its allowed next states.
ALLOWED_TRANSITIONS = {
    "DRAFT": ["ANALYZING"],
    "ANALYZING": ["AWAITING_APPROVAL", "DRAFT"],
    "AWAITING_APPROVAL": ["APPROVED", "DRAFT", "AWAITING_APPROVAL"],
    "APPROVED": ["DRY_RUN", "CANCELLED"],
    "DRY_RUN": ["READY_FOR_EXECUTION", "APPROVED"],
    "READY_FOR_EXECUTION": ["RUNNING", "CANCELLED"],
    "RUNNING": ["COMPLETED", "FAILED", "CANCELLED"],
    "COMPLETED": ["VALIDATION_FAILED"],
    "FAILED": ["DRAFT", "APPROVED"],
    "CANCELLED": ["DRAFT"],
    "VALIDATION_FAILED": ["RUNNING", "DRAFT", "CANCELLED", "COMPLETED"],
}


def transitions(audit_log: DataFrame) -> DataFrame:
    """Return the audit events in which a plan entered a `state`."""
    is_complete = all_not_null(["plan_id", "new_status"])
    is_transition = (F.col("action_name") == "STATUS_TRANSITION") & is_complete
    state = normalize_identifier("new_status").alias("state")
    return audit_log.filter(is_transition).select(
        "audit_id", "plan_id", "logged_at", "actor", state
    )


def get_current_states(audit_log: DataFrame) -> DataFrame:
    """Return each plan's latest state by event time, not arrival order. Supports streaming."""
    latest = F.max(F.struct("logged_at", "audit_id", "state", "actor"))
    return (
        transitions(audit_log)
        .groupBy("plan_id")
        .agg(
            latest["state"].alias("plan_state"),
            latest["logged_at"].alias("updated_at"),
            latest["actor"].alias("updated_by"),
            F.min("logged_at").alias("created_at"),
            F.count("*").alias("transitions"),
        )
    )


def find_invalid_transitions(audit_log: DataFrame) -> DataFrame:
    """Return the transitions that are not allowed from the plan's previous state."""
    from_state = F.col("from_state")
    to_state = F.col("state")
    rules = {None: [INITIAL_STATE], **ALLOWED_TRANSITIONS}
    is_allowed = any_of(
        from_state.eqNullSafe(state) & to_state.isin(next_states)
        for state, next_states in rules.items()
    )
    order = ["logged_at", "audit_id"]
    return (
        with_previous(
            transitions(audit_log).drop("actor"),
            ["plan_id"],
            order,
            "state",
            "from_state",
        )
        .filter(~is_allowed)
        .select(
            "audit_id", "plan_id", "logged_at", from_state, to_state.alias("to_state")
        )
    )


def summarize_approval_requests(
    audit_log: DataFrame, expiry: timedelta = WEEK
) -> DataFrame:
    """Return each approval request with its reviewer, outcome and wait time.

    A plan's consecutive AWAITING_APPROVAL events count as one request. An open request's wait is
    measured up to the latest event in the log. A request expires if its wait exceeds `expiry`.
    """
    order = ["logged_at", "audit_id"]
    events = transitions(audit_log).withColumn(
        "waits", F.col("state") == "AWAITING_APPROVAL"
    )
    request_boundaries = (
        with_previous(events, ["plan_id"], order, "waits", "waited")
        .filter(F.col("waits") != holds(F.col("waited")))
        .withColumn("step", F.struct("logged_at", "actor", "state"))
    )
    with_decisions = with_previous(
        request_boundaries, ["plan_id"], list(map(F.desc, order)), "step", "decision"
    )
    decision = F.col("decision")
    wait_seconds = F.col("wait_seconds")
    end_time = F.coalesce(
        decision["logged_at"], audit_log.agg(F.max("logged_at")).scalar()
    )
    elapsed_seconds = F.floor(
        epoch_seconds(end_time) - epoch_seconds(F.col("logged_at"))
    )
    outcome_conditions = {
        "expired": wait_seconds > expiry.total_seconds(),
        "pending": F.col("decided_at").isNull(),
        "approved": F.col("outcome") == "APPROVED",
        "rejected": F.col("outcome") == INITIAL_STATE,
    }
    requests = with_decisions.filter("waits").select(
        "audit_id",
        "plan_id",
        F.col("logged_at").alias("requested_at"),
        decision["logged_at"].alias("decided_at"),
        decision["actor"].alias("decided_by"),
        elapsed_seconds.cast("long").alias("wait_seconds"),
        decision["state"].alias("outcome"),
    )
    return requests.withColumn(
        "outcome", first_matching_label(outcome_conditions, "irregular")
    )


def find_resume_points(audit_log: DataFrame, service_log: DataFrame) -> DataFrame:
    """Return each in-progress plan with its latest job in the current state and its next step."""
    active_plans = (
        get_current_states(audit_log)
        .filter(F.col("plan_state").isin("RUNNING", "DRY_RUN"))
        .select("plan_id", "plan_state", F.col("updated_at").alias("state_since"))
    )
    latest_jobs = (
        service_log.filter(F.col("category") == JOB_RUNS)
        .groupBy("plan_id")
        .agg(F.max(F.struct("logged_at", "log_id", "status")).alias("job"))
    )
    job = F.when(F.col("job.logged_at") >= F.col("state_since"), F.col("job"))
    succeeded = job["status"] == SUCCEEDED
    next_step_conditions = {
        "start": job.isNull(),
        "validate": succeeded & (F.col("plan_state") == "RUNNING"),
        "execute": succeeded,
        "retry": job["status"].isin(BROKE_OFF, "Cancelled"),
    }
    return active_plans.join(latest_jobs, "plan_id", "left").select(
        *active_plans.columns,
        job["log_id"].alias("job_log_id"),
        job["status"].alias("job_status"),
        first_matching_label(next_step_conditions, "wait").alias("next_step"),
    )
