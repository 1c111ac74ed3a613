"""Migration readiness checks, duration estimates and progress reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.declared_types import (
    base_type,
    conversion_risk,
    propagates_length,
)
from shiftproof.functions.logic import (
    FAIL,
    PASS,
    concat_matching_labels,
    lookup_by_threshold,
    first_matching_label,
    holds,
    null_to_zero,
)
from shiftproof.functions.target_types import creatable_type
from shiftproof.functions.text import normalize_identifier, trim_to_null
from shiftproof.operators.catalog import (
    COLUMN_KEY,
    normalize_source_columns,
    get_latest_mappings,
    filter_source_entries,
)
from shiftproof.operators.keyed import lookup
from shiftproof.operators.load_history import fit_copy_duration_models
from shiftproof.operators.mapping_review import SOURCE_COLUMN_KEY, with_narrowing_issues
from shiftproof.operators.run_reports import compute_run_verdicts
from shiftproof.operators.shapes import union_all

_TABLE_KEY = ["schema_name", "table_name"]

# Table copy settings, keyed by the minimum row count at which each applies.
_BATCH_SIZES = {10**7: 100_000, 10**6: 50_000, 10**5: 10_000, 10**4: 5_000, 0: 1_000}
_CONNECTIONS = {10**7: 32, 10**6: 16, 10**5: 8, 10**4: 4, 0: 2}
_INDEX_STRATEGIES = {10**7: "disable_and_rebuild", 10**6: "defer_secondary", 0: "keep"}


def find_blocked_columns(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the source columns that need review before their table is migrated, with reasons.

    A column is high risk if either the proposed mapping or the source type's rules rate it so.
    Approval clears high-risk and narrowing blockers, but not incomplete metadata or a missing or
    unsupported target type.
    """
    review_cols = ["mapping_id", "source_type", "target_type", "risk", "approved"]
    is_pending = ~holds(F.col("approved"))
    mapping_flags = get_latest_mappings(
        with_narrowing_issues(mappings.select(*SOURCE_COLUMN_KEY, *review_cols)),
        pending=is_pending,
        rated_high=normalize_identifier("risk") == "HIGH",
        untyped=trim_to_null("target_type").isNull(),
        unsupported=creatable_type(F.col("source_type"), F.col("target_type")).isNull(),
        narrows=is_pending & (F.col("recommendation") == "reject"),
    )
    source_base_type = base_type("data_type")
    length = F.col("data_length")
    is_missing_length = propagates_length(source_base_type) & length.isNull()
    is_high_risk = (
        conversion_risk(source_base_type, length, F.col("data_precision")) == "High"
    )
    blockers = {
        "incomplete_metadata": is_missing_length | F.col("is_nullable").isNull(),
        "unmapped": F.col("mapping_id").isNull(),
        "no_target_type": F.col("untyped"),
        "unsupported_type": F.col("unsupported"),
        "unapproved_high_risk": F.col("pending") & (F.col("rated_high") | is_high_risk),
        "unapproved_narrowing": F.col("narrows"),
    }
    return (
        lookup(normalize_source_columns(catalog), mapping_flags, COLUMN_KEY)
        .select(
            "entry_id",
            *COLUMN_KEY,
            "mapping_id",
            concat_matching_labels(blockers).alias("blockers"),
        )
        .filter(F.col("blockers") != "")
    )


def recommend_copy_settings(
    catalog: DataFrame, reports: DataFrame, load_mode: str
) -> DataFrame:
    """Recommend copy settings by source table size and estimate the duration from past runs.

    All values are null if the row count is unknown. The estimate is also null with too few runs.
    """
    model = fit_copy_duration_models(reports.filter(F.col("load_mode") == load_mode))
    coefficients = model.select(F.struct("fixed_sec", "sec_per_row")).scalar()
    max_row_count = F.max("table_rows")
    row_count = F.col("table_rows")
    estimated_sec = coefficients["fixed_sec"] + coefficients["sec_per_row"] * row_count
    return (
        normalize_source_columns(catalog)
        .groupBy(_TABLE_KEY)
        .agg(F.when(max_row_count >= 0, max_row_count).alias("table_rows"))
        .withColumns(
            {
                "batch_size": lookup_by_threshold(row_count, _BATCH_SIZES),
                "connections": lookup_by_threshold(row_count, _CONNECTIONS),
                "index_strategy": lookup_by_threshold(row_count, _INDEX_STRATEGIES),
                "estimated_sec": F.when(estimated_sec < 0, 0.0).otherwise(
                    estimated_sec
                ),
            }
        )
    )


def build_progress_report(
    mappings: DataFrame, objects: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the mapping, approval and deployment counts and latest run status per schema."""
    object_counts = (
        filter_source_entries(objects)
        .groupBy("schema_name")
        .agg(
            F.count("*").alias("code_objects"),
            F.count_if("approved").alias("approved_objects"),
            F.count_if(F.col("deploy_status") == "deployed").alias("deployed_objects"),
        )
    )
    counts = union_all([_count_mappings_by_table(mappings), object_counts])
    runs = compute_run_verdicts(reports, "schema_name", "started_at").select(
        "schema_name", F.struct("started_at", "run_id", "verdict").alias("run")
    )
    latest_run = F.max("run")
    status_conditions = {
        "IN_PROGRESS": latest_run.isNull(),
        "COMPLETE": latest_run["verdict"] == PASS,
        "VALIDATION_FAILED": latest_run["verdict"] == FAIL,
    }
    return (
        union_all([counts, runs])
        .groupBy("schema_name")
        .agg(
            *[
                null_to_zero(F.sum(name)).alias(name)
                for name in counts.drop(*_TABLE_KEY).columns
            ],
            latest_run["run_id"].alias("latest_run_id"),
            first_matching_label(status_conditions, "AWAITING_VALIDATION").alias(
                "status"
            ),
        )
    )


def _count_mappings_by_table(mappings: DataFrame) -> DataFrame:
    """Return one row of additive counts per mapped table."""
    approved, risk = F.col("approved"), F.col("risk")
    return (
        get_latest_mappings(
            mappings, approved=holds(approved), risk=normalize_identifier(risk)
        )
        .groupBy(_TABLE_KEY)
        .agg(
            F.lit(1).alias("mapped_tables"),
            F.count_if(approved).alias("approved_columns"),
            F.count_if(~approved).alias("pending_columns"),
            F.count_if(risk == "HIGH").alias("high_risk_columns"),
            F.count_if(risk == "MEDIUM").alias("medium_risk_columns"),
        )
    )
