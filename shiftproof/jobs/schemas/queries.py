"""Jobs that plan a multi-schema migration from data dictionaries and proposed column mappings."""

from pyspark.sql import DataFrame, SparkSession

from shiftproof.functions.language_model import load_configured_model
from shiftproof.operators import (
    catalog,
    dependencies,
    mapping_review,
    oversight,
    target_schema,
)
from shiftproof.operators.constraints import generate_constraint_ddl
from shiftproof.operators.type_advice import (
    Adviser,
    recommend_types,
    make_model_adviser,
)
from shiftproof.plans.spec import LoadMode
from shiftproof.sources.folder import read_table
from shiftproof.sources.warehouse import new_warehouse


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inventory of the source tables with their keys and indexes."""
    inventory_table = new_warehouse(spark, "discovery").table("table_inventory")
    inventory_table.replace(
        catalog.table_inventory(_read_catalog_columns(spark, data_dir))
    )
    return inventory_table.read()


def type_mapping(
    spark: SparkSession, data_dir: str, adviser: Adviser | None = None
) -> DataFrame:
    """Map each source column type to a target type using built-in rules or a custom adviser."""
    recommendations = recommend_types(_read_catalog_columns(spark, data_dir), adviser)
    return recommendations.select("entry_id", "base_type", "target_type")


def model_type_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get a language model recommendation for each distinct source type, falling back to rules.

    Set `spark.shiftproof.languageModel` to the model function, in the form 'module:function'.
    If it is unset, all recommendations are rule-based.
    """
    adviser = make_model_adviser(load_configured_model(spark))
    return recommend_types(_read_catalog_columns(spark, data_dir), adviser).select(
        "entry_id",
        "base_type",
        "target_type",
        "risk",
        "confidence",
        "advice",
        "advised_by",
    )


def generate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mapping per source column, auto-approving low-risk ones, and return the ratings."""
    mappings_table = new_warehouse(spark, "mappings").table("generated_mappings")
    mappings_table.replace(
        catalog.propose_mappings(_read_catalog_columns(spark, data_dir))
    )
    return mappings_table.read().select(
        "entry_id", "risk", "transformation", "confidence", "review_status", "approved"
    )


def naming_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive target names per naming convention and flag collisions, skipping temporary columns."""
    catalog_columns = _read_catalog_columns(spark, data_dir)
    return catalog.apply_naming_conventions(
        catalog_columns, table_prefix="mig_", excluded_suffixes=["_tmp"]
    )


def readiness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source table's migration readiness from 0 to 100 using weighted checks."""
    return catalog.score_readiness(
        _read_catalog_columns(spark, data_dir), _read_column_mappings(spark, data_dir)
    )


def narrowing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the proposed mappings whose target type is narrower than their source type."""
    return mapping_review.find_narrowing_issues(_read_column_mappings(spark, data_dir))


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mapping confidence scores and band them by the level of review required."""
    return mapping_review.assign_confidence_bands(
        _read_column_mappings(spark, data_dir)
    )


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mapping risk to table, schema and migration level, with a recommendation."""
    return mapping_review.roll_up_risk(_read_column_mappings(spark, data_dir))


def learned_type_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest target types for unapproved mappings, learned from the approved ones."""
    return mapping_review.suggest_target_types(_read_column_mappings(spark, data_dir))


def schema_drift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which target tables to create or alter and list the columns to add."""
    return target_schema.plan_schema_changes(
        _read_column_mappings(spark, data_dir), _read_catalog_columns(spark, data_dir)
    )


def orphaned_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target tables not covered by any load or validation, with the reason."""
    return target_schema.find_unmapped_target_tables(
        _read_column_mappings(spark, data_dir), _read_catalog_columns(spark, data_dir)
    )


def normalize_target_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize proposed types to the target dialect and derive any that are missing."""
    return mapping_review.normalized_types(_read_column_mappings(spark, data_dir))


def target_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DDL to create each planned target table or add its missing columns."""
    return target_schema.generate_table_ddl(
        _read_column_mappings(spark, data_dir), _read_catalog_columns(spark, data_dir)
    )


def target_constraint_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate target DDL for each source key and index, or report what blocks it."""
    return generate_constraint_ddl(
        _read_catalog_columns(spark, data_dir), _read_column_mappings(spark, data_dir)
    )


def schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target columns that differ from the plan in presence, type, size or nullability."""
    return target_schema.detect_column_drift(
        _read_column_mappings(spark, data_dir), _read_catalog_columns(spark, data_dir)
    )


def delta_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each table's next action from row counts: full load, merge, review or none."""
    return target_schema.compute_row_count_deltas(
        _read_catalog_columns(spark, data_dir), _read_column_mappings(spark, data_dir)
    )


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort tables into load waves, parents first, flagging cycles needing deferred constraints."""
    return dependencies.load_waves(_read_catalog_columns(spark, data_dir))


def independent_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each schema's foreign key graph into components that can be migrated independently."""
    return dependencies.independent_sets(_read_catalog_columns(spark, data_dir))


def manager_chain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee a load level, managers first, or report why it cannot be resolved."""
    employees = read_table(spark, data_dir, "src_employees")
    return dependencies.resolve_hierarchy_levels(employees, "employee_id", "manager_id")


def migration_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns that need manual review before their table can be migrated."""
    return oversight.find_blocked_columns(
        _read_catalog_columns(spark, data_dir), _read_column_mappings(spark, data_dir)
    )


def table_copy_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend copy settings per source table and estimate the duration from past reloads."""
    reports = read_table(spark, data_dir, "run_reports")
    return oversight.recommend_copy_settings(
        _read_catalog_columns(spark, data_dir), reports, LoadMode.TRUNCATE_RELOAD
    )


def migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mapping, approval and deployment progress and the latest run status per schema."""
    code_objects = read_table(spark, data_dir, "code_objects")
    reports = read_table(spark, data_dir, "run_reports")
    return oversight.build_progress_report(
        _read_column_mappings(spark, data_dir), code_objects, reports
    )


def _read_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_columns")


def _read_column_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_mappings")
