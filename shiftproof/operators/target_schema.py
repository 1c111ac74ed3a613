"""Compare approved mappings with the actual tables in the target databases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftproof.functions.declared_types import normalize_type, sizes_match, type_name
from shiftproof.functions.logic import first_matching_label, holds, lookup_value
from shiftproof.functions.naming import bracketed
from shiftproof.functions.target_types import (
    creatable_type,
    is_required,
    format_catalog_type,
)
from shiftproof.functions.text import normalize_identifier
from shiftproof.operators.catalog import (
    COLUMN_KEY,
    PRIMARY_KEY,
    normalize_source_columns,
    get_key_entries,
    filter_source_entries,
    filter_target_entries,
)
from shiftproof.operators.keyed import lookup
from shiftproof.operators.mapping_review import SOURCE_COLUMN_KEY, get_current_mappings
from shiftproof.operators.shapes import select_without_inlining, union_all

_TABLE_KEY = ["schema_name", "table_name"]
_TARGET_COLUMN_KEY = [*_TABLE_KEY, "column_name"]
_NAMING_COLUMNS = ["approved", "target_table", "target_column"]
_NEXT_ACTIONS = {
    "blocked": "Review required",
    "new": "Create + full load",
    "changed": "Merge delta",
    "target_ahead": "Review required",
    "unchanged": "Skip",
}


def plan_schema_changes(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each planned table's DDL action ('create', 'alter' or 'no_change') and new columns."""
    missing_column = F.when(F.col("is_missing"), F.col("column_name"))
    actions = {"create": F.bool_and("is_missing"), "alter": F.bool_or("is_missing")}
    return (
        _join_expected_and_actual(
            get_current_mappings(mappings, *_NAMING_COLUMNS), catalog
        )
        .groupBy("schema_name", F.col("table_name").alias("target_table"))
        .agg(
            first_matching_label(actions, "no_change").alias("ddl_action"),
            F.count("needed").alias("needed_columns"),
            F.array_join(F.sort_array(F.collect_list(missing_column)), ",").alias(
                "new_columns"
            ),
        )
        .filter(F.col("needed_columns") > 0)
    )


def find_unmapped_target_tables(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The target tables that no approved mapping feeds from an existing source table, and why."""
    sources = filter_source_entries(catalog).select(
        *_build_name_keys("table_name"), F.lit(True).alias("exists")
    )
    table_pairs = get_current_mappings(mappings, "target_table", "approved").groupBy(
        *_build_name_keys("source_table"),
        normalize_identifier("target_table").alias("target_table"),
    )
    mapping_status = (
        lookup(
            table_pairs.agg(F.bool_or("approved").alias("approved")),
            sources.distinct(),
            _TABLE_KEY,
        )
        .groupBy(*_build_name_keys("target_table"))
        .agg(
            F.bool_or(holds(F.col("exists"))).alias("has_source"),
            F.bool_or(F.col("exists") & F.col("approved")).alias("is_fed"),
        )
    )
    reasons = {
        "no_mapping": F.col("has_source").isNull(),
        "source_gone": ~F.col("has_source"),
    }
    return (
        _get_row_counts(filter_target_entries(catalog), "target_rows")
        .join(mapping_status, _TABLE_KEY, "left")
        .filter(~holds(F.col("is_fed")))
        .select(
            *_TABLE_KEY,
            first_matching_label(reasons, "not_approved").alias("reason"),
            "target_rows",
        )
    )


def plan_target_columns(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each planned column with its `data_type` and `required` after `generate_table_ddl`.

    Existing columns are unchanged. Columns added to an existing table are nullable, because its
    existing rows have no value for them. In a new table, source primary key columns are NOT NULL.
    """
    current = get_current_mappings(
        mappings, *_NAMING_COLUMNS, "source_type", "target_type", "is_nullable"
    )
    join_key = F.array("schema_name", F.upper("source_table"), F.upper("source_column"))
    key_columns = normalize_source_columns(catalog).filter(
        F.array_size(get_key_entries(PRIMARY_KEY)) > 0
    )
    key_flags = key_columns.select(
        F.array(*COLUMN_KEY).alias("origin"), F.lit(True).alias("in_key")
    )
    with_key_flags = current.withColumn("origin", join_key).join(
        key_flags.distinct(), "origin", "left"
    )
    proposed_columns = with_key_flags.select(
        *SOURCE_COLUMN_KEY,
        "mapping_id",
        *_NAMING_COLUMNS,
        creatable_type(F.col("source_type"), F.col("target_type")).alias("data_type"),
        (is_required("is_nullable") | holds(F.col("in_key"))).alias("required"),
    )
    type_columns = map(
        F.col, ("data_type", "data_length", "data_precision", "data_scale")
    )
    actual_fields = format_catalog_type(*type_columns).alias("data_type"), is_required(
        "is_nullable"
    ).alias("required")
    is_new_table = F.bool_and("is_missing").over(Window.partitionBy(_TABLE_KEY))
    return (
        _join_expected_and_actual(proposed_columns, catalog, *actual_fields)
        .withColumn("data_type", F.coalesce("actual.data_type", "needed.data_type"))
        .withColumn(
            "required",
            F.coalesce("actual.required", is_new_table & F.col("needed.required")),
        )
        .withColumn("is_new", is_new_table)
        .filter(F.col("needed").isNotNull())
        .drop("actual")
    )


def generate_table_ddl(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Generate the T-SQL to create each planned target table or add its missing columns, if any.

    Columns are ordered by mapping ID. If any column has no supported target type, `obstacle` is
    set and `statement` is null.
    """
    column = bracketed(F.trim("needed.target_column"))
    nullability = F.when(F.col("required"), "NOT NULL").otherwise("NULL")
    definition = F.concat_ws(" ", column, "data_type", nullability).alias("definition")
    missing_column = F.when(
        F.col("is_missing"), F.struct("needed.mapping_id", definition)
    )
    actions = {"create": F.bool_and("is_new"), "alter": F.bool_or("is_missing")}
    tables = (
        plan_target_columns(mappings, catalog)
        .groupBy("schema_name", F.col("table_name").alias("target_table"))
        .agg(
            first_matching_label(actions, "no_change").alias("ddl_action"),
            F.when(F.bool_or(F.col("data_type").isNull()), "unsupported_type").alias(
                "obstacle"
            ),
            F.max_by("needed.target_table", "needed.mapping_id").alias("spelling"),
            F.sort_array(F.collect_list(missing_column)).alias("to_add"),
        )
    )
    qualified_name = F.concat_ws(
        ".", bracketed(F.col("schema_name")), bracketed(F.trim("spelling"))
    )
    definitions = F.array_join("to_add.definition", ",\n    ")
    create = F.format_string(
        "CREATE TABLE %s (\n    %s\n);", qualified_name, definitions
    )
    alter = F.format_string("ALTER TABLE %s ADD\n    %s;", qualified_name, definitions)
    statement = lookup_value(F.col("ddl_action"), {"create": create, "alter": alter})
    with_ddl = tables.withColumn(
        "statement", F.when(F.col("obstacle").isNull(), statement)
    )
    return with_ddl.drop("spelling", "to_add")


def detect_column_drift(mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare existing target tables with the plan and return each column's first mismatch."""
    planned = mappings.filter("approved").select(
        *_build_name_keys("target_table", "target_column"),
        F.struct("mapping_id", *_type_and_nullability("target_type")).alias("planned"),
    )
    size_fields = ["data_length", "data_precision", "data_scale"]
    actual = filter_target_entries(catalog).select(
        *_build_name_keys("table_name", "column_name"),
        F.struct("entry_id", *_type_and_nullability("data_type"), *size_fields).alias(
            "actual"
        ),
    )
    latest_per_side = [F.max(side).alias(side) for side in ("planned", "actual")]
    latest = (
        union_all([planned, actual]).groupBy(_TARGET_COLUMN_KEY).agg(*latest_per_side)
    )
    common_tables = (
        planned.select(_TABLE_KEY)
        .distinct()
        .join(actual.select(_TABLE_KEY).distinct(), _TABLE_KEY)
    )

    planned_col = F.col("planned")
    actual_col = F.col("actual")
    finding = first_matching_label(
        {
            "missing_column": actual_col.isNull(),
            "extra_column": planned_col.isNull(),
            "type_differs": ~type_name(planned_col["type"]).eqNullSafe(
                type_name(actual_col["type"])
            ),
            "size_differs": ~sizes_match(
                planned_col["type"], *[actual_col[field] for field in size_fields]
            ),
            "nullability_differs": planned_col["nullability"]
            != actual_col["nullability"],
        }
    )
    findings = select_without_inlining(
        latest, *_TARGET_COLUMN_KEY, finding.alias("finding")
    )
    return lookup(
        findings.filter(F.col("finding").isNotNull()),
        common_tables,
        _TABLE_KEY,
        "inner",
    )


def compute_row_count_deltas(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compare source and target row counts to choose the next run's action for each source table."""
    table_mappings = mappings.groupBy(*_build_name_keys("source_table")).agg(
        F.max_by(normalize_identifier("target_table"), "mapping_id").alias(
            "target_table"
        )
    )
    sources = (
        _get_row_counts(filter_source_entries(catalog), "source_rows")
        .join(table_mappings, _TABLE_KEY, "left")
        .withColumn("target_table", F.coalesce("target_table", "table_name"))
    )
    targets = (
        _get_row_counts(filter_target_entries(catalog), "target_rows")
        .withColumnRenamed("table_name", "target_table")
        .withColumn("target_exists", F.lit(True))
    )
    source_count = F.col("source_rows")
    target_count = F.col("target_rows")
    states = {
        "blocked": source_count.isNull() | target_count.isNull(),
        "new": (target_count == 0) & (source_count > 0),
        "changed": source_count > target_count,
        "target_ahead": target_count > source_count,
    }
    return (
        lookup(sources, targets, ["schema_name", "target_table"])
        .withColumn(
            "target_rows", F.when(F.col("target_exists"), target_count).otherwise(0)
        )
        .select(
            *_TABLE_KEY,
            "target_table",
            source_count,
            target_count,
            F.greatest(source_count - target_count, F.lit(0)).alias("delta_rows"),
            first_matching_label(states, "unchanged").alias("delta_state"),
        )
        .withColumn("next_action", lookup_value(F.col("delta_state"), _NEXT_ACTIONS))
    )


def _join_expected_and_actual(
    mappings: DataFrame, catalog: DataFrame, *actual_fields: Column
) -> DataFrame:
    """Return each target column's latest approved mapping, plus `actual_fields` if the column exists."""
    expected = mappings.filter("approved").select(
        *_build_name_keys("target_table", "target_column"),
        F.struct(*mappings.drop(*SOURCE_COLUMN_KEY).columns).alias("needed"),
    )
    catalog_entry = F.struct("entry_id", *actual_fields).alias("actual")
    actual = filter_target_entries(catalog).select(
        *_build_name_keys("table_name", "column_name"), catalog_entry
    )
    return (
        union_all([expected, actual])
        .groupBy(_TARGET_COLUMN_KEY)
        .agg(F.max("needed").alias("needed"), F.max("actual").alias("actual"))
        .withColumn("is_missing", F.col("actual").isNull())
    )


def _get_row_counts(entries: DataFrame, alias: str) -> DataFrame:
    row_count = F.max("table_rows")
    return entries.groupBy(*_build_name_keys("table_name")).agg(
        F.when(row_count >= 0, row_count).alias(alias)
    )


def _build_name_keys(table: str, column: str | None = None) -> list[Column]:
    keys = [F.col("schema_name"), normalize_identifier(table).alias("table_name")]
    return (
        [*keys, normalize_identifier(column).alias("column_name")] if column else keys
    )


def _type_and_nullability(data_type: str) -> list[Column]:
    nullability = F.upper(F.substring("is_nullable", 1, 1))
    return [normalize_type(data_type).alias("type"), nullability.alias("nullability")]
