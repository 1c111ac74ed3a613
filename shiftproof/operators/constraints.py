"""Generate DDL that recreates source keys and indexes in the target, using the approved names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import first_matching_label, holds, lookup_value
from shiftproof.functions.naming import bracketed
from shiftproof.functions.target_types import is_indexable, strip_default_sizes
from shiftproof.operators.catalog import (
    COLUMN_KEY,
    FOREIGN_KEY,
    PRIMARY_KEY,
    normalize_source_columns,
    get_key_entries,
    get_latest_mappings,
)
from shiftproof.operators.keyed import first_per_key, lookup
from shiftproof.operators.salting import salted_lookup
from shiftproof.operators.shapes import union_all
from shiftproof.operators.target_schema import plan_target_columns
from shiftproof.scratch import materialize

_CONSTRAINT_KINDS = {PRIMARY_KEY: "primary_key", FOREIGN_KEY: "foreign_key"}
_CONSTRAINT_KEY = ["schema_name", "table_name", "kind", "constraint_name"]


def generate_constraint_ddl(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the T-SQL that creates each named source key and index, or the `obstacle` blocking it.

    Columns are validated against the target schema as it will be after the table DDL has run. A
    constraint is blocked by a column without an approved mapping on either side, columns mapped to
    different tables, a non-indexable type, a nullable primary key column, or a foreign key whose
    types differ or whose referenced columns get no primary key. Run the statements after the load,
    foreign keys last, so that circular table dependencies need no special handling.
    """
    target_columns = materialize(_resolve_target_columns(catalog, mappings))
    parent_key = ["schema_name", "referenced_table", "referenced_column"]
    constraint_columns = _get_constraint_columns(catalog)
    mapped_columns = salted_lookup(
        lookup(
            _deduplicate_constraint_columns(constraint_columns),
            target_columns,
            COLUMN_KEY,
        ),
        target_columns.toDF(*parent_key, "parent"),
        parent_key,
        sketched=constraint_columns,
    )

    target, parent = F.col("place"), F.col("parent")
    is_primary = F.col("kind") == "primary_key"
    is_foreign = F.col("kind") == "foreign_key"
    blockers = {
        "unmapped_column": F.bool_or(target.isNull()),
        "unmapped_parent": F.bool_or(is_foreign & parent.isNull()),
        "several_tables": _has_multiple_values(F.upper(target["table"]))
        | _has_multiple_values(F.upper(parent["table"])),
        "unindexable_type": ~F.bool_and(holds(is_indexable(target["type"]))),
        "nullable_key": is_primary & ~F.bool_and(target["required"]),
        "type_mismatch": F.bool_or(target["type"] != parent["type"]),
    }
    column_entry = F.struct("position", "entry_id", target, parent)
    constraints = mapped_columns.groupBy(_CONSTRAINT_KEY).agg(
        first_matching_label(blockers).alias("obstacle"),
        F.sort_array(F.collect_list(column_entry)).alias("members"),
    )

    is_valid = F.col("obstacle").isNull()
    primary_keys = constraints.filter(is_primary & is_valid).select(
        "schema_name",
        F.upper(_format_table_and_columns("place")).alias("key"),
        F.lit(True).alias("found"),
    )
    with_parent_key = constraints.withColumn(
        "key", F.upper(_format_table_and_columns("parent"))
    )
    parent_key_blocker = F.when(
        is_foreign & F.col("found").isNull(), "parent_not_a_key"
    )
    return (
        lookup(with_parent_key, primary_keys.distinct(), ["schema_name", "key"])
        .withColumn("obstacle", F.coalesce("obstacle", parent_key_blocker))
        .select(
            *_CONSTRAINT_KEY,
            "obstacle",
            F.when(is_valid, _build_ddl_statement()).alias("statement"),
        )
    )


def _resolve_target_columns(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the target definition (`place`) of each source column with an approved mapping."""
    table = F.trim("target_table")
    column = F.trim("target_column")
    latest_mappings = get_latest_mappings(
        mappings, table=table, column=column, approved=F.col("approved")
    )
    target_key = F.array("schema_name", F.upper("table"), F.upper("column"))
    targets = plan_target_columns(mappings, catalog).select(
        F.array(*COLUMN_KEY).alias("target"),
        strip_default_sizes(F.col("data_type")).alias("type"),
        "required",
    )
    joined = lookup(
        latest_mappings.filter("approved").withColumn("target", target_key),
        targets,
        ["target"],
    )
    target_definition = F.struct("table", "column", "type", "required")
    return joined.select(*COLUMN_KEY, target_definition.alias("place"))


def _get_constraint_columns(catalog: DataFrame) -> DataFrame:
    """Return the columns of all keys and indexes. Position defaults to the table's column order."""
    columns = normalize_source_columns(catalog)
    is_foreign = F.col("constraint_type") == FOREIGN_KEY
    keys = columns.select("*", F.inline("key_refs")).select(
        *COLUMN_KEY,
        "entry_id",
        lookup_value(F.col("constraint_type"), _CONSTRAINT_KINDS).alias("kind"),
        "constraint_name",
        F.coalesce("key_position", "ordinal_position").alias("position"),
        F.when(is_foreign, F.upper("referenced_table")).alias("referenced_table"),
        F.when(is_foreign, F.upper("referenced_column")).alias("referenced_column"),
    )
    # Skip the primary key's index, which is created implicitly with the constraint.
    secondary_indexes = F.array_except(
        "index_names",
        F.coalesce(get_key_entries(PRIMARY_KEY)["constraint_name"], F.array()),
    )
    indexes = columns.select(
        *COLUMN_KEY,
        "entry_id",
        F.lit("index").alias("kind"),
        F.explode(secondary_indexes).alias("constraint_name"),
        F.col("ordinal_position").alias("position"),
    )
    return union_all([keys, indexes]).dropna(subset=["kind", "constraint_name"])


def _deduplicate_constraint_columns(constraint_columns: DataFrame) -> DataFrame:
    order_by = ["position", "entry_id", "referenced_table", "referenced_column"]
    return first_per_key(
        constraint_columns, [*_CONSTRAINT_KEY, "column_name"], order_by
    )


def _has_multiple_values(value: Column) -> Column:
    return F.min(value) != F.max(value)


def _format_table_name(side: str) -> Column:
    name = F.col("members")[0][side]["table"]
    return F.concat_ws(".", bracketed(F.col("schema_name")), bracketed(name))


def _format_column_list(side: str) -> Column:
    return F.array_join(F.transform(F.col("members")[side]["column"], bracketed), ", ")


def _format_table_and_columns(side: str) -> Column:
    return F.format_string(
        "%s (%s)", _format_table_name(side), _format_column_list(side)
    )


def _build_ddl_statement() -> Column:
    name = bracketed(F.col("constraint_name"))
    column_list = _format_column_list("place")
    prefix = F.format_string(
        "ALTER TABLE %s ADD CONSTRAINT %s", _format_table_name("place"), name
    )
    target = _format_table_and_columns("place")
    parent = _format_table_and_columns("parent")
    statements = {
        "primary_key": F.format_string("%s PRIMARY KEY (%s);", prefix, column_list),
        "foreign_key": F.format_string(
            "%s FOREIGN KEY (%s) REFERENCES %s;", prefix, column_list, parent
        ),
        "index": F.format_string("CREATE INDEX %s ON %s;", name, target),
    }
    return lookup_value(F.col("kind"), statements)
