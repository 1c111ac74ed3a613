"""Table inventory, type mappings, naming and readiness scores from the source column catalog."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.declared_types import (
    base_type,
    conversion_risk,
    needs_precision_and_scale,
    needs_length,
    target_type,
)
from shiftproof.functions.logic import any_of, first_matching_label, holds, lookup_value
from shiftproof.functions.naming import looks_like_key, pascal_case, snake_case
from shiftproof.operators.keyed import last_per_key, lookup

PRIMARY_KEY = "P"
FOREIGN_KEY = "R"
COLUMN_KEY = ["schema_name", "table_name", "column_name"]

_TABLE_KEY = ["schema_name", "table_name"]
_TRANSFORMATIONS = {
    "Low": "Direct",
    "Medium": "Type Conversion",
    "High": "Review Required",
}
# The weight of each readiness check. The last three apply only where their metadata was collected.
_READINESS_WEIGHTS = {
    "types_ok": 40,
    "precision_ok": 20,
    "length_ok": 10,
    "nullable_ok": 10,
    "primary_keys_ok": 10,
    "foreign_keys_ok": 5,
    "indexes_ok": 5,
}


def filter_source_entries(entries: DataFrame) -> DataFrame:
    """Return the catalog entries or code objects of the source databases."""
    return entries.filter(F.col("db_side") == "source")


def filter_target_entries(entries: DataFrame) -> DataFrame:
    """Return the catalog entries or code objects of the target databases."""
    return entries.filter(F.col("db_side") == "target")


def normalize_source_columns(catalog: DataFrame) -> DataFrame:
    """Return the source columns, with table and column names uppercased for joining to mappings."""
    return filter_source_entries(catalog).withColumns(
        {name: F.upper(name) for name in COLUMN_KEY[1:]}
    )


def get_latest_mappings(mappings: DataFrame, **values: Column) -> DataFrame:
    """Return the latest `mapping_id` and `values` per `COLUMN_KEY`, ignoring table/column case."""
    normalized = mappings.select(
        "schema_name",
        F.upper("source_table").alias("table_name"),
        F.upper("source_column").alias("column_name"),
        "mapping_id",
        *[value.alias(name) for name, value in values.items()],
    )
    return last_per_key(normalized, COLUMN_KEY, ["mapping_id"])


def get_key_entries(constraint_type: str) -> Column:
    """Return a column's `key_refs` entries of the given type (primary or foreign key)."""
    return F.filter(
        "key_refs", lambda entry: entry["constraint_type"] == constraint_type
    )


def table_inventory(catalog: DataFrame) -> DataFrame:
    """Return each source table's declared and inferred keys, and column, FK and index counts.

    The inferred key consists of the columns with id-like names, falling back to the first column.
    """
    columns = filter_source_entries(catalog)
    pk_positions = F.col("primary")
    position = F.array_min(pk_positions)
    key_order = F.struct(position.isNull(), position, "entry_id", "column_name")
    table_order = F.struct("ordinal_position", "entry_id", "column_name")
    with_pk_positions = columns.withColumn(
        "primary", get_key_entries(PRIMARY_KEY)["key_position"]
    )
    keys = with_pk_positions.groupBy(_TABLE_KEY).agg(
        F.count("*").alias("column_count"),
        _collect_column_names(F.when(F.array_size(pk_positions) > 0, key_order)).alias(
            "primary_key"
        ),
        F.coalesce(
            _collect_column_names(
                F.when(looks_like_key(F.col("column_name")), table_order)
            ),
            F.min(table_order)["column_name"],
        ).alias("guessed_key"),
    )
    foreign_keys = get_key_entries(FOREIGN_KEY)["constraint_name"]
    names_by_kind = F.create_map(
        F.lit("foreign_key"), foreign_keys, F.lit("index"), "index_names"
    )
    counts = (
        columns.select(*_TABLE_KEY, F.explode(names_by_kind).alias("kind", "names"))
        .select(*_TABLE_KEY, "kind", F.explode(F.array_compact("names")))
        .distinct()
        .groupBy(_TABLE_KEY)
        .agg(
            F.count_if(F.col("kind") == "foreign_key").alias("foreign_keys"),
            F.count_if(F.col("kind") == "index").alias("index_count"),
        )
    )
    return keys.join(counts, _TABLE_KEY, "left").fillna(
        0, ["foreign_keys", "index_count"]
    )


def propose_mappings(catalog: DataFrame) -> DataFrame:
    """Propose a risk-rated mapping for every source column, and auto-approve low-risk mappings."""
    source_base_type = F.col("_base")
    size_columns = [F.col("data_length"), F.col("data_precision")]
    is_low_risk = F.col("risk") == "Low"
    return (
        filter_source_entries(catalog)
        .withColumn("_base", base_type("data_type"))
        .withColumn("risk", conversion_risk(source_base_type, *size_columns))
        .select(
            "entry_id",
            "schema_name",
            F.col("table_name").alias("source_table"),
            F.col("column_name").alias("source_column"),
            F.col("data_type").alias("source_type"),
            F.col("table_name").alias("target_table"),
            F.col("column_name").alias("target_column"),
            target_type(source_base_type, *size_columns, F.col("data_scale")).alias(
                "target_type"
            ),
            "is_nullable",
            "risk",
            lookup_value(F.col("risk"), _TRANSFORMATIONS).alias("transformation"),
            rule_confidence(F.col("risk")).alias("confidence"),
            F.when(is_low_risk, "Compatible")
            .otherwise("Review Required")
            .alias("review_status"),
            is_low_risk.alias("approved"),
        )
    )


def rule_confidence(risk: Column) -> Column:
    """Return the confidence score, from 0 to 1, of a rule-based mapping with the given risk."""
    return (
        F.when(risk == "Low", Decimal("0.95"))
        .otherwise(Decimal("0.70"))
        .cast("decimal(3,2)")
    )


def apply_naming_conventions(
    catalog: DataFrame, table_prefix: str = "", excluded_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Convert source column names to each naming convention, and flag snake_case collisions."""
    name = F.col("column_name")
    is_excluded = any_of(
        F.lower(name).endswith(suffix.lower()) for suffix in excluded_suffixes
    )
    columns = (
        filter_source_entries(catalog)
        .filter(~is_excluded)
        .withColumn("snake_name", snake_case(name))
    )
    collision_key = [*_TABLE_KEY, "snake_name"]
    collisions = columns.groupBy(collision_key).count().filter(F.col("count") > 1)
    return lookup(columns, collisions, collision_key).select(
        "entry_id",
        F.concat(F.lit(table_prefix), snake_case(F.col("table_name"))).alias(
            "target_table"
        ),
        name.alias("preserved_name"),
        F.lower(name).alias("lower_name"),
        "snake_name",
        pascal_case(name).alias("pascal_name"),
        F.col("count").isNotNull().alias("collides"),
    )


def score_readiness(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Score each source table from 0 to 100 by the weighted pass rate of its applicable checks."""
    weighted_checks = [
        (F.col(check), weight) for check, weight in _READINESS_WEIGHTS.items()
    ]
    passed_weight = sum(
        F.when(check, weight).otherwise(0) for check, weight in weighted_checks
    )
    applicable_weight = sum(
        F.when(check.isNotNull(), weight).otherwise(0)
        for check, weight in weighted_checks
    )
    statuses = {"Compatible": F.col("score") >= 90, "Review": F.col("score") >= 70}
    return (
        _evaluate_readiness_checks(catalog, mappings)
        .withColumn(
            "score",
            (passed_weight * Decimal(100) / applicable_weight).cast("decimal(5,2)"),
        )
        .withColumn("status", first_matching_label(statuses, "High Risk"))
        .drop("primary_keys_ok", "foreign_keys_ok", "indexes_ok")
    )


def _evaluate_readiness_checks(catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    is_safe = (F.col("review_status") == "Compatible") & (F.col("risk") == "Low")
    has_precision_and_scale = (
        F.col("data_precision").isNotNull() & F.col("data_scale").isNotNull()
    )
    has_length = F.col("data_length").isNotNull()
    return (
        lookup(
            normalize_source_columns(catalog),
            get_latest_mappings(mappings, is_safe=is_safe),
            COLUMN_KEY,
        )
        .groupBy(_TABLE_KEY)
        .agg(
            F.bool_and(holds(F.col("is_safe"))).alias("types_ok"),
            F.bool_and(
                ~needs_precision_and_scale("data_type") | has_precision_and_scale
            ).alias("precision_ok"),
            F.bool_and(~needs_length("data_type") | has_length).alias("length_ok"),
            F.bool_and(F.col("is_nullable").isNotNull()).alias("nullable_ok"),
            F.when(F.count("key_refs") > 0, True).alias("primary_keys_ok"),
            F.when(F.count("key_refs") > 0, True).alias("foreign_keys_ok"),
            F.when(F.count("index_names") > 0, True).alias("indexes_ok"),
        )
    )


def _collect_column_names(sort_struct: Column) -> Column:
    """Aggregate non-null structs into their distinct column names, in sort order; null if none."""
    names = F.array_distinct(F.sort_array(F.collect_list(sort_struct))["column_name"])
    return F.when(F.count(sort_struct) > 0, F.array_join(names, ","))
