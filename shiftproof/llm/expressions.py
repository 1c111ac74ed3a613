"""Helpers for text operators built entirely from native Spark expressions."""

import json
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftproof.functions.text import column_named

# Java regexes treat only space and the control characters from tab to CR as whitespace.
WORD_PATTERN = r"\S+"


def text_or_empty(column_name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(column_named(column_name), F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.select("*", F.explode(F.array(struct_column)).alias(temp_name))
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def schema_with_id(df: DataFrame, columns_ddl: str) -> StructType:
    """Return a nullable schema of the `id` field of `df` (any type) followed by `columns_ddl`."""
    return StructType([df.schema["id"], *StructType.fromDDL(columns_ddl)]).toNullable()


def create_lookup_table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a small lookup DataFrame that executors can read without starting Python workers."""
    rows_json = F.lit(json.dumps(list(rows)))
    return spark.range(1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )
