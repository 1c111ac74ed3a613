"""Type checks, risk summaries and suggestions for reviewing proposed column mappings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.declared_types import (
    normalize_type,
    type_argument_at,
    type_name,
)
from shiftproof.functions.logic import (
    concat_matching_labels,
    first_matching_label,
    holds,
    null_to_zero,
    build_struct,
    lookup_value,
)
from shiftproof.functions.scores import DEFAULT_SCORE, score_band, normalize_score
from shiftproof.functions.target_types import normalized_type
from shiftproof.functions.text import normalize_identifier, trim_to_null
from shiftproof.operators.keyed import last_per_key, lookup
from shiftproof.operators.shapes import select_without_inlining, union_with_labels

SOURCE_COLUMN_KEY = ["schema_name", "source_table", "source_column"]

_EXACT_NUMERIC_TYPES = ["NUMBER", "DECIMAL", "NUMERIC"]
_INTEGER_TYPES = ["INT", "BIGINT", "SMALLINT", "TINYINT"]
_TARGET_NUMERIC_TYPES = ["DECIMAL", "NUMERIC", "FLOAT", "REAL", *_INTEGER_TYPES]
_RECOMMENDATIONS = {"High": "CAUTION", "Medium": "PROCEED WITH REVIEW", "Low": "GO"}


def get_current_mappings(mappings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest mapping per source column, with only its key, ID and `extra_cols`."""
    projected = mappings.select(*SOURCE_COLUMN_KEY, "mapping_id", *extra_cols)
    return last_per_key(projected, SOURCE_COLUMN_KEY, ["mapping_id"])


def normalized_types(mappings: DataFrame) -> DataFrame:
    """Return each mapping's target type in the target dialect, and whether it was `derived`."""
    return mappings.select(
        "mapping_id",
        normalized_type(F.col("source_type"), F.col("target_type")).alias(
            "normalized_type"
        ),
        trim_to_null("target_type").isNull().alias("derived"),
    )


def find_narrowing_issues(mappings: DataFrame) -> DataFrame:
    """Return the mappings whose target type is narrower than their source type."""
    with_issues = with_narrowing_issues(
        mappings.select("mapping_id", "source_type", "target_type")
    )
    return with_issues.filter(F.col("issues") != "").select(
        "mapping_id", "issues", "recommendation"
    )


def with_narrowing_issues(mappings: DataFrame) -> DataFrame:
    """Add each mapping's `issues` (empty if there are none) and the resulting `recommendation`.

    Time zone loss alone is acceptable; every other issue causes data loss.
    """
    parsed = select_without_inlining(
        mappings,
        *mappings.columns,
        _parse_type("source_type").alias("old"),
        _parse_type("target_type").alias("new"),
    )
    source, target = F.col("old"), F.col("new")
    both_numeric = source["name"].isin(_EXACT_NUMERIC_TYPES) & target["name"].isin(
        _TARGET_NUMERIC_TYPES
    )
    both_strings = source["name"].contains("CHAR") & target["name"].contains("CHAR")
    is_narrower = source["size"] > target["size"]
    issues = concat_matching_labels(
        {
            "unbounded": both_numeric & source["size"].isNull(),
            "precision_loss": both_numeric & is_narrower,
            "fraction_loss": both_numeric
            & (source["scale"] > 0)
            & target["name"].isin(_INTEGER_TYPES),
            "truncation": both_strings & is_narrower,
            "zone_loss": source["text"].contains("TIMEZONE")
            & ~target["text"].contains("OFFSET"),
        }
    )
    recommendation = F.when(F.col("issues").isin("", "zone_loss"), "approve").otherwise(
        "reject"
    )
    with_issues = parsed.select(*mappings.columns, issues.alias("issues"))
    return with_issues.withColumn("recommendation", recommendation)


def assign_confidence_bands(mappings: DataFrame) -> DataFrame:
    """Return each mapping's confidence (0 to 1) and band. Non-numeric values get a default."""
    score = F.coalesce("given", F.lit(DEFAULT_SCORE))
    return mappings.select(
        "mapping_id", normalize_score(F.col("confidence")).alias("given")
    ).select(
        "mapping_id",
        score.cast("double").alias("score"),
        F.col("given").isNull().alias("defaulted"),
        score_band(score).alias("band"),
    )


def roll_up_risk(mappings: DataFrame) -> DataFrame:
    """Count current mappings by risk per table, per schema and overall, with recommendations."""
    risk = normalize_identifier("risk")
    levels = ["LOW", "MEDIUM", "HIGH"]
    counts = {f"{level.lower()}_count": F.count_if(risk == level) for level in levels}
    counts["unrated_count"] = F.count_if(~holds(risk.isin(levels)))
    table_counts = (
        get_current_mappings(mappings, "risk")
        .groupBy("schema_name", "source_table")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    totals = [null_to_zero(F.sum(name)).alias(name) for name in counts]
    rollup = {
        "table": table_counts,
        "schema": table_counts.groupBy("schema_name").agg(*totals),
        "all": table_counts.agg(*totals),
    }
    risk_conditions = {
        "High": F.col("high_count") > 0,
        "Medium": F.col("medium_count") > 0,
    }
    return (
        union_with_labels("rollup_level", rollup)
        .withColumn("worst_risk", first_matching_label(risk_conditions, "Low"))
        .withColumn(
            "recommendation", lookup_value(F.col("worst_risk"), _RECOMMENDATIONS)
        )
    )


def suggest_target_types(mappings: DataFrame) -> DataFrame:
    """For each pending mapping, suggest the target type most often approved for its source type.

    A source type with no approvals falls back to its base type name, and then to all approved
    mappings. The confidence is the suggestion's share of those approvals, smoothed by adding one
    to the denominator so that a single example does not yield full confidence.
    """
    source_type = normalize_type("source_type")
    normalized = mappings.select(
        "mapping_id",
        holds(F.col("approved")).alias("approved"),
        source_type.alias("exact"),
        type_name(source_type).alias("family"),
        normalize_type("target_type").alias("label"),
    )
    training = normalized.filter(F.col("approved") & F.col("label").isNotNull())
    approval_counts = training.groupBy("exact", "family", "label").agg(
        F.count("*").alias("votes")
    )
    pending = normalized.filter(~F.col("approved"))
    for feature in ("exact", "family"):
        pending = lookup(
            pending,
            _most_frequent_label(approval_counts, [feature], f"by_{feature}"),
            [feature],
        )
    suggestion = F.coalesce(
        "by_exact",
        "by_family",
        _most_frequent_label(approval_counts, [], "overall").scalar(),
    )
    return pending.select(
        "mapping_id",
        F.col("by_exact").isNotNull().alias("seen_type"),
        suggestion.alias("best"),
    ).select("mapping_id", "seen_type", "best.*")


def _most_frequent_label(
    approval_counts: DataFrame, features: list[str], output_col: str
) -> DataFrame:
    label_counts = approval_counts.groupBy(*features, "label").agg(
        F.sum("votes").alias("votes")
    )
    suggestion = build_struct(
        suggested_type=F.min(F.struct(-F.col("votes"), "label"))["label"],
        confidence=F.max("votes") / (F.sum("votes") + 1),
    )
    return label_counts.groupBy(*features).agg(suggestion.alias(output_col))


def _parse_type(column: str) -> Column:
    text = normalize_type(column)
    return build_struct(
        text=text,
        name=type_name(text),
        size=type_argument_at(text, 0),
        scale=type_argument_at(text, 1),
    )
