"""Recommend target types for source columns using built-in rules, an adviser or a language model.

A data dictionary has millions of columns but few distinct types, so an adviser or model is queried
once per type signature. The results are materialized before being joined back to the columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.declared_types import (
    base_type,
    normalize_type,
    conversion_risk,
    target_type,
)
from shiftproof.functions.language_model import LanguageModel, query_model
from shiftproof.functions.logic import replace_where
from shiftproof.functions.scores import DEFAULT_SCORE, normalize_score
from shiftproof.functions.text import is_full_match
from shiftproof.operators.catalog import rule_confidence, filter_source_entries
from shiftproof.operators.keyed import enrich_per_distinct

SIGNATURE_COLUMNS = ["base_type", "data_length", "data_precision", "data_scale"]

# Takes a DataFrame of distinct type signatures and adds `target_type`, plus any optional columns.
Adviser = Callable[[DataFrame], DataFrame]

_PROMPT = (
    "A column of type %s (length %s, precision %s, scale %s) is moving to a T-SQL database. "
    "Name the target type that loses no value. Reply with one JSON object that has the keys "
    "target_type, risk (Low, Medium or High), confidence (0 to 1) and advice (one sentence)."
)
_RESPONSE_SCHEMA = "target_type string, risk string, confidence string, advice string"
_TYPE_PATTERN = r"[A-Z][A-Z0-9_]*(?:\((?:MAX|[0-9]+(?:,[0-9]+)?)\))?"


def advise_by_rules(signatures: DataFrame) -> DataFrame:
    """Add `target_type`, `risk`, `confidence` and `advice` using the built-in rules."""
    base, length, precision, scale = map(F.col, SIGNATURE_COLUMNS)
    risk, target = F.col("risk"), F.col("target_type")
    advice = (
        F.when(target.isNull(), F.format_string("The target has no type for %s.", base))
        .when(risk == "Low", F.format_string("%s holds every %s value.", target, base))
        .otherwise(
            F.format_string(
                "Profile the %s values before moving them to %s.", base, target
            )
        )
    )
    recommendations = signatures.withColumns(
        {
            "target_type": target_type(base, length, precision, scale),
            "risk": conversion_risk(base, length, precision),
        }
    )
    return recommendations.withColumns(
        {"confidence": rule_confidence(risk).cast("double"), "advice": advice}
    )


def make_model_adviser(model: LanguageModel | None) -> Adviser:
    """Create an adviser that queries a language model, with a rule-based fallback per signature.

    The rules apply if there is no model, a call fails, or the response lacks a well-formed type
    or risk. `advised_by` records whether the model or the rules were used.
    """

    def advise(signatures: DataFrame) -> DataFrame:
        rule_advice = advise_by_rules(signatures).withColumn(
            "advised_by", F.lit("rules")
        )
        if model is None:
            return rule_advice
        response = query_model(F.format_string(_PROMPT, *SIGNATURE_COLUMNS), model)
        response_json = F.regexp_extract(response, r"(?s)\{.*\}", 0)
        parsed = rule_advice.withColumn(
            "_answer", F.from_json(response_json, _RESPONSE_SCHEMA)
        )
        model_columns = {
            "target_type": normalize_type("_answer.target_type"),
            "risk": F.initcap(F.trim("_answer.risk")),
            "confidence": F.coalesce(
                normalize_score(F.col("_answer.confidence")), F.lit(DEFAULT_SCORE)
            ),
            "advice": F.col("_answer.advice"),
            "advised_by": F.lit("model"),
        }
        is_valid_type = is_full_match(model_columns["target_type"], _TYPE_PATTERN)
        is_valid_response = is_valid_type & model_columns["risk"].isin(
            "Low", "Medium", "High"
        )
        return parsed.withColumns(replace_where(is_valid_response, model_columns)).drop(
            "_answer"
        )

    return advise


def recommend_types(catalog: DataFrame, adviser: Adviser | None = None) -> DataFrame:
    """Enrich each source column with its `base_type` and the recommendation for its signature.

    Defaults to the built-in rules, which are cheap enough to run on each row during the scan.
    """
    columns = filter_source_entries(catalog).withColumn(
        "base_type", base_type("data_type")
    )
    return (
        enrich_per_distinct(columns, SIGNATURE_COLUMNS, adviser)
        if adviser
        else advise_by_rules(columns)
    )
