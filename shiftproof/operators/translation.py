"""Translate stored procedures and views to the target SQL dialect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions import dialect
from shiftproof.functions.language_model import LanguageModel, query_model
from shiftproof.functions.logic import first_matching_label, holds, replace_where
from shiftproof.operators.catalog import filter_source_entries
from shiftproof.scratch import materialize

_PROMPT = (
    "This is a PL/SQL object that was partly rewritten as T-SQL. Finish the rewrite without "
    "changing what it does. Still open: %s. Reply with one CREATE OR ALTER statement only.\n\n%s"
)
_STATEMENT_PATTERN = r"(?is)\b(CREATE OR ALTER .*?)\s*(?:```|\z)"


def translate_objects(
    objects: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Draft a target-dialect translation of each source object, preserving its approval status.

    Rewrite rules run first; a language model, if given, is asked to translate what remains.
    `status` is 'pending' if there is no source code, 'needs_review' if `open_constructs` lists
    anything that needs a manual rewrite, and 'converted' otherwise.
    """
    drafts = _translate_with_rules(filter_source_entries(objects))
    if model is not None:
        drafts = _complete_with_model(drafts, model)
    statuses = {
        "pending": F.col("target_code").isNull(),
        "needs_review": F.col("open_constructs") != "",
    }
    return drafts.withColumn("status", first_matching_label(statuses, "converted"))


def _translate_with_rules(objects: DataFrame) -> DataFrame:
    source_code = F.col("code_text")
    draft = F.col("draft")
    view_ddl = dialect.with_view_header(F.col("object_name"), draft)
    drafts = (
        objects.withColumn(
            "draft",
            F.when(
                source_code.rlike(r"\S"), dialect.mask_strings_and_comments(source_code)
            ),
        )
        .withColumn(
            "draft", F.when(F.upper("object_type") == "VIEW", view_ddl).otherwise(draft)
        )
        .withColumn("original", F.upper(draft))
    )
    for rewrite in dialect.REWRITES:
        drafts = drafts.withColumn("draft", rewrite.apply(draft, F.col("original")))
    drafts = drafts.withColumn(
        "clashes", dialect.find_ambiguous_variables(F.upper(draft))
    )
    name_conflicts = F.transform(
        "clashes", lambda name: F.concat(F.lit("NAME CLASH "), name)
    )
    untranslated = F.nullif(dialect.open_constructs(F.upper(draft)), F.lit(""))
    prefixed = drafts.withColumn(
        "draft", dialect.prefix_variables(draft, F.col("clashes"))
    )
    return prefixed.select(
        "object_id",
        "schema_name",
        "object_name",
        "object_type",
        holds(F.col("approved")).alias("approved"),
        dialect.unmask_strings_and_comments(draft).alias("target_code"),
        F.when(draft.isNotNull(), "rules").alias("translated_by"),
        F.concat_ws(",", untranslated, name_conflicts).alias("open_constructs"),
    )


def _complete_with_model(drafts: DataFrame, model: LanguageModel) -> DataFrame:
    is_incomplete = F.col("open_constructs") != ""
    prompt = F.when(
        is_incomplete, F.format_string(_PROMPT, "open_constructs", "target_code")
    )
    extracted_sql = F.regexp_extract(query_model(prompt, model), _STATEMENT_PATTERN, 1)
    statement = F.col("statement")
    model_columns = {
        "target_code": statement,
        "translated_by": F.lit("model"),
        "open_constructs": dialect.open_constructs(
            F.upper(dialect.mask_strings_and_comments(statement))
        ),
    }
    responses = materialize(drafts.withColumn("statement", extracted_sql))
    return responses.withColumns(replace_where(statement != "", model_columns)).drop(
        "statement"
    )
