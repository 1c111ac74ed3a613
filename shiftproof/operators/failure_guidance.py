"""Plain-language guidance for failed checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import first_matching_label, lookup_value
from shiftproof.operators import check_names
from shiftproof.operators.run_reports import is_failed_check, explode_report_entries

_UNKNOWN_KIND = "other"

# Maps each check type to the likely cause and the impact of a failure.
_GUIDANCE = {
    check_names.ROW_COUNT: (
        "rows were rejected, the copy stopped early, or the source changed during the load",
        "every total computed on the target is off",
    ),
    check_names.CHECKSUM: (
        "values were rounded, cut short or re-encoded on the way, or rows are missing",
        "the target can look complete and still hold wrong values",
    ),
    check_names.NULL_KEY: (
        "a key did not convert, or the source does not enforce it",
        "such rows can be neither merged nor referred to",
    ),
    check_names.DUPLICATE_KEY: (
        "a batch was appended twice, or the chosen columns are not a key",
        "joins multiply rows and merges become ambiguous",
    ),
    check_names.NULL_COUNT: (
        "values did not convert, or empty text and null were swapped",
        "filters on null select other rows than before",
    ),
    check_names.NON_NULL_COUNT: (
        "values became null on the way, or their rows are missing",
        "the column is less complete than its source",
    ),
    check_names.DISTINCT_VALUES: (
        "different values were made alike by truncation, rounding or case folding",
        "groupings and lookups on the column change",
    ),
    check_names.MIN: (
        "the least values lie outside the target type's range, or their rows are missing",
        "range filters miss the low end",
    ),
    check_names.MAX: (
        "the greatest values overflow the target type, or the newest rows are missing",
        "range filters and watermarks on the column are unreliable",
    ),
    check_names.SUM: (
        "the target keeps fewer decimals, or rows are missing or repeated",
        "balances and other totals do not tie out",
    ),
    check_names.MAX_LENGTH: (
        "the target column is narrower than the longest source text",
        "the ends of long texts are lost",
    ),
    check_names.REJECTED_ROWS: (
        "some rows break a type, length or key rule of the target",
        "they stay in quarantine until they are corrected and loaded again",
    ),
    _UNKNOWN_KIND: (
        "source and target disagree on this check, or it could not be run",
        "the copy is not proven until the check passes",
    ),
}


def get_guidance(check_type: str) -> str:
    """Return the likely cause and the impact of a failed check of the given type."""
    cause, impact = _GUIDANCE.get(check_type, _GUIDANCE[_UNKNOWN_KIND])
    return f"Likely cause: {cause}. Impact: {impact}."


def explained_failures(reports: DataFrame) -> DataFrame:
    """Return each failed check with its type, matched by name prefix, and that type's guidance."""
    prefix_matches = {
        check_type: F.col("check_name").startswith(check_type)
        for check_type in _GUIDANCE
    }
    guidance_by_type = {
        check_type: get_guidance(check_type) for check_type in _GUIDANCE
    }
    explanation = F.concat_ws(
        " ",
        lookup_value(F.col("guidance_key"), guidance_by_type),
        F.concat(F.lit("The source has "), "source_value", F.lit(".")),
        F.concat(F.lit("The target has "), "target_value", F.lit(".")),
    )
    return (
        explode_report_entries(reports, "check_results", "run_id")
        .filter(is_failed_check())
        .withColumn("guidance_key", first_matching_label(prefix_matches, _UNKNOWN_KIND))
        .withColumn("explanation", explanation)
        .select("run_id", "entry_no", "check_name", "guidance_key", "explanation")
    )
