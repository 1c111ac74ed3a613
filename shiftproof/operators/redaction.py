"""PII redaction for data that will be displayed or exported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.logic import null_to_zero

REDACTED = "[REDACTED]"

# Anchor matches to the start of a run of local-part characters or the end of the previous match.
# This finds the same addresses, but scans a very long token once instead of once per character.
_EMAIL_PATTERN = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
)
_CARD_NUMBER_PATTERN = r"[0-9]{4}(?:[ -]?[0-9]{4}){3}"
_SSN_PATTERN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_PHONE_PATTERN = r"[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}"
PII_PATTERNS = (_EMAIL_PATTERN, _CARD_NUMBER_PATTERN, _SSN_PATTERN, _PHONE_PATTERN)


def redact(
    df: DataFrame,
    hidden_columns: Sequence[str] = (),
    text_columns: Sequence[str] = (),
    patterns: Sequence[str] = PII_PATTERNS,
) -> DataFrame:
    """Mask `hidden_columns` entirely and redact pattern matches in `text_columns`, keeping nulls.

    Patterns are applied in order. The added `redactions` column counts their matches.
    """
    masked_columns = {
        name: F.when(F.col(name).isNotNull(), REDACTED) for name in hidden_columns
    }
    df = df.withColumns({**masked_columns, "redactions": F.lit(0)})
    for name in text_columns:
        for pattern in patterns:
            # Splitting gives both the redacted text and the match count in a single regex pass.
            df = df.withColumn("_pieces", F.split(name, pattern)).withColumns(
                {
                    name: F.array_join("_pieces", REDACTED),
                    "redactions": F.col("redactions")
                    + null_to_zero(F.array_size("_pieces") - 1),
                }
            )
    return df.drop("_pieces")
