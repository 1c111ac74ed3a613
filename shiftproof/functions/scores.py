"""Normalization and banding of confidence scores given as strings on a 0-1, 0-10 or 0-100 scale."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.logic import first_matching_label
from shiftproof.functions.numbers import comparable_decimal
from shiftproof.functions.text import DECIMAL_PATTERN, is_full_match

DEFAULT_SCORE = Decimal("0.95")
# Minimum score for each band. Anything lower is 'manual'.
_BANDS = {
    "direct": Decimal("0.95"),
    "good": Decimal("0.80"),
    "attention": Decimal("0.60"),
}


def normalize_score(confidence: Column) -> Column:
    """Normalize a score to an exact decimal from 0 to 1, returning null for non-numeric input."""
    text = F.trim(confidence)
    # A number that overflows parses to null, which `least` skips, so it is treated as 100.
    raw_score = F.least(comparable_decimal(text, 20), F.lit(100)).cast("decimal(24,21)")
    score = (
        F.when(text.startswith("-"), Decimal(0))
        .when(raw_score <= 1, raw_score)
        .when(raw_score <= 10, raw_score * Decimal("0.1"))
        .otherwise(raw_score * Decimal("0.01"))
    )
    return F.when(is_full_match(text, DECIMAL_PATTERN), score)


def score_band(score: Column) -> Column:
    """Return the band for a score from 0 to 1, indicating how much review the mapping needs."""
    return first_matching_label(
        {band: score >= min_score for band, min_score in _BANDS.items()}, "manual"
    )
