"""PII detection and redaction using regex matching, checksum validation and context scoring."""

import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.arrays import let, prefix_scan
from shiftproof.functions.logic import holds, null_to_zero, build_struct
from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import find_matches, text_or_empty, with_struct_fields

MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.15
_CARD_WORDS = ("card", "credit", "debit", "mastercard", "payment", "visa")
_OTHER_NUMBER_WORDS = ("isbn", "order", "serial", "tracking")
_PHONE_WORDS = ("call", "fax", "mobile", "phone", "tel")
# Java regex uses a lookup table for listed characters, which is several times faster than ranges.
_ALNUM = string.ascii_letters + string.digits
_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Matches of `pattern` must be non-empty and are dropped if they fail the `confirm` validator.
    `score` is the base confidence; a `supporting` context word raises it and a `doubting` one
    lowers it.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()


def is_card_number(text: Column) -> Column:
    """Check whether the text contains 13 to 19 digits that pass the Luhn check."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(text)
    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.length(digits).between(13, 19) & (
        F.aggregate(terms, F.lit(0), operator.add) % 10 == 0
    )


def is_account_number(text: Column) -> Column:
    """Check whether uppercase alphanumeric text, ignoring spaces, passes the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    iban = F.replace(text, F.lit(" "))
    rotated = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")
    return F.length(iban).between(15, 34) & (
        F.aggregate(rotated, F.lit(0), update_remainder) == 1
    )


def _is_ip_address(text: Column) -> Column:
    return F.forall(
        F.split(text, r"\."), lambda octet: holds(octet.try_cast("int") <= 255)
    )


def _is_phone_number(text: Column) -> Column:
    return F.length(_extract_digits(text)).between(9, 15)


def _has_letters_and_digits(text: Column) -> Column:
    return text.rlike("[0-9]") & text.rlike("[A-Za-z]")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


# Lookbehinds stop a failed match from being retried at every character of a long run, and
# possessive quantifiers keep the regex engine from recursing once per repetition.
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<![{_ALNUM}._%+-]))[{_ALNUM}._%+-]++@[{_ALNUM}-]++(?:\.[{_ALNUM}-]++)++",
        score=0.85,
        supporting=("contact", "email", "mail", "write"),
        doubting=("git", "ssh"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        confirm=_is_ip_address,
        supporting=("address", "client", "host", "ip", "server"),
        doubting=("release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.75,
        confirm=is_card_number,
        supporting=_CARD_WORDS,
        doubting=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirm=_is_phone_number,
        supporting=_PHONE_WORDS,
    ),
    # The card and phone patterns greedily consume adjacent numbers, such as an expiry date, and
    # then fail validation. The next two recognizers cover that case by matching common formats.
    Recognizer(
        "pan",
        r"(?=\d)(?:(?<!\d)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3})(?=[ -]\d)"
        r"|(?<=\d[ -])\d{15,16}(?!\d))",
        score=0.55,
        confirm=is_card_number,
        supporting=_CARD_WORDS,
        doubting=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "tel",
        r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?=[ ().-]++\d)",
        score=0.55,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.8,
        confirm=is_account_number,
        supporting=("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        score=0.35,
        supporting=("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "landline",
        r"(?<![0-9+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        score=0.3,
        supporting=_PHONE_WORDS,
    ),
    # Documented formats of AWS access key ids and GitHub tokens.
    Recognizer("apikey", r"AKIA[A-Z0-9]{16}\b|gh[oprsu]_[A-Za-z0-9]{36}\b", score=0.8),
    Recognizer(
        "password",
        r"(?i)passw(?:or)?d ?[=:] ?\S{6,}+",
        score=0.6,
        confirm=_has_letters_and_digits,
    ),
    Recognizer(
        "secret",
        rf"(?<![{_ALNUM}_+/-])[{_ALNUM}_+/-]{{20,}}+=?=?",
        score=0.25,
        confirm=_has_letters_and_digits,
        supporting=("apikey", "bearer", "key", "password", "secret", "token"),
        doubting=("checksum", "commit", "public"),
    ),
)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add `spans`: the kind, start, end and score of each match scoring at least `min_score`.

    Offsets are in code points and ends are exclusive. Spans are ordered by recognizer, then by
    start; spans of different kinds may overlap. A null or empty text has no spans. Each row is
    scanned independently and in full, without a shuffle, so duplicate rows get the same spans and
    empty input yields empty output.
    """
    spans = find_spans(text_or_empty(text_column), recognizers, min_score)
    return with_struct_fields(docs, build_struct(spans=spans))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span that `with_personal_data` detects with a placeholder such as [EMAIL].

    Overlapping spans merge into one placeholder, named after the kind of the earliest span, with
    ties going to the longest. Null texts stay null, and no other column changes.
    """
    text = column_named(text_column)
    redacted = let(
        find_spans(text_or_empty(text_column), recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn(text_column, redacted)


def find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Return the validated spans in a text that score at least `min_score`."""
    candidates = F.concat(
        *[_find_candidate_spans(text, recognizer) for recognizer in recognizers]
    )
    return F.filter(candidates, lambda span: span["score"] >= min_score)


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each match, with a null score if it fails validation.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            score = _score_in_context(recognizer, gaps[idx], gaps[idx + 1])
            if recognizer.confirm:
                score = F.when(recognizer.confirm(matches[idx]), score)
            start = end - F.length(matches[idx])
            return build_struct(kind=recognizer.kind, start=start, end=end, score=score)

        strides = F.transform(
            matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
        )
        return F.transform(prefix_scan(strides, operator.add), build_span)

    def to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_matches(text, recognizer.pattern), to_spans)


def _score_in_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )
    score = F.lit(recognizer.score)
    for words, delta in (
        (recognizer.supporting, _CONTEXT_BOOST),
        (recognizer.doubting, -_CONTEXT_PENALTY),
    ):
        if words:
            keyword_pattern = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
            )
            score += F.when(context.rlike(keyword_pattern), delta).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing UTF-32 bytes to avoid a string scan per slice."""

    def rebuild_text(sorted_spans: Column, max_ends: Column, encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(
                encoded, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(_UTF32_BOM), part), "UTF-32")

        def render_segment(span: Column, idx: Column) -> Column:
            prev_end = null_to_zero(F.get(max_ends, idx - 1))
            segment = F.concat(slice_text(prev_end, span["start"]), span["placeholder"])
            return F.when(span["start"] >= prev_end, segment)

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, render_segment), tail)

    def replace_spans(sorted_spans: Column) -> Column:
        parts = build_struct(
            reach=prefix_scan(sorted_spans["end"], F.greatest),
            encoded=F.encode(text, "UTF-32"),
        )
        return let(
            parts,
            lambda bound: rebuild_text(sorted_spans, bound["reach"], bound["encoded"]),
        )

    def to_sortable_span(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        start, end = span["start"], span["end"]
        return build_struct(
            start=start, longest_first=-end, end=end, placeholder=placeholder
        )

    return let(F.sort_array(F.transform(spans, to_sortable_span)), replace_spans)
