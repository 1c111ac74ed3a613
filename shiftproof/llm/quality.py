"""Threshold-based text quality rules, compiled into a single projection."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.arrays import let
from shiftproof.functions.logic import build_struct
from shiftproof.llm.expressions import (
    WORD_PATTERN,
    find_matches,
    text_or_empty,
    with_struct_fields,
)

_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds, `least` and `most`, on a metric or on its ratio to the `per` metric."""

    name: str
    measure: str
    per: str | None = None
    least: float = -inf
    most: float = inf


RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("odd_word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("many_symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_lettered_words", "n_lettered_words", per="n_words", least=0.7),
    Rule("many_capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("mostly_bullets", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("many_cut_lines", "n_cut_lines", per="n_lines", most=0.3),
)

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


def with_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the `compute_quality_metrics` fields, `failed_rules`, and `kept` (true if none failed).

    Each row is evaluated independently, without a shuffle, so duplicate rows get the same result
    and empty input yields empty output. A null text is treated as empty: all its metrics are 0. A
    ratio passes if its denominator is 0 or it equals the threshold. Long texts are processed in
    full, in O(n log n) time.
    """

    def apply_rules(metrics: Column) -> Column:
        failures = [F.when(_violates_rule(metrics, rule), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*failures).cast("array<string>"))
        return metrics.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs,
        let(
            compute_quality_metrics(text_or_empty(text_column), stop_words), apply_rules
        ),
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `with_quality_metrics` marks as `kept`, with their original columns."""
    wrapped = docs.select(
        F.struct("*").alias("row"), text_or_empty(text_column).alias("text")
    )
    return (
        with_quality_metrics(wrapped, rules, stop_words).filter("kept").select("row.*")
    )


def compute_quality_metrics(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics that rules can reference. Line counts skip wordless lines.

    `n_dup_lines` counts duplicates of an earlier line, `n_cut_lines` counts lines ending in an
    ellipsis, and `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """

    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lettered_words": _count(words, lambda word: word.rlike(r"\p{L}")),
            "n_stop_words": _count(
                words, lambda word: F.lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count(lines, lambda line: line.rlike(r"\A\s*+[-*•]\s")),
            "n_cut_lines": _count(
                lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z")
            ),
        }
        return build_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        build_struct(words=find_matches(text, WORD_PATTERN), lines=content_lines),
        build_metrics,
    )


def _violates_rule(metrics: Column, rule: Rule) -> Column:
    value = F.try_divide(
        metrics[rule.measure], metrics[rule.per] if rule.per else F.lit(1)
    )
    return ~value.between(rule.least, rule.most)


def _count(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting numeric hashes rules out most n-grams; only those with equal hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def decode_key(key: Column) -> Column:
        start = F.pmod(key, 1 << _POSITION_BITS).cast("int")
        return build_struct(text=F.concat_ws(" ", *get_ngram(start)), start=start)

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), encode_key)
    candidates = _find_duplicates_by_key(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, decode_key), lambda ngram: ngram["text"]
    )
    covered = F.transform(
        repeated["start"], lambda idx: F.sequence(idx, idx + _WINDOW_WORDS - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. The items' natural order must sort by key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), filter_duplicates)
