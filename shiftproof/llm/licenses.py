"""License detection using an exact set-similarity join between text blocks and license templates.

A block matches a template if it contains enough of the template's distinct words. The join uses
prefix filtering: both sides sort their words by ascending corpus frequency. Two sets that share
`needed` words must then share one before the last `needed - 1` of either, so only those prefixes
are joined. The prefixes consist of rare words, which keeps the number of candidate pairs small.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.arrays import let
from shiftproof.functions.logic import build_struct
from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import (
    ascii_lower,
    create_lookup_table,
    find_matches,
    text_or_empty,
    with_struct_fields,
)
from shiftproof.llm.license_templates import TEMPLATES, Template
from shiftproof.operators.keyed import lookup
from shiftproof.scratch import materialize

# Words are runs of letters, digits and non-ASCII characters. Separators are listed individually
# because Java regex then uses a lookup table, which is several times faster than testing ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Bounds the word counts collected to the driver and the size of the broadcast index.
_MAX_TEMPLATE_WORDS = 100_000
_INDEX_SCHEMA = (
    "token string, template_at int, template_tokens array<string>, needed int, "
    "wording array<string>, template string, label string, verbatim boolean"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    block_words: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, `findings`, distinct `labels` and top containment `score`.

    Blocks overlap by half, so any passage of up to half a block is fully contained in one. A
    finding is a block that contains at least a `threshold` fraction of a template's distinct words.
    Its fields are `start` (zero-based word offset), `template`, `label` and `containment` (the
    fraction matched). Verbatim templates require an exact phrase match and produce one finding per
    occurrence.

    Null and empty texts have no findings and score 0. Texts are never truncated. The output has one
    row per input row: duplicate rows get the same result and empty input produces empty output.
    Findings are sorted by their fields, in the order listed above.
    """
    _validate_scan_settings(templates, threshold, block_words)
    text = text_or_empty(text_column)
    texts = docs.select(
        build_struct(id=column_named(id_column), digest=F.xxhash64(text)).alias(
            "document"
        ),
        text.alias("text"),
    )
    words = find_matches(ascii_lower(F.col("text")), _WORD_PATTERN)
    token_order = _sort_words_by_frequency(texts, words, templates)
    index = _build_prefix_index(templates, token_order, threshold)

    def build_scan_fields(doc_words: Column) -> Column:
        n_words = F.size(doc_words).cast("long")
        return build_struct(
            n_words=n_words,
            blocks=_build_candidate_blocks(doc_words, block_words, token_order, index),
        )

    scanned = materialize(
        with_struct_fields(texts, let(words, build_scan_fields)).drop("text")
    )
    blocks = scanned.select("document", F.inline("blocks"))
    findings = _build_findings(_find_similar_pairs(blocks, index), block_words)
    findings_by_doc = findings.groupBy("document").agg(
        F.collect_set("finding").alias("findings")
    )

    sorted_findings = F.sort_array(F.coalesce("findings", F.array()))
    return lookup(scanned, findings_by_doc, ["document"]).select(
        F.col("document.id").alias(id_column),
        "n_words",
        sorted_findings.alias("findings"),
        F.sort_array(F.array_distinct(sorted_findings["label"])).alias("labels"),
        F.coalesce(F.array_max(sorted_findings["containment"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _validate_scan_settings(
    templates: Sequence[Template], threshold: float, block_words: int
) -> None:
    lengths = [len(_tokenize_template(template)) for template in templates]
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if not 0 < sum(lengths) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have 1 to {_MAX_TEMPLATE_WORDS} words together"
        )
    if not all(0 < length <= block_words // 2 for length in lengths):
        raise ValueError("Every template needs a word and must fit into half a block")


def _sort_words_by_frequency(
    texts: DataFrame, words: Column, templates: Sequence[Template]
) -> list[str]:
    """Sort template words by ascending corpus frequency. Other words cannot affect the overlap."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template)}
    )
    occurrences = texts.select(F.explode(words).alias("word")).filter(
        F.col("word").isin(vocabulary)
    )
    word_counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: word_counts.get(word, 0))


def _build_prefix_index(
    templates: Sequence[Template], token_order: list[str], threshold: float
) -> list[dict]:
    rank = {word: pos for pos, word in enumerate(token_order)}
    index = []
    for template in templates:
        template_words = _tokenize_template(template)
        tokens = sorted(set(template_words), key=rank.get)
        min_containment = 1 if template.verbatim else threshold
        min_overlap = next(
            count
            for count in range(len(tokens) + 1)
            if count / len(tokens) >= min_containment
        )
        entry = {
            "template_tokens": tokens,
            "needed": min_overlap,
            "wording": template_words,
            "template": template.text,
            "label": template.label,
            "verbatim": template.verbatim,
        }
        prefix = tokens[: len(tokens) - min_overlap + 1]
        index += [
            {"token": token, "template_at": pos, **entry}
            for pos, token in enumerate(prefix)
        ]
    return index


def _build_candidate_blocks(
    words: Column, block_words: int, token_order: list[str], index: list[dict]
) -> Column:
    """Return blocks that contain an indexed word, each with its template words as sorted `tokens`.

    All other words are set to null in `block`, which is only used to match verbatim templates.
    """
    indexed_tokens = sorted({entry["token"] for entry in index})

    def has_indexed_token(word_array: Column) -> Column:
        return F.exists(word_array, lambda word: word.isin(indexed_tokens))

    def slice_block(start: Column) -> Column:
        return F.slice(words, start + 1, block_words)

    def build_block_struct(start: Column) -> Column:
        tokens = F.array_intersect(
            F.split(F.lit(" ".join(token_order)), " "), slice_block(start)
        )
        block = F.transform(
            slice_block(start), lambda word: F.when(word.isin(token_order), word)
        )
        return build_struct(block_start=start, block=block, tokens=tokens)

    starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(block_words // 2))
    candidate_starts = F.filter(
        starts, lambda start: has_indexed_token(slice_block(start))
    )
    return F.when(
        has_indexed_token(words), F.transform(candidate_starts, build_block_struct)
    )


def _find_similar_pairs(blocks: DataFrame, index: list[dict]) -> DataFrame:
    """Return each block-template pair meeting the minimum overlap once, with its `containment`."""
    block_size = F.size("tokens")
    template_size = F.size("template_tokens")
    min_overlap = F.col("needed")
    global_min_overlap = min(entry["needed"] for entry in index)
    prefix = F.slice(
        "tokens", 1, F.greatest(block_size - global_min_overlap + 1, F.lit(0))
    )
    probes = blocks.select("*", F.posexplode(prefix).alias("block_at", "token"))
    broadcast_index = F.broadcast(
        create_lookup_table(blocks.sparkSession, _INDEX_SCHEMA, index)
    )

    length_filter = block_size >= min_overlap
    positional_filter = (
        F.least(block_size - F.col("block_at"), template_size - F.col("template_at"))
        >= min_overlap
    )
    candidates = probes.join(broadcast_index, "token").filter(
        length_filter & positional_filter
    )

    shared_tokens = F.array_intersect("template_tokens", "tokens")
    is_first_shared_token = F.get(shared_tokens, 0) == F.col("token")
    verified = candidates.filter(
        is_first_shared_token & (F.size(shared_tokens) >= min_overlap)
    )
    return verified.withColumn("containment", F.size(shared_tokens) / template_size)


def _build_findings(pairs: DataFrame, block_words: int) -> DataFrame:
    def matches_phrase_at(offset: Column) -> Column:
        return F.slice("block", offset + 1, F.size("wording")) == F.col("wording")

    first_half = F.sequence(F.lit(0), F.lit(block_words // 2 - 1))
    offsets = F.when(
        F.col("verbatim"), F.filter(first_half, matches_phrase_at)
    ).otherwise(F.lit([0]))
    start = (F.col("block_start") + F.col("offset")).alias("start")
    finding = F.struct(start, "template", "label", "containment").alias("finding")
    return pairs.withColumn("offset", F.explode(offsets)).select("document", finding)
