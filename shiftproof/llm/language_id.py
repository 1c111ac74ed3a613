"""Language identification with unigram models, marginalised over all segmentations of a text.

Each language has its own distribution over a fixed, shared subword vocabulary. The distributions
are trained with expectation maximisation (EM) on the word counts of the labelled texts. Inference
uses the forward algorithm to select the most probable language. Scoring is case-insensitive and
ignores words that contain no letters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.text import column_named
from shiftproof.llm.expressions import schema_with_id, text_or_empty
from shiftproof.llm.lattice import Lattice, Trie, build_trie
from shiftproof.llm.words import WordCache, rebatch_by_size, slice_by_bytes, split_words
from shiftproof.scratch import materialize

UNDETERMINED = "und"
# Limit on vocabulary size times language count. Bounds the data collected to the driver during
# training and the size of the broadcast model.
_MAX_PARAMETERS = 16_000_000
# Probability mass distributed uniformly over all pieces to avoid zero probabilities.
_SMOOTHING = 1e-3
# Weight of the mean across languages in each word's likelihood. Caps the influence of a single
# word, so that a foreign-language quotation cannot outweigh the longer text around it.
_INTERPOLATION_WEIGHT = 0.05
_LATTICE_BYTES = 256 << 10
_LATTICE_CELLS = 4 << 20


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. `log_probabilities` has shape (pieces, languages)."""

    languages: list[str]
    trie: Trie
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def train_language_models(
    docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Train unigram models on the full text of every labelled row that contains a letter.

    All single bytes are added to `pieces` as a fallback, so that any text can be segmented. Rows
    are not deduplicated. If there are no usable rows, the result contains no languages.
    """
    pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
    labelled = docs.select(
        column_named(language_column).cast("string").alias("language"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))

    max_languages = _MAX_PARAMETERS // len(pieces)
    doc_counts = dict(
        sorted(labelled.groupBy("language").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"This vocabulary leaves room for at most {max_languages} languages"
        )

    partial_counts = labelled.mapInArrow(
        _count_words, "language string, word binary, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )
    languages = list(doc_counts)
    trie = build_trie(pieces)
    log_probabilities = np.full(
        (len(pieces), len(languages)), -np.log(len(pieces)), np.float32
    )
    for _ in range(iterations if languages else 0):
        expected_counts = _compute_expected_counts(
            word_counts, languages, trie, log_probabilities
        )
        smoothed = (1 - _SMOOTHING) * expected_counts / expected_counts.sum(
            axis=0
        ) + _SMOOTHING / len(pieces)
        log_probabilities = np.log(smoothed).astype(np.float32)
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModels(languages, trie, log_probabilities, np.log(priors))


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, predicted language (`lang_pred`) and confidence `score` from 0 to 1.

    The score is the language's posterior probability given one average word. Unlike the posterior
    given all words, it stays low for mixed and ambiguous texts regardless of their length.

    The prediction is 'und' with score 0 if the text is null or contains no letters, or if `models`
    contains no languages. Ties resolve to the language that sorts first. Each text is scored
    independently, without truncation or a shuffle, so duplicate rows get the same prediction and
    empty input produces empty output.
    """
    text = F.make_valid_utf8(text_or_empty(text_column))
    texts = docs.select(
        column_named(id_column).alias("id"),
        F.when(text.rlike(r"\p{L}"), text).otherwise("").alias("text"),
    )
    languages = models.languages
    log_priors = models.log_priors
    if not languages:
        undetermined = texts.select("id", F.lit(UNDETERMINED), F.lit(0.0))
        return undetermined.toDF(id_column, "lang_pred", "score")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (models.trie, models.log_probabilities)
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(
            lambda words: _compute_word_log_likelihoods(words, *broadcast_model.value)
        )
        for batch in rebatch_by_size(batches):
            totals = cache.totals(pc.utf8_lower(batch["text"]))
            scores = (totals[:, 1:] + log_priors) / np.maximum(totals[:, :1], 1)
            predictions = pa.array(languages).take(scores.argmax(axis=1))
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            is_empty = pc.equal(batch["text"], "")
            columns = [
                pc.if_else(is_empty, UNDETERMINED, predictions),
                pc.if_else(is_empty, 0.0, posterior),
            ]
            yield pa.record_batch([batch["id"], *columns], ["id", "lang_pred", "score"])

    schema = schema_with_id(texts, "lang_pred string, score double")
    return texts.mapInArrow(predict_batches, schema).withColumnRenamed("id", id_column)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words, counts = (
                split_words(pc.utf8_lower(texts)).values.value_counts().flatten()
            )
            columns = [pa.repeat(language, len(words)), words.cast(pa.binary()), counts]
            yield pa.record_batch(columns, ["language", "word", "count"])


def _compute_expected_counts(
    word_counts: DataFrame,
    languages: list[str],
    trie: Trie,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected piece counts per language over all segmentations (the E-step)."""
    shape = log_probabilities.shape
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (trie, log_probabilities)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (local_trie, local_log_probs), expected_counts = (
            broadcast_model.value,
            np.zeros(shape),
        )
        for batch in batches:
            language_ids = pc.index_in(
                batch["language"], pa.array(languages)
            ).to_numpy()
            counts = batch["count"].to_numpy()
            for chunk in slice_by_bytes(batch["word"], _LATTICE_BYTES):
                lattice = Lattice(local_trie, batch["word"][chunk])
                lattice.add_expected_uses(
                    expected_counts, local_log_probs, language_ids[chunk], counts[chunk]
                )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            [nonzero_indices, expected_counts.flat[nonzero_indices]], ["cell", "uses"]
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell long, uses double"
    )
    aggregated = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.destroy()
    totals = np.zeros(shape)
    totals.flat[aggregated["cell"].to_numpy()] = aggregated["uses"].to_numpy()
    return totals


def _compute_word_log_likelihoods(
    words: pa.Array, trie: Trie, log_probabilities: np.ndarray
) -> pa.Array:
    """Return [1, *relative log likelihoods by language] per word, or zeros if it has no letters."""
    num_languages = log_probabilities.shape[1]
    chunks = slice_by_bytes(words, min(_LATTICE_BYTES, _LATTICE_CELLS // num_languages))
    lattices = (Lattice(trie, words[chunk]) for chunk in chunks)
    log_likelihoods = np.vstack(
        [lattice.log_likelihoods(log_probabilities) for lattice in lattices]
    )
    # Only the ratios between languages matter, so subtract the maximum for numerical stability.
    ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    interpolated = (
        1 - _INTERPOLATION_WEIGHT
    ) * ratios + _INTERPOLATION_WEIGHT * ratios.mean(axis=1, keepdims=True)
    has_letter = pc.match_substring_regex(words.cast(pa.large_string()), r"\pL")
    mask = has_letter.to_numpy(zero_copy_only=False)[:, None]
    rows = np.hstack([mask, mask * np.log(interpolated)])
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), num_languages + 1)
