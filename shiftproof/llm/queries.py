"""Predefined corpus queries over a directory of `documents`, `pages` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.llm.embedding_dedup import CollisionCountingConfig, cluster_embeddings
from shiftproof.llm.language_id import identify_languages, train_language_models
from shiftproof.llm.license_templates import SOFTWARE_LICENSE_NAMES
from shiftproof.llm.licenses import scan_licenses
from shiftproof.llm.mixing import assign_cyclic_weights, with_copies
from shiftproof.llm.packing import pack_documents
from shiftproof.llm.personal_data import with_personal_data
from shiftproof.llm.quality import with_quality_metrics
from shiftproof.llm.simhash import SimHashConfig, cluster_by_simhash
from shiftproof.llm.token_counts import count_tokens
from shiftproof.llm.url_filter import (
    ALLOW,
    BLOCK,
    SITE,
    BLOCKLIST_RULES,
    create_rule_table,
    with_url_verdict,
)
from shiftproof.llm.vocabularies import read_rank_file, resolve_tokenizer_path
from shiftproof.sources.folder import read_table

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
TEXT_DEDUP_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
EMBEDDING_DEDUP_CONFIG = CollisionCountingConfig(threshold=0.93)
WEIGHT_CYCLE = 3
MAX_COPIES = 3
BASE_KINDS = ("email", "ip", "card", "phone")
BASE_RULES = ("too_short", "repeated_phrases")
SITE_RULES = (
    (BLOCK, SITE, "net/"),
    (ALLOW, SITE, "example.net/en/"),
    (BLOCK, SITE, "example.com/de/"),
    (ALLOW, SITE, "org/fr/"),
)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train language models on 75% of the documents and predict every document's language."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = read_rank_file(resolve_tokenizer_path(MULTILINGUAL_PIECES))
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with its licenses and locate mentions of MIT, Apache or the GPL."""
    license_names = [template.text for template in SOFTWARE_LICENSE_NAMES]
    base = F.filter("findings", lambda finding: finding["template"].isin(license_names))
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"),
        F.array_max(base["start"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the PII in each document without exposing the matched text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens; return the pieces with checksums."""
    docs = read_table(spark, sf_dir, "documents")
    return checksummed_pieces(docs).drop("tokens")


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with the CRC-32 of its tokens."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID
    ).select(
        *("doc_id", "start", "length"),
        F.crc32("tokens").alias("ids_crc32"),
        *(
            "doc_tokens",
            "sequence_id",
            "offset",
            "copy",
            "tier",
            "step_id",
            "rank",
            "tokens",
        ),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it is kept for training."""
    return with_quality_metrics(read_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.exists("failed_rules", lambda name: name.isin(*BASE_RULES)).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its site `rule`, falling back to a `pattern` match."""
    rules = create_rule_table(spark, [*SITE_RULES, *BLOCKLIST_RULES])
    is_site_rule = F.col("rule_kind") == SITE
    return with_url_verdict(read_table(spark, sf_dir, "pages"), rules).select(
        *("page_id", "host", "path"),
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 3."""
    clusters = cluster_by_simhash(
        read_table(spark, sf_dir, "documents"), TEXT_DEDUP_CONFIG
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return cluster_embeddings(
        read_table(spark, sf_dir, "embeddings"), EMBEDDING_DEDUP_CONFIG
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's copy count in a mix whose source weights cycle through 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = with_copies(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), max_copies=MAX_COPIES
    )
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_size, "rate", "copies"
    )
