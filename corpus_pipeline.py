"""Transform raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its
output is materialized as Parquet, so losing an executor requires recomputing at most one stage.
All stages except the last preserve the `documents` schema. Extra columns pass through unchanged,
and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.llm.expressions import unique_column_name
from shiftproof.llm.mixing import assign_cyclic_weights, mix_sources
from shiftproof.llm.personal_data import redact_personal_data
from shiftproof.llm.quality import filter_quality_documents
from shiftproof.llm.queries import (
    MAX_COPIES,
    TEXT_DEDUP_CONFIG,
    WEIGHT_CYCLE,
    checksummed_pieces,
)
from shiftproof.llm.simhash import drop_near_duplicates
from shiftproof.scratch import materialize
from shiftproof.session import build_session
from shiftproof.sources.folder import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    There is no maximum document length. Duplicate rows are either all kept or all dropped.
    """
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, comparing full texts.

    Duplicate rows are reduced to one. Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, TEXT_DEDUP_CONFIG)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII anywhere in the text with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. Rows with no PII or no text are unchanged.
    """
    original_col = unique_column_name(docs, "original")
    redacted = redact_personal_data(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match source weights that cycle through 1, 2, 3.

    Copies keep their ID. A null source sorts last, and documents with no words are dropped.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), max_copies=MAX_COPIES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning each piece with its tokens.

    Rows that share an ID are numbered in the `copy` column. Null or empty text produces a single
    end-of-document token, and long text spans multiple sequences.
    """
    return checksummed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
