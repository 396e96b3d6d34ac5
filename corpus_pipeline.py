"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the `documents` schema.
Every stage is materialized to Parquet, so losing an executor recomputes at most part of one stage.

All stages process texts without truncation, treat null text as empty, treat a null source as its own source,
and return empty output for empty input. Extra columns pass through, regardless of name, until packing drops them.
Duplicate rows are processed identically, except that near-duplicate removal keeps only one of them.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardflow.llm.mixing import cyclic_weights, mix_sources
from yardflow.llm.packing import pack_documents
from yardflow.llm.quality import filter_by_quality_score
from yardflow.llm.queries import (
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    fit_quality_model_from_labels,
)
from yardflow.llm.secret_scan import redact_secrets
from yardflow.llm.simhash import drop_near_duplicates
from yardflow.llm.tokens import get_vocabulary_path
from yardflow.llm.words import word_count
from yardflow.session import create_session
from yardflow.sources.extracts import read_table
from yardflow.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the positive examples in `labels` and drop the documents it rejects."""
    return filter_by_quality_score(
        docs,
        fit_quality_model_from_labels(docs, read_table(spark, data_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the first document of each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust `n_chars` by the change in length. No documents are dropped."""
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3. Emits one row per sampled copy, at most three per document."""
    return mix_sources(docs, F.array("source"), word_count(), cyclic_weights).copies


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences. Returns one row per chunk with its token ids."""
    return pack_documents(docs, get_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_by_source),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` Parquet table in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks to Parquet."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder to write Parquet to")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
