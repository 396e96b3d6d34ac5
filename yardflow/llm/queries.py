"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding, label). Each model excludes one fold of the documents from training
and flags it as `held_out` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardflow.llm.embedding_dedup import find_near_duplicate_vectors
from yardflow.llm.frames import in_fold
from yardflow.llm.language_id import identify_languages, learn_languages
from yardflow.llm.language_model import train_and_score
from yardflow.llm.mixing import cyclic_weights, mix_sources
from yardflow.llm.packing import pack_documents
from yardflow.llm.quality import QualityModel, fit_quality_model, with_quality_score
from yardflow.llm.segmentation import Vocabulary
from yardflow.llm.simhash import find_near_duplicate_groups
from yardflow.llm.tokens import get_vocabulary_path
from yardflow.llm.top_k import find_top_inner_products
from yardflow.llm.toxicity import fit_toxicity_model, with_toxicity
from yardflow.llm.vectors import quantize
from yardflow.llm.words import word_count
from yardflow.operators.relational import join_null_safe
from yardflow.sources.extracts import read_table
from yardflow.sources.scratch import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# The held-out fold for each model, as (number of folds, held-out fold index).
LANGUAGE_FOLD = (5, 0)
QUALITY_FOLD = (4, 2)
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (5, 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 for at most three epochs, reporting the words `taken` per document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix = mix_sources(doc_sizes, F.array("source"), F.col("size"), cyclic_weights)
    with_source_stats = join_null_safe(
        mix.documents.withColumn("copies", F.size("drawn_for")),
        F.broadcast(mix.sources),
        ["source"],
    )
    sampled_words = F.col("size") * F.col("copies")
    return with_source_stats.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.98 within a label) and resulting group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        ),
        ",",
    )


def _count_secrets(kind: str) -> Column:
    return (
        F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_FOLD)
    profiles = learn_languages(
        docs.filter(~is_held_out),
        Vocabulary.from_rank_file(get_vocabulary_path(LANGUAGE_VOCABULARY)),
    )
    return identify_languages(docs, profiles).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), get_vocabulary_path(PACKING_TOKENIZER)
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for each vector whose id is divisible by 20.

    The search covers all vectors, quantised to steps of 1/64.
    """
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 64)
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    extra_cols = scored.drop("doc_id", "text", "score").columns
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def fit_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model on the training folds, with quality 1 documents as positives. No other label is used."""
    training_docs = docs.select("doc_id", "text").filter(~in_fold(*QUALITY_FOLD))
    trusted_docs = training_docs.join(
        labels.filter(F.col("quality") == 1).select("doc_id"), "doc_id", "left_semi"
    )
    return fit_quality_model(trusted_docs, training_docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    return _select_predictions(
        with_quality_score(docs, model), in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus-trained language model and its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model, scores = train_and_score(docs, is_held_out)
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
    )
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = in_fold(*TOXICITY_FOLD)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.join(labels, "doc_id").filter(~is_held_out))
    return _select_predictions(
        with_toxicity(docs, model), is_held_out, TOXICITY_THRESHOLD
    )
