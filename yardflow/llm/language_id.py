"""Language identification with unigram models that marginalize over all segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities,
estimated by expectation maximization (Kudo, "Subword regularization", ACL 2018). A text's likelihood
in a language is the sum over all segmentations of its words into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.llm.frames import HASH_RANGE, seeded_hash
from yardflow.llm.segmentation import MAX_WORD_BYTES, Vocabulary, build_lattices
from yardflow.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    text_bytes,
    iter_text_chunks,
    with_text_udf_columns,
)
from yardflow.llm.words import LETTERS, Words, fold_case
from yardflow.operators.relational import collect_bounded, create_literal_df
from yardflow.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# The model is broadcast, so exceeding this number of languages raises an error.
MAX_LANGUAGES = 500

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 0.01

WORDS_PER_LATTICE = 16_384
LANGUAGES_PER_PASS = 8


@dataclass(frozen=True)
class LanguageProfiles:
    """The probability of each vocabulary piece (rows) in each language (columns)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    probabilities: np.ndarray


def _tokenize(texts: list[bytes]) -> Words:
    """Split texts into case-folded runs of letters. Digits and ASCII punctuation carry little language signal."""
    return Words.of(fold_case(texts), LETTERS).cut(MAX_WORD_BYTES)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language_id in batch["language"].unique().to_pylist():
        yield language_id, batch.filter(pc.equal(batch["language"], language_id))


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    for language_id, rows in _group_by_language(batch):
        for _, texts in iter_text_chunks(rows["text"]):
            words, counts = _tokenize(texts).to_arrow().value_counts().flatten()
            yield np.full(len(words), language_id), words, counts


def _compute_expected_counts(
    profiles_bc: Broadcast[LanguageProfiles], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    profiles = profiles_bc.value
    expected_counts = np.zeros_like(profiles.probabilities)
    for language_id, rows in (
        group for batch in batches for group in _group_by_language(batch)
    ):
        piece_probs = profiles.probabilities[:, language_id].copy()
        word_counts = rows["uses"].to_numpy()
        for word_indices, lattice in build_lattices(
            rows["word"], profiles.vocabulary, WORDS_PER_LATTICE
        ):
            expected_counts[:, language_id] += lattice.expected_pieces(
                piece_probs, word_counts[word_indices]
            )
    yield *expected_counts.nonzero(), expected_counts[expected_counts.nonzero()]


def _run_em_step(
    profiles: LanguageProfiles, word_counts_df: DataFrame
) -> LanguageProfiles:
    """Run one iteration of expectation maximization and return the updated profiles."""
    profiles_bc = word_counts_df.sparkSession.sparkContext.broadcast(profiles)
    expected_df = map_partitions(
        word_counts_df,
        partial(_compute_expected_counts, profiles_bc),
        "piece int, language int, uses double",
    )
    piece_ids, language_ids, totals = map(
        np.asarray,
        expected_df.groupBy("piece", "language").sum("uses").toArrow().columns,
    )
    profiles_bc.unpersist()
    counts = np.zeros_like(profiles.probabilities)
    counts[piece_ids, language_ids] = totals
    piece_probs = counts / np.maximum(counts.sum(axis=0), 1)
    return replace(
        profiles, probabilities=(1 - SMOOTHING) * piece_probs + SMOOTHING / len(counts)
    )


@scratch_scope()
def learn_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 4000,
    rounds: int = 3,
    seed: int = 0,
) -> LanguageProfiles:
    """Train a profile for each language from the documents with a non-null `lang` label.

    A language with more than `documents_per_language` documents is trained on a seeded sample of
    about that many full texts. The priors use the document counts before sampling.
    """
    labeled_df = docs.select("doc_id", F.col("lang").cast("string"), "text").dropna(
        subset=["lang"]
    )
    doc_counts = dict(
        sorted(
            collect_bounded(
                labeled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    cutoffs = [
        (
            lang,
            language_id,
            min(HASH_RANGE, HASH_RANGE * documents_per_language // doc_count),
        )
        for language_id, (lang, doc_count) in enumerate(doc_counts.items())
    ]
    cutoffs = create_literal_df(
        docs.sparkSession, cutoffs, "lang string, language int, cutoff long"
    )
    sample_df = labeled_df.join(F.broadcast(cutoffs), "lang").filter(
        seeded_hash("doc_id", seed) < F.col("cutoff")
    )
    counts_df = map_batches(
        sample_df.select("language", text_bytes()),
        _count_words,
        "language int, word binary, uses long",
    )
    counts_df = materialize(
        counts_df.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
    )

    uniform_probs = np.full((vocabulary.size, len(doc_counts)), 1 / vocabulary.size)
    profiles = LanguageProfiles(
        vocabulary, tuple(doc_counts), np.log(list(doc_counts.values())), uniform_probs
    )
    for _ in range(rounds):
        profiles = _run_em_step(profiles, counts_df)
    return profiles


def _compute_log_likelihoods(
    profiles: LanguageProfiles, texts: list[bytes]
) -> np.ndarray:
    words = _tokenize(texts)
    encoded = words.to_arrow().dictionary_encode()
    word_scores = np.empty(
        (len(profiles.languages), len(encoded.dictionary)), np.float32
    )
    for word_indices, lattice in build_lattices(
        encoded.dictionary, profiles.vocabulary, WORDS_PER_LATTICE
    ):
        for start in range(0, len(word_scores), LANGUAGES_PER_PASS):
            lang_slice = slice(start, start + LANGUAGES_PER_PASS)
            word_scores[lang_slice, word_indices] = lattice.log_likelihoods(
                np.ascontiguousarray(profiles.probabilities[:, lang_slice])
            ).T
    return np.column_stack(
        [
            words.sum_per_text(lang_scores.take(encoded.indices))
            for lang_scores in word_scores
        ]
    )


def _predict_languages(
    profiles_bc: Broadcast[LanguageProfiles], texts: list[bytes]
) -> Columns:
    profiles = profiles_bc.value
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    log_joint = _compute_log_likelihoods(profiles, texts) + profiles.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letters = np.array(
        [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
    )
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    return (
        labels[np.where(has_letters, log_joint.argmax(axis=1), -1)],
        posterior * has_letters,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the most likely language of each full text, `lang_pred`, and its posterior probability, `score`.

    A text that is null or has no letters gets `und` with score 0, as does every text if `profiles` has no
    languages. Ties go to the language that sorts first by code point. A run of letters longer than
    `MAX_WORD_BYTES` bytes is split into several words. Every row, including duplicates, is scored
    independently from its text alone. Existing `lang_pred` and `score` columns are replaced, and all
    other columns are preserved. Empty input gives an empty result.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_text_udf_columns(
        docs, partial(_predict_languages, profiles_bc), "lang_pred string, score double"
    )
