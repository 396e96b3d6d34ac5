"""Toxicity classification with multiple-instance learning: sentence scores from document labels.

A logistic model scores each sentence from its hashed word, prefix and suffix features (`cues`).
Sentence scores are combined with a noisy-OR, so a document is toxic if any sentence is (Maron and
Lozano-Pérez, "A framework for multiple-instance learning", NeurIPS 1997). Training on document-level
labels therefore teaches the model to identify the toxic sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.llm.arrays import (
    Adam,
    flatten,
    to_list_array,
    sizes_to_offsets,
    find_run_starts,
    splitmix64_hash,
    sigmoid,
)
from yardflow.llm.frames import collect_sample, seeded_sample, with_offsets
from yardflow.llm.tasks import (
    Columns,
    map_batches,
    text_bytes,
    iter_text_chunks,
    with_text_udf_columns,
)
from yardflow.llm.words import LETTERS_AND_DIGITS, Words, fold_case
from yardflow.sources.scratch import materialize, scratch_scope

PREFIX_BYTES = (4, 5, 6, 7)
SUFFIX_BYTES = 5
FEATURE_HASH_BITS = 44

# Minimum G-test statistic for a feature to be selected.
MIN_EVIDENCE = 7.0
# Minimum effect size: the estimated fraction of otherwise non-toxic documents that the feature makes toxic.
# In a large sample even common words are significant, if only because toxic texts are slightly longer.
MIN_POWER = 0.1

TRAINING_STEPS = 600
LEARNING_RATE = 0.1
L1_PENALTY = 0.1
L2_PENALTY = 0.0125
# Fraction of sentences masked per step, so that one toxic sentence doesn't explain away others in its document.
DROPOUT = 0.3
NON_TOXIC_LOGIT = -12.0

_IS_SENTENCE_TERMINATOR = bytes(chr(byte) in ".!?\n" for byte in range(256))


def _find_sentence_ends(buffer: bytes) -> np.ndarray:
    """Return the byte offset after each newline, and after each '.', '!' or '?' followed by a space."""
    data = np.frombuffer(buffer + b" ", np.uint8)
    terminators = np.flatnonzero(
        np.frombuffer(buffer.translate(_IS_SENTENCE_TERMINATOR), bool)
    )
    return (
        terminators[
            (data[terminators] == ord("\n")) | (data[terminators + 1] == ord(" "))
        ]
        + 1
    )


def _hash_features(words: Words) -> Iterator[np.ndarray]:
    """Yield an array of per-word hashes for each feature type."""
    features_by_type = [
        words.hashes(),
        *map(words.beginnings, PREFIX_BYTES),
        words.endings(SUFFIX_BYTES),
    ]
    for type_id, values in enumerate(features_by_type):
        yield (
            splitmix64_hash(values + np.uint64(type_id << 56))
            >> (64 - FEATURE_HASH_BITS)
        ).view(np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[find_run_starts(keys)]


@dataclass(frozen=True)
class Sentences:
    """Sentences with at least one word in a batch of texts. Feature index `cue[i]` occurs in sentence `holder[i]`."""

    text: np.ndarray
    # Index of each sentence among all segments between sentence boundaries, including those without words.
    stretch: np.ndarray
    holder: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], cues: np.ndarray) -> Sentences:
        """Split texts into sentences and match them against the feature hashes in `cues`."""
        words = Words.of(fold_case(texts), LETTERS_AND_DIGITS)
        words_before = np.searchsorted(words.starts, _find_sentence_ends(words.buffer))
        word_counts = np.diff(words_before, prepend=0)
        segment_ids = np.flatnonzero(word_counts)
        word_to_sentence = np.repeat(
            np.arange(len(segment_ids)), word_counts[segment_ids]
        )
        vocab_ids = (
            pc.index_in(np.concatenate(list(_hash_features(words))), pa.array(cues))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(vocab_ids >= 0)
        sentence_ids, feature_ids = np.divmod(
            _distinct(
                word_to_sentence[hits % len(word_to_sentence)] * len(cues)
                + vocab_ids[hits]
            ),
            len(cues),
        )
        return cls(
            words.text[words_before[segment_ids] - 1],
            segment_ids,
            sentence_ids,
            feature_ids,
        )


def _compute_spans(
    texts: list[bytes], doc_ids: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's start and end in its text, in code points, excluding surrounding whitespace."""
    words = Words.of(texts)
    boundaries = np.searchsorted(
        words.starts, np.append(0, _find_sentence_ends(words.buffer))
    )
    byte_offsets = np.stack(
        [
            words.text_starts[doc_ids],
            words.starts[boundaries[segment_ids]],
            words.ends[boundaries[segment_ids + 1] - 1],
        ]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(words.data >> 6 == 0b10), byte_offsets
    )
    return start - doc_start, end - doc_start


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where a sentence's logit is `bias` plus the `weights` of its distinct features (`cues`).

    `leak` is the background logit for toxicity that no feature explains. Without it, such texts
    would inflate the bias, and any sufficiently long text would be classified as toxic.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, threshold: float, texts: list[bytes]) -> Columns:
        """Return each text's toxicity probability and the spans of its sentences scoring at least `threshold`."""
        sentences = Sentences.of(texts, self.cues)
        logits = self.bias + np.bincount(
            sentences.holder, self.weights[sentences.cue], len(sentences.text)
        )
        scores = 1 - sigmoid(-self.leak) * np.exp(
            -np.bincount(sentences.text, np.logaddexp(0, logits), len(texts))
        )
        flagged = np.flatnonzero(sigmoid(logits) >= threshold)
        start, end = _compute_spans(
            texts, sentences.text[flagged], sentences.stretch[flagged]
        )
        spans = pa.StructArray.from_arrays(
            [start, end, sigmoid(logits[flagged])], ["start", "end", "score"]
        )
        return scores, to_list_array(
            spans, np.bincount(sentences.text[flagged], minlength=len(texts))
        )


def _count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each feature's document frequency per chunk, overall and among toxic documents."""
    for rows, texts in iter_text_chunks(batch["text"]):
        words, labels = (
            Words.of(fold_case(texts), LETTERS_AND_DIGITS),
            batch["toxic"][rows].to_numpy(),
        )
        keys = _distinct(
            np.concatenate(
                [hashes * len(texts) + words.text for hashes in _hash_features(words)]
            )
        )
        features, doc_ids = np.divmod(keys, len(texts))
        starts = find_run_starts(features)
        yield features[starts], np.diff(starts, append=len(features)), np.add.reduceat(
            labels[doc_ids], starts
        )


def _select_features(sample_df: DataFrame) -> np.ndarray:
    """Return all features significantly overrepresented in toxic documents, by descending G statistic."""
    num_docs, num_toxic = sample_df.agg(F.count("*"), F.sum("toxic")).first()
    if not num_toxic or num_toxic == num_docs:
        return np.zeros(0, np.int64)
    counts_df = map_batches(
        sample_df.select("toxic", text_bytes()),
        _count_features,
        "cue long, holders long, toxic long",
    )
    counts_df = counts_df.groupBy("cue").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )

    def compute_g_term(group_size: Column, toxic_count: Column) -> Column:
        cells = (
            (toxic_count, num_toxic / num_docs),
            (group_size - toxic_count, 1 - num_toxic / num_docs),
        )
        return sum(
            F.when(
                observed > 0, 2 * observed * F.log(observed / (group_size * rate))
            ).otherwise(0)
            for observed, rate in cells
        )

    doc_freq = F.col("holders")
    toxic_count = F.col("toxic")
    g_statistic = compute_g_term(doc_freq, toxic_count) + compute_g_term(
        num_docs - doc_freq, num_toxic - toxic_count
    )
    effect_size = (toxic_count / doc_freq - num_toxic / num_docs) / (
        1 - num_toxic / num_docs
    )
    selected_df = counts_df.filter(
        (effect_size >= MIN_POWER) & (g_statistic >= MIN_EVIDENCE)
    )
    return selected_df.orderBy(g_statistic.desc(), "cue").toArrow()["cue"].to_numpy()


def _build_feature_bags(cues: np.ndarray, texts: list[bytes]) -> Columns:
    """Return each text's sentence count, and the sentence index and feature index of every feature match."""
    sentences = Sentences.of(texts, cues)
    bag_sizes = np.bincount(sentences.text, minlength=len(texts))
    doc_ids = sentences.text[sentences.holder]
    hit_counts = np.bincount(doc_ids, minlength=len(texts))
    return (
        bag_sizes,
        to_list_array(
            sentences.holder - sizes_to_offsets(bag_sizes)[doc_ids], hit_counts
        ),
        to_list_array(sentences.cue, hit_counts),
    )


def _fit_noisy_or(bags: pa.Table, cues: np.ndarray, seed: int) -> ToxicityModel:
    """Fit non-negative weights by regularised maximum likelihood. Sentences without features are only counted."""
    is_toxic = bags["toxic"].to_numpy() == 1
    bag_sizes = bags["sentences"].to_numpy()
    sample_weights = bags["copies"].to_numpy()
    (sentence_positions, hit_counts), (feature_ids, _) = flatten(
        bags["holders"]
    ), flatten(bags["cues"])
    hit_to_bag = np.repeat(np.arange(len(bags)), hit_counts)
    _, first_hits, sentence_ids = np.unique(
        sizes_to_offsets(bag_sizes)[hit_to_bag] + sentence_positions,
        return_index=True,
        return_inverse=True,
    )
    sentence_to_bag = hit_to_bag[first_hits]
    featureless_counts = bag_sizes - np.bincount(sentence_to_bag, minlength=len(bags))

    # Initialise each weight from the feature's smoothed precision for the toxic class.
    precision = np.bincount(
        feature_ids, (is_toxic * sample_weights)[hit_to_bag], len(cues)
    ) / (np.bincount(feature_ids, sample_weights[hit_to_bag], len(cues)) + 2)
    parameters = np.append(
        -NON_TOXIC_LOGIT * precision**4 / 2,
        [NON_TOXIC_LOGIT * 2 / 3, NON_TOXIC_LOGIT / 3],
    )
    lower_bounds = np.append(np.zeros(len(cues)), [NON_TOXIC_LOGIT] * 2)
    optimiser = Adam()
    rng = np.random.default_rng(seed)
    for _ in range(TRAINING_STEPS):
        weights, (bias, leak), keep_mask = (
            parameters[:-2],
            parameters[-2:],
            rng.random(len(sentence_to_bag)) >= DROPOUT,
        )
        logits = bias + keep_mask * np.bincount(
            sentence_ids, weights[feature_ids], len(sentence_to_bag)
        )
        hazard = np.logaddexp(0, leak) + featureless_counts * np.logaddexp(0, bias)
        hazard += np.bincount(sentence_to_bag, np.logaddexp(0, logits), len(bags))
        hazard_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(hazard.clip(max=50)), 1
        )
        logit_grad = hazard_grad[sentence_to_bag] * sigmoid(logits)
        weight_grad = (
            np.bincount(feature_ids, (keep_mask * logit_grad)[sentence_ids], len(cues))
            + L1_PENALTY
            + L2_PENALTY * weights
        )
        bias_leak_grad = [
            logit_grad.sum() + hazard_grad @ featureless_counts * sigmoid(bias),
            hazard_grad.sum() * sigmoid(leak),
        ]
        parameters = np.maximum(
            parameters
            + LEARNING_RATE
            * optimiser.direction(np.append(weight_grad, bias_leak_grad)),
            lower_bounds,
        )
    is_nonzero = parameters[:-2] > 0
    return ToxicityModel(
        cues[is_nonzero], parameters[:-2][is_nonzero], *parameters[-2:].tolist()
    )


@scratch_scope()
def fit_toxicity_model(
    labelled_df: DataFrame,
    sample_size: int = 20_000,
    max_hits: int = 1_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model to documents whose `toxic` label is 1 or 0. Rows with a null label are ignored.

    Training uses a seeded sample capped at `sample_size` full texts and `max_hits` occurrences of
    selected features. Duplicate texts with the same label form one weighted bag, whose occurrences count
    once. The number of features is unbounded. None are selected unless both classes are present.
    """
    labelled_df = labelled_df.select(
        "doc_id", "text", F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    sample_df = materialize(seeded_sample(labelled_df, "doc_id", sample_size, seed))
    cues = _select_features(sample_df)
    bags = with_text_udf_columns(
        sample_df,
        partial(_build_feature_bags, cues),
        "sentences long, holders array<long>, cues array<long>",
    )
    bags = bags.groupBy(
        F.sha2(text_bytes(), 256).alias("digest"),
        "toxic",
        "sentences",
        "holders",
        "cues",
    )
    bags = bags.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    bags = with_offsets(
        materialize(bags.drop("digest")), [F.hash("doc_id"), "doc_id"], F.size("cues")
    )
    train_df = bags.filter(F.col("offset") + F.size("cues") <= max_hits)
    return _fit_noisy_or(collect_sample(train_df, "doc_id", sample_size), cues, seed)


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add a document-level toxicity `score` from 0 to 1, and `offending` sentence spans as (start, end, score).

    Offsets are in code points and end-exclusive. Texts that are null or have no words get the minimum
    score, the leak probability. Each row, including duplicates, is scored independently from its text. Existing
    `score` and `offending` columns are replaced and all others are preserved. Empty input yields empty output.
    """
    output_schema = (
        "score double, offending array<struct<start long, end long, score double>>"
    )
    return with_text_udf_columns(
        docs_df, partial(model.score, sentence_threshold), output_schema
    )
