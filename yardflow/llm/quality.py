"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as positives.

Unlabelled text is a mixture of positives (high quality) and negatives (low quality). Given the class
prior, the negative risk is the loss on the unlabelled data minus the prior times the loss on the positives.
Keeping this difference non-negative prevents overfitting (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from yardflow.llm.arrays import (
    Adam,
    to_list_array,
    to_matrix,
    find_run_starts,
    splitmix64_hash,
    sigmoid,
)
from yardflow.llm.frames import collect_sample, seeded_sample
from yardflow.llm.tasks import Columns, apply_text_udf, with_text_udf_columns
from yardflow.llm.words import LETTERS, Words

# Character classes whose relative frequency in a text is used as a signal.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>\"'",
    "symbols": "#$%&*+-/=@\\^_`|~",
}
WORD_SIGNALS = (
    "brevity",
    "word_length",
    "short_words",
    "unlettered_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)
SIGNALS = (*CHARACTER_CLASSES, *WORD_SIGNALS)

# Breakpoints of each signal's piecewise-linear ramp features, in standard deviations from the trusted mean.
RAMP_EDGES = np.array([2.0, 4.0, 8.0, 16.0])
MIN_SCALE = 0.01
# Ratios are noisy for texts with fewer than about this many words, so their z-scores are shrunk.
SMOOTHING_WORDS = 30

TRAINING_STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def _count_repeats(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(text_idx, minlength=num_texts) - np.bincount(
        keys[find_run_starts(keys)] >> 40, minlength=num_texts
    )


def compute_text_signals(texts: list[bytes]) -> np.ndarray:
    """Compute one row of `SIGNALS` for each full text. All signals are vocabulary-independent."""
    words = Words.of(texts)
    num_classes = len(CHARACTER_CLASSES)
    class_ids = np.frombuffer(words.buffer.translate(_BYTE_TO_CLASS), np.uint8)[
        : words.text_starts[-1]
    ]
    positions = np.flatnonzero(class_ids != 0)
    flat_idx = (
        num_classes * (np.searchsorted(words.text_starts, positions, side="right") - 1)
        + class_ids[positions]
        - 1
    )
    class_ratios = (
        np.bincount(flat_idx, minlength=num_classes * len(texts)).reshape(
            -1, num_classes
        )
        / np.diff(words.text_starts)[:, None]
    )

    hashes = words.hashes()
    text_idx = words.text
    word_counts = np.maximum(words.per_text, 1)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    trigrams = splitmix64_hash(3 * hashes[:-2] + 5 * hashes[1:-1] + 7 * hashes[2:])
    in_same_text = text_idx[:-2] == text_idx[2:]
    return np.column_stack(
        [
            class_ratios,
            word_counts**-0.5,
            np.log1p(words.sum_per_text(words.lengths) / word_counts),
            words.sum_per_text(words.lengths <= 3) / word_counts,
            words.sum_per_text(~np.frombuffer(LETTERS, bool)[words.data[words.starts]])
            / word_counts,
            np.bincount(text_idx[1:][repeats_previous], minlength=len(texts))
            / word_counts,
            _count_repeats(hashes, text_idx, len(texts)) / word_counts,
            _count_repeats(
                trigrams[in_same_text], text_idx[2:][in_same_text], len(texts)
            )
            / word_counts,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A monotonic logistic model whose score can only decrease as a signal leaves the range of trusted text.

    `prior` is the fraction of high-quality documents in the unlabelled training data.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Build the feature matrix: an intercept, plus ramp features above and below each signal's mean."""
        is_brevity = np.array(SIGNALS) == "brevity"
        noise_scale = np.where(
            is_brevity, 1, np.sqrt(1 + SMOOTHING_WORDS * signals[:, is_brevity] ** 2)
        )
        z_scores = (signals - self.centre) / (self.spread * noise_scale)
        ramps = (
            np.hstack([z_scores, -z_scores])[:, :, None] - RAMP_EDGES[:-1]
        ) / np.diff(RAMP_EDGES)
        return np.column_stack(
            [np.ones(len(signals)), ramps.clip(0, 1).reshape(len(signals), -1)]
        )

    def score(self, texts: list[bytes]) -> Columns:
        """Return the probability that each text is high quality."""
        return [
            sigmoid(
                (self.features(compute_text_signals(texts)) * self.weights).sum(axis=1)
            )
        ]


def _apply_gradient_step(
    weights: np.ndarray, gradient: np.ndarray, optimiser: Adam
) -> None:
    """Update the weights in place, applying weight decay and an upper bound of 0 to all but the intercept."""
    gradient[1:] += WEIGHT_DECAY * weights[1:]
    weights += LEARNING_RATE * optimiser.direction(gradient)
    weights[1:] = np.minimum(weights[1:], 0)


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive against unlabelled rows and return its weights."""
    weights = np.zeros(positive.shape[1])
    optimiser = Adam()
    for _ in range(TRAINING_STEPS):
        positive_grad = sigmoid(-(positive @ weights)) @ positive / len(positive)
        _apply_gradient_step(
            weights,
            sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
            - positive_grad,
            optimiser,
        )
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled feature rows by best-bin estimation (Garg et al., NeurIPS 2021).

    For a score threshold that no negative reaches, the prior is the fraction of unlabelled rows above it
    divided by the fraction of positive rows above it. The rows are split into two folds, each scored by
    a model fitted on the other. Returns 0.5 if either input has fewer than two rows.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    estimates = []
    for fold in (0, 1):
        weights = _fit_logistic_regression(
            positive[1 - fold :: 2], unlabelled[1 - fold :: 2]
        )
        positive_scores, unlabelled_scores = np.sort(
            positive[fold::2] @ weights
        ), np.sort(unlabelled[fold::2] @ weights)
        thresholds = positive_scores - 1e-9
        positive_tail, unlabelled_tail = (
            1 - np.searchsorted(scores, thresholds) / len(scores)
            for scores in (positive_scores, unlabelled_scores)
        )
        error_margin = len(positive_scores) ** -0.5 + len(unlabelled_scores) ** -0.5
        best_idx = np.argmin((unlabelled_tail + error_margin) / positive_tail)
        estimates.append(unlabelled_tail[best_idx] / positive_tail[best_idx])
    return min(1.0, float(np.mean(estimates)))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss."""
    weights = _fit_logistic_regression(positive, unlabelled)
    optimiser = Adam()
    for _ in range(TRAINING_STEPS):
        positive_probs = sigmoid(positive @ weights)
        unlabelled_probs = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior * (positive_probs * (1 - positive_probs)) @ positive / len(positive)
        )
        unlabelled_grad = (
            (unlabelled_probs * (1 - unlabelled_probs)) @ unlabelled / len(unlabelled)
        )
        negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
        _apply_gradient_step(
            weights,
            -positive_grad + (negative_risk > 0) * (unlabelled_grad - positive_grad),
            optimiser,
        )
    return weights


def _compute_signal_lists(texts: list[bytes]) -> Columns:
    return [
        to_list_array(
            compute_text_signals(texts).ravel(), np.full(len(texts), len(SIGNALS))
        )
    ]


def _sample_signals(docs: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    sample = with_text_udf_columns(
        seeded_sample(docs, "doc_id", sample_size, seed),
        _compute_signal_lists,
        "signals array<double>",
    )
    return to_matrix(
        collect_sample(sample.select("doc_id", "signals"), "doc_id", sample_size)[
            "signals"
        ],
        len(SIGNALS),
    )


def fit_quality_model(
    trusted_docs: DataFrame,
    unlabelled_docs: DataFrame,
    prior: float | None = None,
    sample_size: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on seeded samples of at most `sample_size` full texts from each DataFrame.

    `prior` is estimated if not provided. If either DataFrame is empty, the model scores every text 0.5.
    """
    positive = _sample_signals(trusted_docs, sample_size, seed)
    unlabelled = _sample_signals(unlabelled_docs, sample_size, seed + 1)
    num_features = 1 + 2 * len(SIGNALS) * (len(RAMP_EDGES) - 1)
    model = QualityModel(
        np.zeros(len(SIGNALS)), np.ones(len(SIGNALS)), np.zeros(num_features), 0.5
    )
    if not len(positive) or not len(unlabelled):
        return model
    model = replace(
        model,
        centre=positive.mean(axis=0),
        spread=np.maximum(positive.std(axis=0), MIN_SCALE),
    )
    positive = model.features(positive)
    unlabelled = model.features(unlabelled)
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    return replace(
        model, weights=minimise_risk(positive, unlabelled, prior), prior=prior
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column from 0 to 1, where higher means better quality.

    The score depends only on the full text, so identical texts score the same. Null text is scored as
    empty. All rows, including duplicates, and all other columns are preserved, but an existing `score`
    column is overwritten. Empty input produces no rows.
    """
    return with_text_udf_columns(docs, model.score, "score double")


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, with their columns unchanged."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, model.score, "score double")["score"]
        >= threshold
    )
