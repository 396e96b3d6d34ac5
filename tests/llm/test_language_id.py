"""Tests for segmentation lattices against brute-force enumeration, and for language identification on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from yardflow.llm.language_id import identify_languages, learn_languages
from yardflow.llm.queries import LANGUAGE_VOCABULARY
from yardflow.llm.segmentation import MAX_WORD_BYTES, Vocabulary, build_lattices
from yardflow.llm.tokens import get_vocabulary_path

PIECES = [
    b" a",
    b"ab",
    b"aba",
    b"ba",
    b" abab",
    b"bbb",
    *(bytes([byte]) for byte in range(256)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(get_vocabulary_path(LANGUAGE_VOCABULARY))


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_matches = (
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_likelihoods_and_expected_counts_match_brute_force():
    words = [b"a", b"ababab", b"\xffb", b"abbbba", b"bab", b"abababbbab"]
    word_counts = np.arange(1, 7)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    for word_indices, lattice in build_lattices(
        pa.array(words), Vocabulary(PIECES), size=4
    ):
        log_likelihoods = []
        expected_counts = np.zeros(len(PIECES))
        for word_index in word_indices:
            segmentations = enumerate_segmentations(b" " + words[word_index])
            path_probs = np.array(
                [
                    probabilities[segmentation].prod(axis=0)
                    for segmentation in segmentations
                ]
            )
            log_likelihoods.append(np.log(path_probs.sum(axis=0)))
            for segmentation, posterior in zip(
                segmentations, path_probs[:, 0] / path_probs[:, 0].sum(), strict=True
            ):
                np.add.at(
                    expected_counts, segmentation, word_counts[word_index] * posterior
                )
        assert lattice.log_likelihoods(probabilities) == pytest.approx(
            np.array(log_likelihoods)
        )
        assert lattice.expected_pieces(
            probabilities[:, 0], word_counts[word_indices]
        ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("probability", [1e-8, 1.0])
def test_max_length_word_does_not_underflow_or_overflow(probability):
    [(_, lattice)] = build_lattices(
        pa.array([b"x" * MAX_WORD_BYTES]), Vocabulary(PIECES), size=1
    )
    actual = lattice.log_likelihoods(np.full((len(PIECES), 1), probability))
    assert actual[0, 0] == pytest.approx(
        (MAX_WORD_BYTES + 1) * math.log(probability), abs=1e-6
    )


def test_identifies_language_of_held_out_and_edge_case_texts(spark, vocabulary):
    train_rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    train_rows += [(100, None, "north"), (101, generate_text(0, 900, "east"), None)]
    profiles = learn_languages(
        documents(spark, train_rows, ", lang string"),
        vocabulary,
        documents_per_language=15,
    )
    assert profiles.probabilities.sum(axis=0) == pytest.approx(1)

    eval_rows = [
        (doc_id, generate_text(-doc_id, 6, lang).upper(), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20, start=200)
    ]
    eval_rows += [
        (300, "12 + 3 = 15 \N{SHIP}", "und"),
        (
            301,
            f"{generate_text(1, 3_000, 'south')} {generate_text(2, 30_000)}",
            "north",
        ),
    ]
    predictions = identify_languages(
        documents(spark, [row[:2] for row in eval_rows] + EDGE_CASE_ROWS), profiles
    ).collect()
    assert len(predictions) == len(eval_rows) + len(EDGE_CASE_ROWS)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    expected = {doc_id: lang for doc_id, _, lang in eval_rows} | dict.fromkeys(
        [9001, 9002, 9003], "und"
    )
    expected |= dict.fromkeys([None, 9005, 9006], "north")
    assert {
        row.doc_id: row.lang_pred for row in predictions
    }.items() >= expected.items()


def test_breaks_ties_alphabetically_and_returns_und_without_training_data(
    spark, vocabulary
):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")], ", lang string")
    for train_df, expected in ((docs, ("a", 0.5)), (docs.limit(0), ("und", 0.0))):
        predictions_df = identify_languages(
            docs, learn_languages(train_df, vocabulary, rounds=1)
        )
        assert_same_rows(predictions_df.select("lang_pred", "score"), [expected] * 2)
