"""Tests for the quality and toxicity classifiers on held-out texts. Low-quality and toxic examples are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text
from yardflow.llm import quality, toxicity


def generate_low_quality_text(seed):
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ][seed % 3]


def make_mixed_corpus(doc_ids):
    return [
        (
            doc_id,
            (
                generate_text(doc_id, 20 + doc_id % 200)
                if doc_id % 4
                else generate_low_quality_text(doc_id)
            ),
        )
        for doc_id in doc_ids
    ]


def generate_toxic_text(seed):
    """Return a text and its single toxic sentence, which contains an insult with a random suffix."""
    sentence = f"Éh {generate_text(seed, 3).lower()[:-1]} grumbl{random.Random(seed).getrandbits(20)}!"
    return (
        f"İß {generate_text(seed, 30)}\n {sentence} {generate_text(-seed, 30)}",
        sentence,
    )


def test_filters_low_quality_text_without_negative_labels(spark):
    positive_df = documents(
        spark, [row for row in make_mixed_corpus(range(2_000, 2_600)) if row[0] % 4]
    )
    model = quality.fit_quality_model(
        positive_df,
        documents(spark, make_mixed_corpus(range(1_200)) + EDGE_CASE_ROWS),
        sample_size=800,
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)
    held_out_df = documents(spark, make_mixed_corpus(range(5_000, 5_200)))
    assert_same_rows(
        quality.filter_by_quality_score(held_out_df, model),
        held_out_df.filter("doc_id % 4 != 0"),
    )

    scores = (
        quality.with_quality_score(documents(spark, EDGE_CASE_ROWS), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[9001] == dict(scores)[9002]
        and len(set(scores)) == len(EDGE_CASE_ROWS) - 1
    )
    [[score_with_good_prefix]] = model.score(
        [f"{generate_text(1, 500)} {generate_low_quality_text(0) * 200}".encode()]
    )
    assert score_with_good_prefix < 0.7


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(0)
    positive, unlabeled = (
        np.column_stack([np.ones(60), rng.random((60, 300)) < 0.02]) for _ in range(2)
    )
    weights = quality.minimise_risk(positive, unlabeled, prior=0.8)
    positive_mean, unlabeled_mean = (
        quality.sigmoid(features @ weights).mean() for features in (positive, unlabeled)
    )
    assert unlabeled_mean - 0.8 * positive_mean > -0.05


def test_quality_score_is_one_half_without_positive_examples(spark):
    docs = documents(spark, make_mixed_corpus(range(8)))
    model = quality.fit_quality_model(docs.limit(0), docs)
    assert_same_rows(
        quality.with_quality_score(docs, model).select("score"), [(0.5,)] * 8
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"sample_size": 300, "max_hits": 150}], ids=["all", "sampled"]
)
def test_locates_toxic_sentences_from_document_level_labels(spark, bounds):
    rows = [
        (
            (doc_id, f"İß {generate_text(doc_id)}", 0)
            if doc_id % 5
            else (doc_id, generate_toxic_text(doc_id)[0], 1)
        )
        for doc_id in range(400)
    ]
    rows += [(doc_id, text, 0) for doc_id, text in EDGE_CASE_ROWS] + [
        (500, generate_toxic_text(1)[0], None),
        (501, None, 1),
    ]
    model = toxicity.fit_toxicity_model(documents(spark, rows, ", toxic int"), **bounds)

    toxic_by_id = {
        doc_id: generate_toxic_text(doc_id) for doc_id in range(1_000, 1_020)
    }
    toxic_by_id[1_020] = (
        f"{generate_text(0, 50_000)} {generate_toxic_text(7)[1]}",
        generate_toxic_text(7)[1],
    )
    clean_rows = [
        (doc_id, generate_text(doc_id, 500)) for doc_id in range(2_000, 2_020)
    ] + [row for row in EDGE_CASE_ROWS if row[0] != 9006]
    eval_rows = [
        (doc_id, text) for doc_id, (text, _) in toxic_by_id.items()
    ] + clean_rows
    predictions = toxicity.with_toxicity(documents(spark, eval_rows), model).collect()
    assert len(predictions) == len(eval_rows)
    for row in predictions:
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id in toxic_by_id)
        assert [row.text[start:end] for start, end, _ in row.offending] == list(
            toxic_by_id.get(row.doc_id, ())[1:]
        )
    assert {row.score for row in predictions if row.doc_id in (9001, 9002, 9003)} == {
        min(row.score for row in predictions)
    }


def test_learns_thousands_of_toxicity_cues(spark):
    insults = [
        "".join(random.Random(seed).choices(string.ascii_lowercase, k=12))
        for seed in range(600)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 8)} You {insult}!", 1)
        for doc_id, insult in enumerate(insults * 5)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 8)} You too!", 0)
        for doc_id in range(3_000, 10_000)
    ]
    model = toxicity.fit_toxicity_model(documents(spark, rows, ", toxic int"))
    scores, _ = model.score(
        0.5, [f"{generate_text(-1)} You {word}!".encode() for word in ["too", *insults]]
    )
    assert len(model.cues) > 3_000 and scores[0] < 0.5 <= scores[1:].min()


def test_detects_other_insults_despite_heavily_duplicated_toxic_text(spark):
    rng = random.Random(0)
    duplicate_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(500)
    )
    rows = [
        (
            (doc_id, f"İß {generate_text(doc_id)}", 0)
            if doc_id % 10
            else (doc_id, generate_toxic_text(doc_id)[0], 1)
        )
        for doc_id in range(400)
    ]
    rows += [(doc_id, duplicate_text, 1) for doc_id in range(400, 460)]
    model = toxicity.fit_toxicity_model(documents(spark, rows, ", toxic int"))
    [toxic_score, clean_score], _ = model.score(
        0.5, [generate_toxic_text(1_000)[0].encode(), generate_text(1_000).encode()]
    )
    assert clean_score < 0.5 <= toxic_score


def test_duplicate_texts_do_not_exhaust_cue_occurrence_limit(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(540)]
    insults = words[:40]
    duplicate_text = " ".join(words[40:])
    rows = [
        (doc_id, f"{generate_text(doc_id, 8)} You {insult}!", 1)
        for doc_id, insult in enumerate(insults * 6)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 8)} You too!", 0)
        for doc_id in range(1_000, 7_000)
    ]
    rows += [(doc_id, duplicate_text, 1) for doc_id in range(7_000, 10_000)]
    model = toxicity.fit_toxicity_model(documents(spark, rows, ", toxic int"))
    scores, _ = model.score(
        0.5,
        [
            f"{generate_text(-1)} You {word}!".encode()
            for word in ["too", duplicate_text, *insults]
        ],
    )
    assert scores[0] < 0.5 <= scores[1:].min()


def test_document_score_is_noisy_or_of_sentence_scores():
    model = toxicity.ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), bias=0.0, leak=-np.inf
    )
    scores, sentences = model.score(0.5, [b"One. Two 2.5!\n\n... three", b"?!"])
    assert scores == pytest.approx([1 - 0.5**3, 0])
    spans = [
        [(sentence["start"], sentence["end"]) for sentence in doc_sentences]
        for doc_sentences in sentences.to_pylist()
    ]
    assert spans == [[(0, 4), (5, 13), (19, 24)], []]


@pytest.mark.parametrize("label", [0, None])
def test_toxicity_scores_are_low_without_toxic_labels(spark, label):
    docs = documents(
        spark,
        [(doc_id, generate_toxic_text(doc_id)[0], label) for doc_id in range(5)],
        ", toxic int",
    )
    assert (
        toxicity.with_toxicity(docs, toxicity.fit_toxicity_model(docs))
        .agg(F.max("score"))
        .first()[0]
        < 0.1
    )
