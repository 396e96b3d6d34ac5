"""Tests that the language model is a normalized distribution, is initialized from exact counts and learns from context."""

import itertools
import math
import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text, split_words
from yardflow.llm import language_model, maxent
from yardflow.llm.arrays import expand_runs, splitmix64_hash, sort_with_indices
from yardflow.llm.language_model import score_documents, train_language_model
from yardflow.llm.maxent import SGDTrainer, MaxEnt
from yardflow.sources import scratch


def generate_skip_gram_text(seed):
    """Generate word triples in which the first word determines the third and the middle word is random."""
    rng = random.Random(seed)
    return " ".join(
        f"open{pair_id} filler{rng.randrange(20)} close{pair_id}"
        for pair_id in rng.choices(range(10), k=100)
    )


def test_counts_and_base_scores_match_python_reference(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 20)
    train_rows = [
        (doc_id, generate_text(doc_id)) for doc_id in range(30)
    ] + EDGE_CASE_ROWS
    eval_rows = [
        *train_rows,
        (100, generate_text(100, language="south")),
        (101, "KA Ka ka unseen"),
    ]
    model = train_language_model(documents(spark, train_rows))
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    assert (model.tokens, model.words) == (counts.total(), len(counts))

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / (model.tokens + model.words + 1))
            for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), base_score

    scores = score_documents(documents(spark, eval_rows), model).collect()
    assert_same_rows(
        [row[:4] for row in scores], itertools.starmap(compute_expected_row, eval_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert (
        model.alphabet.masses.sum()
        == model.tokens + model.words + len(model.alphabet.masses) // 2
    )


def test_averaged_replicas_learn_skip_gram_dependency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_REPLICA", 10_000)
    monkeypatch.setattr(language_model, "REPLICAS_PER_SUM", 2)
    monkeypatch.setattr(language_model, "SHARDS", 2)
    model = train_language_model(
        documents(
            spark, [(doc_id, generate_skip_gram_text(doc_id)) for doc_id in range(300)]
        ),
        rounds=2,
    )
    matched_text = generate_skip_gram_text("held out")
    mismatched_words = matched_text.translate(
        str.maketrans("0123456789", "1234567890")
    ).split()
    mismatched_words[::3] = matched_text.split()[::3]
    held_out_df = documents(spark, [(1, matched_text), (2, " ".join(mismatched_words))])
    matched, mismatched = sorted(score_documents(held_out_df, model).collect())
    assert matched.score == pytest.approx(-100 * math.log10(10 * 20), rel=0.15)
    assert (
        matched.score > 0.6 * matched.base_score
        and mismatched.score < matched.score - 100
    )


def test_sequence_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    masses = rng.integers(1, 9, (4, 4))
    text_lengths = np.array([5_000])
    trainer = SGDTrainer(MaxEnt.from_masses(masses, hash_bits=6))
    symbols = rng.integers(0, 5, 5_000)
    initial_probs = 10 ** trainer.model.log10_probabilities(symbols, text_lengths)
    assert initial_probs == pytest.approx(masses.flat[symbols] / masses.sum())
    trainer.learn(symbols, text_lengths)
    texts = np.array(list(itertools.product(range(16), repeat=3)))
    token_log_probs = trainer.model.log10_probabilities(
        texts.ravel(), np.full(len(texts), 3)
    )
    assert (10 ** token_log_probs.reshape(-1, 3).sum(axis=1)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_learns_bigrams_among_many_words_with_same_suffix(spark, monkeypatch):
    def make_bigram_text(pair_ids, shift=0):
        return " ".join(
            f"ask{pair_id}ing answer{(pair_id + shift) % 600}ing"
            for pair_id in pair_ids
        )

    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 500)
    common_prefix = " ".join(f"common{index}" for index in range(200))
    rows = [
        (
            doc_id,
            f"{common_prefix} {make_bigram_text(random.Random(doc_id).sample(range(600), 300))}",
        )
        for doc_id in range(150)
    ]
    model = train_language_model(documents(spark, rows))
    assert sorted(row.symbol for row in model.counts.collect()) == list(
        range(model.words)
    )
    pair_ids = random.Random("held out").sample(range(600), 600)
    held_out_df = documents(
        spark,
        [(1, make_bigram_text(pair_ids)), (2, make_bigram_text(pair_ids, shift=300))],
    )
    matched, mismatched = sorted(score_documents(held_out_df, model).collect())
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 300


def test_deep_tree_symbol_probabilities_sum_to_one():
    bands = [
        (0, 50, 1),
        (1, 2, 37),
        (1, 3, 5),
        (1, 9, 2),
        (5, 2, 70),
        (1, 1, 1),
        (5, 1, 1),
    ]
    groups, masses, sizes = np.array(bands).T
    trainer = SGDTrainer(
        MaxEnt.from_masses(
            np.bincount(groups, masses * sizes, 16).reshape(4, 4), 10, bands
        )
    )
    symbols = np.arange(sizes.sum())
    initial_probs = 10 ** trainer.model.log10_probabilities(
        symbols, np.array([len(symbols)])
    )
    assert initial_probs == pytest.approx(
        np.repeat(masses, sizes) / (masses @ sizes), rel=1e-5
    )
    trainer.learn(np.tile(symbols, 200), np.array([200 * len(symbols)]))
    texts = np.array(list(itertools.product(symbols, repeat=2)))
    token_log_probs = trainer.model.log10_probabilities(
        texts.ravel(), np.full(len(texts), 2)
    )
    assert (10 ** token_log_probs[1::2].reshape(len(symbols), -1)).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-5)


def make_deep_model(hash_bits):
    """Build an untrained model with 2,000 symbols whose tree paths vary in length."""
    bands = [(0, 50, 1), (1, 9, 2), (1, 3, 5), (1, 2, 37), (5, 2, 700), (9, 1, 1_255)]
    groups, masses, sizes = np.array(bands).T
    return MaxEnt.from_masses(
        np.bincount(groups, masses * sizes, 16).reshape(4, 4), hash_bits, bands
    )


def reference_softmaxes(model, symbols, text_lengths, token_slice):
    """Return the token index, per-table weight rows, probabilities and target of each softmax on the tokens' paths."""
    blocks, (_, positions), golden_ratio = (
        model.tree.blocks(symbols),
        expand_runs(text_lengths),
        np.uint64(0x9E3779B97F4A7C15),
    )
    token_indices, node_ids, prior_indices, targets = np.hstack(
        model.tree.paths(symbols[token_slice], blocks[token_slice])
    )
    logits = model.tree.priors[prior_indices]
    rows_by_table = []
    table_offset = 0
    group_features = (
        model.tree.groups[blocks],
        maxent.GROUP_HASH_BITS,
        2 * len(symbols[token_slice]),
    )
    for values, bits, num_nodes in (
        symbols,
        model.hash_bits,
        len(token_indices),
    ), group_features:
        for distances in maxent.CONTEXTS:
            context = np.zeros(len(values), np.uint64)
            for distance in distances:
                lagged = np.where(positions >= distance, np.roll(values, distance), -1)
                context = splitmix64_hash(
                    context + lagged.view(np.uint64) + golden_ratio
                )
            hashed = (
                context[token_slice][token_indices] + node_ids.view(np.uint64)
            ) * golden_ratio >> (64 - bits)
            rows_by_table.append(table_offset + hashed.view(np.int64)[:num_nodes])
            logits[:num_nodes] += model.weights[rows_by_table[-1]]
            table_offset += 1 << bits
    exp_logits = np.exp(logits.clip(-maxent.MAX_LOGIT, maxent.MAX_LOGIT))
    return (
        token_indices,
        rows_by_table,
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        targets,
    )


@pytest.mark.parametrize("hash_bits", [4, 16])
@pytest.mark.parametrize("per_text", [[1], [2, 1, 3_000, 3, 17_001]])
def test_tiled_training_and_scoring_match_reference_sgd(hash_bits, per_text):
    per_text, symbols = (
        np.array(per_text),
        np.random.default_rng(0).zipf(1.2, sum(per_text)) % 2_000,
    )
    reference_model = make_deep_model(hash_bits)
    num_batches = -(-len(symbols) // maxent.BATCH_TOKENS)
    trainer = SGDTrainer(reference_model)
    update_counts = np.full(len(reference_model.weights), maxent.PRIOR_COUNT)
    trainer.learn(symbols, per_text)
    for batch in range(num_batches):
        _, rows_by_table, gradient, targets = reference_softmaxes(
            reference_model, symbols, per_text, slice(batch, None, num_batches)
        )
        gradient[np.arange(len(targets)), targets] -= 1
        for rows in rows_by_table:
            batch_counts = np.bincount(rows, minlength=len(update_counts))
            update_counts += batch_counts
            learning_rates = maxent.LEARNING_RATE / (
                np.sqrt(update_counts[rows]) + maxent.LEARNING_RATE * batch_counts[rows]
            )
            np.subtract.at(
                reference_model.weights,
                rows,
                learning_rates[:, None] * gradient[: len(rows)],
            )
    np.testing.assert_allclose(
        trainer.model.weights, reference_model.weights, atol=1e-5
    )

    token_indices, _, probabilities, targets = reference_softmaxes(
        trainer.model, symbols, per_text, slice(None)
    )
    expected = np.bincount(
        token_indices, np.log10(probabilities[np.arange(len(targets)), targets])
    )
    np.testing.assert_allclose(
        trainer.model.log10_probabilities(symbols, per_text), expected, atol=1e-5
    )


@pytest.mark.parametrize("largest", [5, 2**22, 2**40, 2**62])
def test_sort_with_indices_matches_stable_argsort(largest):
    values = np.random.default_rng(0).choice([0, 1, largest - 1, largest], 1_000)
    sorted_values, indices = sort_with_indices(values)
    assert indices.tolist() == np.argsort(values, kind="stable").tolist()
    assert sorted_values.tolist() == sorted(values.tolist())


def test_weights_are_cache_line_aligned_after_training_and_unpickling():
    trainer = SGDTrainer(make_deep_model(16))
    trainer.learn(np.arange(2_000), np.array([2_000]))
    unpickled_model = pickle.loads(pickle.dumps(trainer.model, pickle.HIGHEST_PROTOCOL))
    assert np.array_equal(unpickled_model.weights, trainer.model.weights)
    assert [
        model.weights.ctypes.data % 64 for model in (trainer.model, unpickled_model)
    ] == [0, 0]


def test_peak_memory_per_token_is_bounded_for_long_text():
    trainer = SGDTrainer(make_deep_model(10))
    symbols = np.arange(500_000) % 2_000
    tracemalloc.start()
    try:
        trainer.learn(symbols, np.array([len(symbols)]))
        trainer.model.log10_probabilities(symbols, np.array([len(symbols)]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 90 * len(symbols)


def test_hash_bits_increase_with_corpus_size():
    bits = [language_model.choose_hash_bits(10**power) for power in range(6, 13)]
    assert bits == sorted(set(bits))


def test_training_leaves_one_encoded_copy_of_corpus_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 20)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    train_language_model(
        documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(30)]),
        rounds=1,
    )
    columns_by_table = [
        spark.read.parquet(str(path)).columns for path in tmp_path.glob("*/rows")
    ]
    assert sum("symbols" in columns for columns in columns_by_table) == 1
