"""Tests that source mixing meets its targets with minimal document repetition."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.builders import EDGE_CASE_ROWS, documents, split_words
from yardflow.llm.mixing import (
    cyclic_weights,
    mix_sources,
    solve_min_cost_flow,
    allocate_budget,
    round_quotas,
)
from yardflow.llm.words import word_count


def test_weights_cycle_in_code_point_order_with_null_last():
    assert cyclic_weights([None, "é", "a", "B", ""]) == {
        "": 1,
        "B": 2,
        "a": 3,
        "é": 1,
        None: 2,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    targets = allocate_budget(
        120,
        {"a": 1, "b": 2, "c": 3, "d": 1},
        {"a": 300, "b": 45, "c": 15, "d": 300, "unweighted": 9},
    )
    assert targets == {"a": 30, "b": 45, "c": 15, "d": 30, "unweighted": 0}


def test_rounded_quotas_sum_to_budget():
    targets = allocate_budget(
        12, dict.fromkeys("abcd", 1), {"a": 9, "b": 2, "c": 9, "d": 9}
    )
    assert round_quotas(targets) == {"a": 3, "b": 2, "c": 3, "d": 4}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 3)
        for pattern in rng.sample([*map(tuple, ["a", "b", "c", "ab", "bc", "ac"])], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        pattern_totals = Counter()
        source_totals = Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            pattern_totals[pattern] += amount
            source_totals[source] += amount
        feasible = all(pattern_totals[p] <= 2 * sizes[p] for p in sizes) and all(
            source_totals[s] <= quotas[s] for s in quotas
        )
        cost = sum(
            (1 + token // sizes[pattern]) ** 2
            for pattern in sizes
            for token in range(pattern_totals[pattern])
        )
        return feasible and min(amounts) >= 0, sum(amounts), -cost

    flows = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(
        map(
            score_flow,
            itertools.product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert (
        score_flow([flows[source][pattern] for pattern, source in arcs]) == best_score
    )


def test_shared_documents_are_assigned_to_minimize_repetition(spark):
    memberships = (
        [["web"]] * 200 + [["wiki", "web", "web"]] * 50 + [["wiki"]] * 20 + [None]
    )
    docs = documents(
        spark,
        [(key, "w " * 10, sources) for key, sources in enumerate(memberships)],
        ", sources array<string>",
    )

    def build_mix(df, seed):
        return mix_sources(
            df,
            F.col("sources"),
            word_count(),
            {"web": 1, "wiki": 1},
            budget=2_000,
            seed=seed,
        )

    mix = build_mix(docs, 0)
    assignments = dict(mix.documents.select("doc_id", "drawn_for").collect())
    assert Counter(itertools.chain(*assignments.values())) == {"web": 100, "wiki": 100}
    assert (
        all(assignments[key] in ([], ["web"]) for key in range(200))
        and assignments[270] == []
    )
    assert all(assignments[key] in (["wiki"], ["wiki"] * 2) for key in range(200, 270))
    assert mix.copies.columns == docs.columns
    assert_same_rows(
        mix.copies.select("doc_id"),
        [(key,) for key, sources in assignments.items() for _ in sources],
    )
    assert_same_rows(build_mix(docs.repartition(5), 0).copies, mix.copies)
    assert not build_mix(docs, 1).copies.exceptAll(mix.copies).isEmpty()


def test_edge_case_rows_are_fully_counted_and_sampled_at_most_three_times(spark):
    rows = [
        (key, text, "large" if key == 9006 else None) for key, text in EDGE_CASE_ROWS
    ]
    mix = mix_sources(
        documents(spark, rows, ", source string"),
        F.array("source"),
        word_count(),
        cyclic_weights,
    )
    small_source_size = sum(
        len(split_words(text)) for key, text in EDGE_CASE_ROWS if key != 9006
    )
    expected = [
        (None, small_source_size, 3.0 * small_source_size),
        ("large", 400_000, 400_000.0 - 2 * small_source_size),
    ]
    assert_same_rows(mix.sources.drop("routed"), expected)
    copy_counts_df = mix.documents.select("doc_id", F.size("drawn_for"))
    assert_same_rows(
        copy_counts_df, [(key, 1 if key == 9006 else 3) for key, _ in EDGE_CASE_ROWS]
    )


def count_words_by_source(mix):
    return dict(
        mix.documents.select(F.explode("drawn_for"), "words")
        .groupBy("col")
        .sum("words")
        .collect()
    )


def test_oversized_document_at_quota_boundary_is_skipped_for_shorter_ones(spark):
    rng = random.Random(0)
    sources = [f"source {index}" for index in range(12)]
    sizes = [
        (source, rng.randint(0, 200) if position else 500_000)
        for source in sources
        for position in range(1_500)
    ]
    docs = documents(
        spark,
        [(key, None, *row) for key, row in enumerate(sizes)],
        ", source string, words long",
    )
    mix = mix_sources(
        docs,
        F.array("source"),
        F.col("words"),
        dict.fromkeys(sources, 1),
        budget=12 * 80_000,
    )
    assert count_words_by_source(mix) == pytest.approx(
        dict.fromkeys(sources, 80_000), abs=100
    )


@pytest.mark.parametrize("seed", range(3))
def test_sources_sharing_variable_length_documents_stay_within_one_document_of_allocation(
    spark, seed
):
    rng = random.Random(seed)
    weights = {"a": 1, "b": 9, "c": 2, "d": 1}
    sizes = [rng.choice([0, 1, 7, 30, 400]) for _ in range(40)]
    docs = documents(
        spark, [(key, None, size) for key, size in enumerate(sizes)], ", words long"
    )
    mix = mix_sources(
        docs,
        F.lit(list(weights)),
        F.col("words"),
        weights,
        budget=(seed + 1) * sum(sizes),
        seed=seed,
    )
    word_counts = count_words_by_source(mix)
    assert all(
        abs(word_counts.get(row.source, 0) - row.routed) <= 400
        for row in mix.sources.collect()
    )
    assert_same_rows(
        mix.documents.select(F.size("drawn_for")), [(seed + 1,)] * len(sizes)
    )
