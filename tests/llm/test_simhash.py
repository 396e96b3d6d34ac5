"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    compute_component_ids,
    split_words,
)
from yardflow.llm import components, gray_index
from yardflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from yardflow.operators.relational import create_literal_df


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints).view(np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def make_near_duplicates():
    texts = [generate_text(seed, 300) for seed in range(20)]
    return list(
        enumerate(
            texts
            + [
                f"{text} {generate_text(seed, seed % 8)}"
                for seed, text in enumerate(texts * 3)
            ]
        )
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        *make_near_duplicates(),
        *EDGE_CASE_ROWS,
        (9100, "Two WORDS"),
        (9101, "two\n\twords "),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    null_id_sentinel = 10**9
    groups = compute_component_ids(
        [null_id_sentinel if key is None else key for key, _ in rows],
        within_hamming_distance(fingerprints, 4),
    )
    expected = zip(
        (key for key, _ in rows),
        fingerprints,
        (None if key == null_id_sentinel else key for key in groups),
    )
    assert 20 < len(set(groups)) < len(set(fingerprints))
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


@pytest.mark.parametrize(("distance", "per_root"), [(4, 256), (7, 1)])
def test_components_match_brute_force_when_roots_span_multiple_pages(
    spark, monkeypatch, distance, per_root
):
    monkeypatch.setattr(gray_index, "PAGE_SIZE", 4)
    monkeypatch.setattr(gray_index, "FINGERPRINTS_PER_ROOT", per_root)
    rng = random.Random(distance)
    fingerprints = {
        rng.getrandbits(26) << shift for shift in (0, 38) for _ in range(300)
    }
    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    fingerprints = sorted(map(signed, fingerprints))
    nodes_df = create_literal_df(
        spark, zip(fingerprints, range(len(fingerprints))), "node long, first_id long"
    )
    components_df = components.with_components(
        nodes_df, gray_index.find_hamming_links(nodes_df, distance)
    )
    expected = compute_component_ids(
        range(len(fingerprints)), within_hamming_distance(fingerprints, distance)
    )
    assert_same_rows(
        components_df.select("first_id", "component_id"), enumerate(expected)
    )


def test_upper_index_nodes_prune_most_page_pairs(spark, monkeypatch):
    monkeypatch.setattr(gray_index, "PAGE_SIZE", 8)
    rng = random.Random(1)
    rows = [
        (high << 3 | low,)
        for high in {rng.getrandbits(40) for _ in range(40)}
        for low in range(8)
    ]
    pages_df = gray_index.build_pages(
        create_literal_df(spark, rows, "node long"), 4
    ).filter("layout = 4")
    assert pages_df.select("root").distinct().count() == 1
    assert (
        gray_index.find_candidate_page_pairs(pages_df, 4).count()
        < 0.2 * pages_df.count() ** 2 / 2
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << 54
    sorted_codes = codes[np.argsort(gray_index.gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


def test_connected_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(300, node) for node in range(301, 450)]
    nodes_df = create_literal_df(
        spark, [(node, node) for node in range(451)], "node long, first_id long"
    )
    components_df = components.with_components(
        nodes_df,
        create_literal_df(spark, chain_edges + star_edges, "node long, neighbour long"),
    )
    assert_same_rows(
        components_df.select("node", "component_id"),
        enumerate([0] * 300 + [300] * 150 + [450]),
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 2_000)
    docs = documents(
        spark,
        [
            (None, text),
            (2, f"{text} more"),
            (3, text),
            (3, generate_text(2)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip([2, 3, 9001, 9004, 9005, None, 9006, 9007]),
    )
