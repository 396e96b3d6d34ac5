"""Tests that sequence packing preserves every token and uses a near-minimal number of sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text
from yardflow.llm import packing
from yardflow.llm.tokens import TOKEN_DTYPE, encoder_for, get_vocabulary_path

FRAGMENTS = [
    *"aZsJ.,!|'<>=1 \n\x01\x1céΣİ\N{NO-BREAK SPACE}̸̌́",
    "'re",
    "'S",
    "<|endoftext|>",
    "The",
]


@pytest.fixture(scope="module")
def definition():
    return get_vocabulary_path("word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(definition, tokenizer, texts):
    encoded = encoder_for(definition).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_each_bin_assignment_minimizes_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 31, 300)
    capacity = 30
    gaps = {}
    bins, offsets = packing.sum_of_squares_fit(lengths, capacity)

    def compute_cost(target_bin, length):
        counts = Counter(
            gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for item in np.argsort(-lengths, kind="stable"):
        if candidate_bins := [
            bin_id for bin_id, gap in gaps.items() if gap >= lengths[item]
        ]:
            assert bins[item] in candidate_bins
            assert compute_cost(bins[item], lengths[item]) == min(
                compute_cost(bin_id, lengths[item]) for bin_id in candidate_bins
            )
        assert offsets[item] == capacity - gaps.setdefault(bins[item], capacity)
        gaps[bins[item]] -= lengths[item]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_once_with_little_unused_capacity(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "TASK_BYTES", 1 << 20)
    monkeypatch.setattr(packing, "HELD_TOKENS", 200_000)
    rng = random.Random(0)
    capacity = 512
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    rows = [
        *((key, generate_text(key, rng.randint(1, 150))) for key in range(900)),
        (900, "a " * 511),
        (901, "a " * 512),
    ]
    rows += EDGE_CASE_ROWS
    chunks_df = packing.pack_documents(
        documents(spark, rows), get_vocabulary_path(name), capacity
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in packing.assemble_sequences(chunks_df).collect()
    }

    actual_chunks = Counter()
    sequence_lengths = defaultdict(int)
    for row in chunks_df.orderBy("offset").collect():
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.start == row.piece * capacity
        )
        sequence_lengths[row.sequence_id] += row.length
        actual_chunks[
            row.doc_id,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        ] += 1
    encoded = [
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for key, text in rows
    ]
    expected_chunks = (
        (key, start, *ids[start : start + capacity])
        for key, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    assert actual_chunks == Counter(expected_chunks)
    assert max(sequence_lengths.values()) == capacity
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / capacity + 8
