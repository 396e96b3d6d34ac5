"""Forward-backward sums over all segmentations of words into the pieces of a fixed vocabulary.

Words are processed in batches, one byte position at a time, so each step is vectorized in numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Probabilities are scaled by this factor per byte. With piece probabilities of at least about 1e-8 and
# words of at most MAX_WORD_BYTES bytes, no sum underflows or overflows a double.
BYTE_SCALE = 1e4
MAX_WORD_BYTES = 64


class Vocabulary:
    """A bitmap trie of byte pieces. Every single byte is a piece, so every text has a segmentation.

    Siblings are numbered consecutively. Each node stores a 256-bit child bitmap in four 64-bit blocks,
    and a child is located by the popcount of the bits below its own.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        pieces = [
            piece
            for piece in dict.fromkeys(
                [*pieces, *(bytes([byte]) for byte in range(256))]
            )
            if piece
        ]
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        bitmaps = [0] * (4 * len(nodes))
        first_child = [0] * (4 * len(nodes))
        for prefix, node in list(nodes.items())[:0:-1]:
            block = 4 * nodes[prefix[:-1]] + prefix[-1] // 64
            bitmaps[block] |= 1 << prefix[-1] % 64
            first_child[block] = node
        self._children = np.array(bitmaps, np.uint64)
        self._first_child = np.array(first_child, np.int32)
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self.size = len(pieces)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes that have a child for their next byte, and those children."""
        block = 4 * nodes + (next_bytes >> 6)
        bit = np.uint64(1) << (next_bytes & 63)
        bitmaps = self._children.take(block)
        matched = np.flatnonzero((bitmaps & bit) != 0)
        return (
            matched,
            self._first_child.take(block[matched])
            + np.bitwise_count(bitmaps & (bit - 1))[matched],
        )


class Edges(NamedTuple):
    """Lattice edges over the byte range [`start`, `end`), as parallel arrays of word indices and piece ids."""

    start: int
    end: int
    words: np.ndarray
    pieces: np.ndarray

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the scaled probabilities of the pieces."""
        return probabilities.take(self.pieces, axis=0) * BYTE_SCALE ** (
            self.end - self.start
        )


class Lattice:
    """A segmentation lattice for words sorted by descending length. Each word is prefixed with a space."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        self._lengths = pc.binary_length(words).to_numpy() + 1
        _, offsets, data = words.buffers()
        starts, data = np.frombuffer(offsets, np.int32), np.frombuffer(data, np.uint8)
        # The words long enough to reach a position form a prefix of the batch, so a count identifies them.
        self._reaching = np.searchsorted(
            -self._lengths, -np.arange(self._lengths[0] + 1), side="right"
        )
        columns = [np.full(len(words), ord(" "), np.uint8)]
        columns += [
            data[starts[:count] + position]
            for position, count in enumerate(self._reaching[2:])
        ]
        self._edges = [
            edges
            for start in range(len(columns))
            for edges in self._walk(vocabulary, columns, start)
        ]

    @staticmethod
    def _walk(
        vocabulary: Vocabulary, columns: list[np.ndarray], start: int
    ) -> Iterator[Edges]:
        word_idx = np.arange(len(columns[start]))
        nodes = np.zeros(len(word_idx), np.int32)
        for end, column in enumerate(columns[start:], start + 1):
            num_active = np.searchsorted(word_idx, len(column))
            matched, nodes = vocabulary.follow(
                nodes[:num_active], column[word_idx[:num_active]]
            )
            if not len(matched):
                return
            word_idx = word_idx[matched]
            piece_ids = vocabulary.piece_at.take(nodes)
            terminal_idx = np.flatnonzero(piece_ids >= 0)
            yield Edges(start, end, word_idx[terminal_idx], piece_ids[terminal_idx])

    def _forward(
        self, probabilities: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the scaled forward probabilities of each word's prefixes, by length, and of the full word."""
        alpha = [
            np.zeros((count, *probabilities.shape[1:])) for count in self._reaching
        ]
        alpha[0][:] = 1
        for edges in self._edges:
            incoming = alpha[edges.start].take(edges.words, axis=0) * edges.weights(
                probabilities
            )
            alpha[edges.end][edges.words] = (
                alpha[edges.end].take(edges.words, axis=0) + incoming
            )
        word_probs = [
            probs[num_longer:]
            for probs, num_longer in zip(alpha, [*self._reaching[1:], 0], strict=True)
        ]
        return alpha, np.concatenate(word_probs[::-1])

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each word (rows) under each column of piece probabilities."""
        return np.log(self._forward(probabilities)[1]) - self._lengths[
            :, None
        ] * np.log(BYTE_SCALE)

    def expected_pieces(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one distribution, weighting words by `word_counts`."""
        alpha, word_probs = self._forward(probabilities)
        scale = word_counts / word_probs
        expected_counts = np.zeros(len(probabilities))
        beta = [
            np.where(self._lengths[:count] == end, scale[:count], 0)
            for end, count in enumerate(self._reaching)
        ]
        for edges in reversed(self._edges):
            outgoing = beta[edges.end][edges.words] * edges.weights(probabilities)
            beta[edges.start][edges.words] += outgoing
            np.add.at(
                expected_counts,
                edges.pieces,
                alpha[edges.start][edges.words] * outgoing,
            )
        return expected_counts


def build_lattices(
    words: pa.Array, vocabulary: Vocabulary, size: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) for each batch of at most `size` words of similar length."""
    longest_first = np.argsort(-pc.binary_length(words).to_numpy(), kind="stable")
    for start in range(0, len(words), size):
        word_idx = longest_first[start : start + size]
        yield word_idx, Lattice(words.take(word_idx), vocabulary)
