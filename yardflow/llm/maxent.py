"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

One softmax predicts the class, another the group within it, and further levels resolve the symbol
(Goodman, "Classes for fast maximum entropy training", ICASSP 2001). All logits are sums of weight
table rows, indexed by hashing n-gram and skip-gram contexts (Mikolov, Deoras, Povey, Burget and
Černocký, "Strategies for training large scale neural network language models", ASRU 2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from yardflow.llm.arrays import sizes_to_offsets, splitmix64_hash
from yardflow.llm.class_tree import GROUP_LEVELS, MAX_LOGIT, Band, ClassTree, Level

# Lookback offsets of the symbols in each feature: a bigram, a trigram and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))
# The same contexts over the symbols' groups help predict the next group when the symbols themselves are too rare.
# Any corpus has few groups, so their tables stay small.
GROUP_HASH_BITS = 14

BATCH_TOKENS = 2048
LEARNING_RATE = 0.5
# A row's learning rate decays with the square root of its update count, which starts at this value.
PRIOR_COUNT = 16

# These only tune CPU cache locality: tree paths are computed for several batches
# of tokens at once, and weights are fetched for one tile of softmaxes at a time.
BATCHES_PER_CHUNK = 8
TILE_SOFTMAXES = 2048
CACHE_LINE_BYTES = 64

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MAX_CONTEXT_OFFSET = max(map(max, CONTEXTS))


class SoftmaxBatch(NamedTuple):
    """A batch of softmaxes: their weight table `rows` for each context, and the `prior` and `target` of each softmax.

    `group_rows` applies only to the leading softmaxes, which predict a group.
    """

    rows: np.ndarray
    group_rows: np.ndarray
    prior: np.ndarray
    target: np.ndarray


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array, so that a row of 16 floats does not span two cache lines."""
    buffer = np.zeros(math.prod(shape) + CACHE_LINE_BYTES, np.float32)
    start = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    return buffer[start : start + math.prod(shape)].reshape(shape)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with each row as a single element, which NumPy scatters faster."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()


def _prefetch(table: np.ndarray, rows: np.ndarray) -> None:
    """Prefetch `rows` by reading one element of each. The tight loop lets the CPU overlap the cache misses."""
    table.take(rows * table.shape[1], mode="wrap")


def _hash_contexts(padded_symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash the contexts of the tokens at `positions` in `padded_symbols`, returning one row per context."""
    lagged = {
        offset: padded_symbols[positions - offset].view(np.uint64) + _GOLDEN_RATIO_64
        for offset in range(1, _MAX_CONTEXT_OFFSET + 1)
    }
    hashes = {(offset,): splitmix64_hash(symbols) for offset, symbols in lagged.items()}
    for offsets in CONTEXTS:
        for prefix_len in range(1, len(offsets)):
            hashes[offsets[: prefix_len + 1]] = splitmix64_hash(
                hashes[offsets[:prefix_len]] + lagged[offsets[prefix_len]]
            )
    return np.stack([hashes[offsets] * _GOLDEN_RATIO_64 for offsets in CONTEXTS])


def _hash_to_rows(
    context_hashes: np.ndarray, softmax_ids: np.ndarray, bits: int
) -> np.ndarray:
    """Convert each softmax's `context_hashes`, in place, to row indices for tables of 2 ** `bits` rows."""
    context_hashes += softmax_ids.view(np.uint64) * _GOLDEN_RATIO_64
    context_hashes >>= 64 - bits
    return context_hashes.view(np.int64)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model whose `weights` concatenate one table per symbol context, then one per group context.

    With all weights zero, it reduces to the unigram model of its `tree`.
    """

    tree: ClassTree
    weights: np.ndarray
    hash_bits: int

    @classmethod
    def from_masses(
        cls, masses: np.ndarray, hash_bits: int, bands: Iterable[Band] | None = None
    ) -> MaxEnt:
        """Create an untrained model from a square matrix of group frequencies, with one row per class.

        `bands` defines the symbols in each group. If omitted, each group is a single symbol.
        """
        if bands is None:
            bands = ((group, mass, 1) for group, mass in enumerate(masses.flat))
        num_rows = (len(CONTEXTS) << hash_bits) + (len(CONTEXTS) << GROUP_HASH_BITS)
        return cls(
            ClassTree.of(masses, bands),
            _aligned_zeros(num_rows, len(masses)),
            hash_bits,
        )

    @classmethod
    def from_weights(
        cls, tree: ClassTree, weights: np.ndarray, hash_bits: int
    ) -> MaxEnt:
        """Create a model with a cache-line-aligned copy of `weights`."""
        aligned_weights = _aligned_zeros(*weights.shape)
        aligned_weights[:] = weights
        return cls(tree, aligned_weights, hash_bits)

    def __reduce__(self) -> tuple:
        """Keep the weights aligned when the model is unpickled on workers."""
        return self.from_weights, (self.tree, self.weights, self.hash_bits)

    def tables(self, values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Split the weights, or other per-row values, into views of the symbol tables and the group tables."""
        symbol_values, group_values = np.split(
            values, [len(CONTEXTS) << self.hash_bits]
        )
        return np.split(symbol_values, len(CONTEXTS)), np.split(
            group_values, len(CONTEXTS)
        )

    def choices(
        self,
        steps: Level,
        symbol_hashes: np.ndarray,
        group_hashes: np.ndarray,
        num_group_steps: int,
    ) -> SoftmaxBatch:
        """Build the softmax batch for path `steps` from context hashes. The first `num_group_steps` predict a group."""
        token_indices, softmax_ids, prior, target = steps
        rows = _hash_to_rows(
            symbol_hashes.take(token_indices, axis=1, mode="wrap"),
            softmax_ids,
            self.hash_bits,
        )
        group_rows = _hash_to_rows(
            group_hashes.take(token_indices[:num_group_steps], axis=1, mode="wrap"),
            softmax_ids[:num_group_steps],
            GROUP_HASH_BITS,
        )
        return SoftmaxBatch(rows, group_rows, prior, target)

    def log10_probabilities(
        self,
        symbols: np.ndarray,
        text_lengths: np.ndarray,
        blocks: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each symbol, given the preceding symbols in its text.

        Pass precomputed `blocks` to avoid looking them up again.
        """
        texts = _PackedTexts(
            self.tree,
            symbols,
            text_lengths,
            self.tree.blocks(symbols) if blocks is None else blocks,
        )
        predictor = _Predictor(self)
        log_probs = np.zeros(len(symbols))
        for start in range(0, len(symbols), BATCHES_PER_CHUNK * BATCH_TOKENS):
            token_slice = slice(start, start + BATCHES_PER_CHUNK * BATCH_TOKENS)
            levels, *context_hashes = texts.paths_and_contexts(token_slice)
            for depth, steps in enumerate(levels):
                tiles = predictor.tiles(
                    self.choices(
                        steps,
                        *context_hashes,
                        len(steps[0]) if depth < GROUP_LEVELS else 0,
                    )
                )
                target_probs = np.concatenate(
                    [
                        scores.take(targets) / totals
                        for _, scores, totals, targets in tiles
                    ]
                )
                log_probs[token_slice][steps[0]] += np.log10(target_probs, dtype=float)
        return log_probs


class _PackedTexts:
    """Texts concatenated into one symbol array, with lengths given by `text_lengths`."""

    def __init__(
        self,
        tree: ClassTree,
        symbols: np.ndarray,
        text_lengths: np.ndarray,
        blocks: np.ndarray,
    ) -> None:
        self._tree = tree
        self._symbols = symbols
        self._blocks = blocks
        # Store the symbols and their groups, left-padding each text with a sentinel up to the maximum context offset.
        self._places = np.arange(len(symbols)) + np.repeat(
            _MAX_CONTEXT_OFFSET * np.arange(1, len(text_lengths) + 1), text_lengths
        )
        self._spaced = np.full(
            (2, len(symbols) + _MAX_CONTEXT_OFFSET * len(text_lengths)), -1
        )
        self._spaced[0][self._places], self._spaced[1][self._places] = (
            symbols,
            tree.groups[blocks],
        )

    def paths_and_contexts(
        self, token_indices: slice | np.ndarray
    ) -> tuple[list[Level], np.ndarray, np.ndarray]:
        """Return the tree path levels, symbol context hashes and group context hashes of the given tokens."""
        levels = self._tree.paths(
            self._symbols[token_indices], self._blocks[token_indices]
        )
        positions = self._places[token_indices]
        return (
            levels,
            _hash_contexts(self._spaced[0], positions),
            _hash_contexts(self._spaced[1], positions),
        )


class _Predictor:
    """Computes softmaxes in small buffers reused across tiles. `fetched` holds the weights of the current tile's `rows`."""

    def __init__(self, model: MaxEnt) -> None:
        self._priors = model.tree.priors
        width = model.tree.width
        self._tables, self._group_tables = model.tables(model.weights)
        self._odds, self._spare, *self.fetched = _aligned_zeros(
            2 + len(CONTEXTS), TILE_SOFTMAXES, width
        )
        self._ones = np.ones(width, np.float32)
        self._row_starts = np.arange(TILE_SOFTMAXES) * width

    def tiles(
        self, batch: SoftmaxBatch
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's batch slice, unnormalized probabilities, their row totals, and flat target indices."""
        for start in range(0, len(batch.prior), TILE_SOFTMAXES):
            size = min(TILE_SOFTMAXES, len(batch.prior) - start)
            tile = slice(start, start + size)
            num_group_steps = min(size, batch.group_rows.shape[1] - start)
            # Indices are always in range. "clip" is used because the default mode of `take` would copy the rows twice.
            scores = self._priors.take(batch.prior[tile], 0, self._odds[:size], "clip")
            for context, table in enumerate(self._tables):
                rows = batch.rows[context, tile]
                _prefetch(table, rows)
                scores += table.take(rows, 0, self.fetched[context][:size], "clip")
            if num_group_steps > 0:
                for context, table in enumerate(self._group_tables):
                    scores[:num_group_steps] += table.take(
                        batch.group_rows[context, tile],
                        0,
                        self._spare[:num_group_steps],
                        "clip",
                    )
            np.exp(scores.clip(-MAX_LOGIT, MAX_LOGIT, out=scores), out=scores)
            yield tile, scores, scores @ self._ones, self._row_starts[
                :size
            ] + batch.target[tile]


def _split_level(level: Level, offsets: np.ndarray) -> Iterator[Level]:
    """Split a level into parts whose token indices fall between consecutive `offsets`."""
    for start, stop in pairwise(level[0].searchsorted(offsets).tolist()):
        yield tuple(column[start:stop] for column in level)


def _update_row_counts(
    uses: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment `uses` for a batch's `rows`, and return each row's negated learning rate and hit count in the batch."""
    before = uses.take(rows, mode="wrap")
    np.add.at(uses, rows, uses.dtype.type(1))
    after = uses.take(rows, mode="wrap")
    hit_counts = (after - before).astype(np.float32)
    # The last term damps rows that many tokens in one batch would update in the same direction.
    return (
        -LEARNING_RATE
        / (np.sqrt(after.astype(np.float32)) + LEARNING_RATE * hit_counts),
        hit_counts,
    )


def _as_column_pairs(matrix: np.ndarray) -> np.ndarray:
    """Return a view of adjacent column pairs as complex numbers, which halves the additions in a scatter-add."""
    return matrix.view(np.complex64).T


def _scatter_add(
    table: np.ndarray, rows: np.ndarray, rates: np.ndarray, error_pairs: np.ndarray
) -> None:
    """Add errors in `_as_column_pairs` format, scaled by `rates`, to `rows`, which may contain duplicates."""
    rates = rates.astype(np.complex64)
    _prefetch(table, rows)
    for weights, error in zip(_as_column_pairs(table), error_pairs, strict=True):
        np.add.at(weights, rows, error * rates)


class SGDTrainer:
    """Trains a private copy of a model by stochastic gradient descent."""

    def __init__(self, model: MaxEnt) -> None:
        self.model = MaxEnt.from_weights(model.tree, model.weights, model.hash_bits)
        width = model.tree.width
        self._tables, self._group_tables = model.tables(self.model.weights)
        self._uses, self._group_uses = model.tables(
            np.full(len(model.weights), PRIOR_COUNT, np.uint32)
        )
        self._predictor = _Predictor(self.model)
        self._ones = np.ones((2, width), np.float32)
        self._padded = _aligned_zeros(TILE_SOFTMAXES, 2)
        self._spare = _aligned_zeros(TILE_SOFTMAXES, width)
        self._errors = _aligned_zeros(0, width)

    def learn(self, symbols: np.ndarray, text_lengths: np.ndarray) -> None:
        """Run one SGD step per batch. Each batch takes tokens at a fixed stride, so no single text dominates it."""
        texts = _PackedTexts(
            self.model.tree, symbols, text_lengths, self.model.tree.blocks(symbols)
        )
        num_batches = -(-len(symbols) // BATCH_TOKENS)
        for start in range(0, num_batches, BATCHES_PER_CHUNK):
            batches = [
                np.arange(i, len(symbols), num_batches)
                for i in range(start, num_batches)[:BATCHES_PER_CHUNK]
            ]
            levels, *context_hashes = texts.paths_and_contexts(np.concatenate(batches))
            batch_offsets = sizes_to_offsets(
                [len(token_indices) for token_indices in batches]
            )
            split_levels = [_split_level(level, batch_offsets) for level in levels]
            for token_indices, *batch_levels in zip(
                batches, *split_levels, strict=True
            ):
                steps = tuple(map(np.concatenate, zip(*batch_levels, strict=True)))
                self._step(
                    self.model.choices(
                        steps, *context_hashes, GROUP_LEVELS * len(token_indices)
                    )
                )

    def _step(self, batch: SoftmaxBatch) -> None:
        """Update rows used by a single softmax while they are cached, and the rest after all softmaxes have read them."""
        rates, hit_counts = zip(
            *map(_update_row_counts, self._uses, batch.rows), strict=True
        )
        errors = self._predict_and_change(
            batch,
            [
                row_rates * (hits == 1)
                for row_rates, hits in zip(rates, hit_counts, strict=True)
            ],
        )
        for table, rows, row_rates, hits in zip(
            self._tables, batch.rows, rates, hit_counts, strict=True
        ):
            duplicates = np.flatnonzero(hits > 1)
            _scatter_add(
                table,
                rows[duplicates],
                row_rates[duplicates],
                _as_column_pairs(errors.take(duplicates, axis=0)).copy(),
            )
        group_error_pairs = _as_column_pairs(errors[: batch.group_rows.shape[1]]).copy()
        for table, update_counts, rows in zip(
            self._group_tables, self._group_uses, batch.group_rows, strict=True
        ):
            _scatter_add(
                table,
                rows,
                _update_row_counts(update_counts, rows)[0],
                group_error_pairs,
            )

    def _predict_and_change(
        self, batch: SoftmaxBatch, rates: list[np.ndarray]
    ) -> np.ndarray:
        """Compute and return the softmax errors, applying them to their `rows`. Duplicate rows must have a zero rate."""
        if len(batch.prior) > len(self._errors):
            self._errors = _aligned_zeros(2 * len(batch.prior), self.model.tree.width)
        tables = list(map(_as_row_view, self._tables))
        updated_rows = _as_row_view(self._spare)
        for tile, scores, totals, targets in self._predictor.tiles(batch):
            error = np.divide(scores, self._spread(totals), out=self._errors[tile])
            error.ravel()[targets] -= 1
            for context, table in enumerate(tables):
                new_weights = self._spread(rates[context][tile])
                new_weights *= error
                new_weights += self._predictor.fetched[context][: len(new_weights)]
                table.put(
                    batch.rows[context, tile], updated_rows[: len(new_weights)], "clip"
                )
        return self._errors[: len(batch.prior)]

    def _spread(self, values: np.ndarray) -> np.ndarray:
        """Fill each scratch buffer row with its value. For rows this short, matmul is faster than NumPy broadcasting."""
        self._padded[: len(values), 0] = values
        return np.matmul(
            self._padded[: len(values)], self._ones, out=self._spare[: len(values)]
        )
