"""Small numpy and Arrow idioms that the tasks share."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of these sizes, its run and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the one before, the first included."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def split_runs(starts: np.ndarray, total: int, longest: int) -> np.ndarray:
    """The starts of consecutive runs over `total` elements, after cutting each into even parts of at most `longest`."""
    sizes = np.diff(starts, append=total)
    parts = -(-sizes // longest)
    run, part = expand_runs(parts)
    return starts[run] + part * sizes[run] // parts[run]


def bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes, without the last row's, add up to less than `budget`."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers, none negative, in stable ascending order, and the position that each came from.

    Sorting them with their positions in the low bits is several times faster than a stable `argsort`.
    """
    shift = len(values).bit_length()
    bits = shift + int(values.max(initial=0)).bit_length()
    if bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order], order
    keys = values.astype(np.uint32 if bits <= 32 else np.int64)
    keys <<= shift
    keys |= np.arange(len(keys), dtype=keys.dtype)
    keys.sort()
    return (keys >> shift).astype(np.int64, copy=False), (
        keys & (1 << shift) - 1
    ).astype(np.int64, copy=False)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as a column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, end to end, and the size of each list. A null list is empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """A column of vectors as the rows of a matrix, short ones padded with zeros."""
    values, sizes = flatten(vectors)
    matrix = np.zeros((len(sizes), dimension), values.dtype)
    matrix[np.arange(dimension) < sizes[:, None]] = values
    return matrix


class Adam:
    """The step rule of Kingma and Ba, "Adam: a method for stochastic optimization", ICLR 2015."""

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Take in a gradient and return the next step for a learning rate of 1."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        return -self._mean / (1 - 0.9**self._steps) / scale
