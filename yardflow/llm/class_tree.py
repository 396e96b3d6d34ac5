"""Hierarchical softmax class tree with one leaf per vocabulary symbol, stored without enumerating the symbols.

The first two levels select a group. Within a group, equally frequent symbols form complete subtrees, called
blocks, which are joined by a Huffman tree. The representation therefore grows only with the number of distinct
frequencies, and frequent symbols have short paths.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from yardflow.llm.arrays import sizes_to_offsets, sort_with_indices

# A run of consecutive symbols: (group, mass per symbol, symbol count).
Band = tuple[int, int, int]

# Branch decisions in input symbol order: (symbol indices, softmax ids, row indices into the priors, targets).
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

GROUP_LEVELS = 2
MAX_LOGIT = 30.0


def _blocks(bands: Iterable[Band], width: int) -> Iterator[tuple[int, int, int]]:
    """Split bands into blocks of `width` ** depth symbols, yielding (group, mass, depth) for each."""
    for group, mass, size in bands:
        depth = 0
        while size:
            size, num_blocks = divmod(size, width)
            yield from [(group, mass, depth)] * num_blocks
            depth += 1


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders using the scalar-divisor fast path of `//`, which `np.divmod` lacks."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


@dataclass(frozen=True)
class ClassTree:
    """Array-backed tree rooted at node 0. Node n occupies slot `parents[n]`, and its child slots start at n * width.

    Row n of `priors` holds the log probabilities of those child slots. The last row is uniform and is used inside blocks.
    """

    priors: np.ndarray
    parents: np.ndarray
    # Per-block arrays: first symbol, group, mass per symbol, depth and slot.
    starts: np.ndarray
    groups: np.ndarray
    masses: np.ndarray
    depths: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, group_masses: np.ndarray, bands: Iterable[Band]) -> ClassTree:
        """Build the tree for `bands`. `group_masses` is a square matrix with one row per class."""
        width = len(group_masses)
        groups, masses, depths = np.fromiter(
            _blocks(bands, width), (np.int64, 3)
        ).T.copy()
        child_masses = [group_masses.sum(axis=1), *group_masses]
        sizes = width**depths
        # Block slots come first, followed by node slots.
        slots = [0] * len(groups) + [-1, *range(width)]
        for group in np.unique(groups).tolist():
            blocks = np.flatnonzero(groups == group)
            heap = sorted(
                zip(
                    (masses[blocks] * sizes[blocks]).tolist(),
                    blocks.tolist(),
                    strict=True,
                )
            )
            while len(heap) > 1:
                row = np.zeros(width)
                for position in range((len(heap) - 2) % (width - 1) + 2):
                    row[position], child = heapq.heappop(heap)
                    slots[child] = len(child_masses) * width + position
                heapq.heappush(heap, (int(row.sum()), len(slots)))
                child_masses.append(row)
                slots.append(0)
            slots[heap[0][1]] = width + group
        probabilities = np.vstack([*child_masses, np.ones(width)])
        probabilities /= np.maximum(probabilities.sum(axis=1, keepdims=True), 1)
        priors = np.log(np.maximum(probabilities, np.exp(-MAX_LOGIT))).astype(
            np.float32
        )
        block_slots, node_slots = np.split(np.array(slots), [len(groups)])
        return cls(
            priors,
            node_slots,
            sizes_to_offsets(sizes)[:-1],
            groups,
            masses,
            depths,
            block_slots,
        )

    @property
    def width(self) -> int:
        """The branching factor: the number of child slots per node."""
        return self.priors.shape[1]

    def blocks(self, symbols: np.ndarray) -> np.ndarray:
        """Return the block index of each symbol. Symbols are searched in sorted order for cache locality."""
        (sorted_symbols, order), blocks = sort_with_indices(symbols), np.empty(
            len(symbols), np.int64
        )
        blocks[order] = np.searchsorted(self.starts[1:], sorted_symbols, side="right")
        return blocks

    def paths(self, symbols: np.ndarray, blocks: np.ndarray) -> list[Level]:
        """Return the branch decisions on each symbol's path, with at most one decision per symbol in each level.

        The class and group decisions for all symbols come first, followed by the decisions within groups.
        """
        width = self.width
        all_indices = np.arange(len(symbols))
        classes, group_offsets = _fast_divmod(self.groups[blocks], width)
        root = np.zeros_like(classes)
        levels = [
            (all_indices, root, root, classes),
            (all_indices, classes + 1, classes + 1, group_offsets),
        ]

        indices, slot = all_indices, self.slots[blocks]
        while len(below_group := np.flatnonzero(slot >= width * (width + 1))):
            indices, (node, target) = indices[below_group], _fast_divmod(
                slot[below_group], width
            )
            levels.append((indices, node, node, target))
            slot = self.parents[node]

        depths = self.depths[blocks]
        indices = np.flatnonzero(depths > 0)
        depths = depths[indices]
        offsets = symbols[indices] - self.starts[blocks[indices]]
        for level in range(depths.max(initial=0)):
            span = width**level
            _, offset_in_node = _fast_divmod(offsets, span * width)
            # The first symbol of a node's second slot is unique to that node, so it identifies nodes inside blocks.
            node_id = len(self.priors) + symbols[indices] - offset_in_node + span
            levels.append(
                (
                    indices,
                    node_id,
                    np.full(len(indices), len(self.priors) - 1),
                    offset_in_node // span,
                )
            )
            remaining = np.flatnonzero(depths > level + 1)
            indices = indices[remaining]
            depths = depths[remaining]
            offsets = offsets[remaining]
        return levels
