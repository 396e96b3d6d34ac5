"""Exact Hamming-distance self-join using a hierarchical index of fingerprints in Gray code order.

Neighbours in Gray order differ in few bits, so a run of them shares a pattern: the bits that are 1
in all of them (`ones`) and those that are 0 in all (`zeros`). Each index node stores the pattern common
to its children. When descending two branches, the count of bits known to differ never decreases, so
once it exceeds the maximum distance, all pairs below the two nodes are pruned (Tang, Yu, Aref,
Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", EDBT 2015).

The bits are split into blocks, some of which must match exactly for close fingerprints. Each such
combination of blocks is used as the prefix in turn, and each prefix value is the root of one tree. Trees
are stored as pages of bounded size. Spark joins traverse the levels above the pages and NumPy traverses the
levels within them, so a skewed root is distributed across as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.llm.arrays import (
    bounded_slices,
    flatten,
    to_list_array,
    sizes_to_offsets,
    expand_runs,
    find_run_starts,
    split_runs,
)
from yardflow.llm.components import union_components
from yardflow.llm.tasks import Columns, map_batches
from yardflow.operators.ordered import sum_after, sum_before, with_running_aggregates
from yardflow.operators.skew import BucketSpec, spread
from yardflow.sources.scratch import materialize

BITS = 64

# Tuning parameters for the index shape and per-task memory limits. They do not affect which matches are found.
FINGERPRINTS_PER_ROOT = 256
MAX_LEADING_BLOCKS = 4
PAGE_SIZE = 1024
PAGES_PER_NODE = 16
FINGERPRINTS_PER_STEP = 1 << 16
PAIRS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class BlockLayout:
    """A permutation of bit blocks, each given as (shift, width). The first `root_bits` bits identify the root."""

    blocks: tuple[tuple[int, int], ...]
    root_bits: int

    def arrange(self, fingerprints: np.ndarray) -> np.ndarray:
        """Permute the bit blocks of each fingerprint into this layout."""
        permuted = np.zeros_like(fingerprints)
        for shift, width in self.blocks:
            permuted = (permuted << width) | (
                (fingerprints >> shift) & np.uint64((1 << width) - 1)
            )
        return permuted


def choose_layouts(num_fingerprints: int, max_distance: int) -> list[BlockLayout]:
    """Choose layouts so that close fingerprints share a root in at least one. Larger inputs use longer root prefixes."""
    num_leading = 1
    while num_leading < min(MAX_LEADING_BLOCKS, BITS - max_distance):
        if num_fingerprints <= FINGERPRINTS_PER_ROOT << (
            BITS * num_leading // (num_leading + max_distance)
        ):
            break
        num_leading += 1
    num_blocks = num_leading + max_distance
    blocks = [
        (low, high - low)
        for low, high in pairwise(BITS * i // num_blocks for i in range(num_blocks + 1))
    ]
    return [
        BlockLayout(
            (*prefix, *(block for block in blocks if block not in prefix)),
            sum(width for _, width in prefix),
        )
        for prefix in combinations(blocks, num_leading)
    ]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def _build_index_entries(
    layouts: list[BlockLayout], batch: pa.RecordBatch
) -> Iterator[Columns]:
    fingerprints = batch["node"].to_numpy()
    for layout_id, layout in enumerate(layouts):
        ranks = gray_rank(layout.arrange(fingerprints.view(np.uint64))).view(np.int64)
        yield np.full(len(ranks), layout_id), ranks >> (
            BITS - layout.root_bits
        ), ranks, fingerprints


def _split_into_pages(page_size: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    layout, root, rank, fingerprints = (column.to_numpy() for column in batch.columns)
    starts = split_runs(find_run_starts(layout, root), len(batch), page_size)
    ones = np.bitwise_and.reduceat(fingerprints, starts)
    zeros = np.bitwise_and.reduceat(~fingerprints, starts)
    members = to_list_array(fingerprints, np.diff(starts, append=len(batch)))
    yield layout[starts], root[starts], rank[starts], ones, zeros, members


def build_pages(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build and materialize the index pages for the distinct fingerprints in column `node`.

    Each page is identified by its first Gray `rank`. `volume` is the page's partition id, which follows Gray order.
    """
    layouts = choose_layouts(fingerprints.count(), max_distance)
    key_schema = "layout int, root long, rank long"
    entries = map_batches(
        fingerprints.select("node"),
        partial(_build_index_entries, layouts),
        f"{key_schema}, fingerprint long",
    )
    sorted_entries = entries.repartitionByRange("layout", "rank").sortWithinPartitions(
        "layout", "rank"
    )
    page_schema = f"{key_schema}, ones long, zeros long, members array<long>"
    pages = map_batches(
        sorted_entries, partial(_split_into_pages, PAGE_SIZE), page_schema
    )
    return materialize(pages.withColumn("volume", F.spark_partition_id()))


def _prefix_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {
            name: f"{side}_{name}"
            for name in rows.columns
            if name not in ("layout", "root")
        }
    )


def find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the index top-down and return the pairs of distinct pages (left_rank, right_rank) that are not pruned."""
    tree_keys = ["layout", "root"]
    bucket_spec = BucketSpec(F.lit(True), F.col("volume"))
    running_counts = {"place": sum_before(F.lit(1)), "later": sum_after(F.lit(1))}
    page_headers = with_running_aggregates(
        pages.drop("members"), tree_keys, ["rank"], bucket_spec, **running_counts
    )
    page_headers = materialize(
        page_headers.dropna("all", subset=list(running_counts)).fillna(0)
    )
    max_pages = page_headers.agg(F.max("place") + 1).first()[0] or 0
    spans = [1]
    while spans[0] * PAGES_PER_NODE < max_pages:
        spans.insert(0, spans[0] * PAGES_PER_NODE)

    min_distance = F.expr(
        "bit_count((left_ones & right_zeros) | (left_zeros & right_ones))"
    )
    pairs = page_headers.filter(F.col("place") == 0).select(
        *tree_keys, F.lit(0).alias("left_node"), F.lit(0).alias("right_node")
    )
    for span in spans:
        nodes = page_headers.groupBy(
            *tree_keys, F.floor(F.col("place") / span).alias("node")
        ).agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.min("rank").alias("rank"),
        )
        nodes = nodes.withColumn("parent", F.floor(F.col("node") / PAGES_PER_NODE))
        pairs = pairs.select(
            *tree_keys,
            F.col("left_node").alias("left_parent"),
            F.col("right_node").alias("right_parent"),
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                _prefix_columns(nodes, side), [*tree_keys, f"{side}_parent"]
            )
        pairs = pairs.filter(
            (F.col("left_node") <= F.col("right_node")) & (min_distance <= max_distance)
        )
    return pairs.filter(F.col("left_node") < F.col("right_node")).select(
        *tree_keys, "left_rank", "right_rank"
    )


class PageTrees:
    """Binary trees of shared bit patterns over concatenated pages. Node i of the top level is page i."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray) -> None:
        self._ones = [fingerprints]
        self._zeros = [~fingerprints]
        self._children = []
        while sizes.max() > 1:
            page, node = expand_runs((sizes + 1) // 2)
            first_child = sizes_to_offsets(sizes)[page] + 2 * node
            self._children.append(np.append(first_child, sizes.sum()))
            self._ones.append(np.bitwise_and.reduceat(self._ones[-1], first_child))
            self._zeros.append(np.bitwise_and.reduceat(self._zeros[-1], first_child))
            sizes = (sizes + 1) // 2

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search the page pairs (left <= right) and yield indices of fingerprints within `max_distance`, in bounded batches."""
        stack = [(len(self._children), left, right)]
        while stack:
            level, left, right = stack.pop()
            ones = self._ones[level]
            zeros = self._zeros[level]
            is_close = (
                np.bitwise_count(
                    (ones[left] & zeros[right]) | (zeros[left] & ones[right])
                )
                <= max_distance
            )
            left, right = left[is_close], right[is_close]
            if level == 0:
                yield left, right
                continue
            children = self._children[level - 1]
            next_left = children[left] + [[0], [0], [1], [1]]
            next_right = children[right] + [[0], [1], [0], [1]]
            is_valid = (
                (next_left < children[left + 1])
                & (next_right < children[right + 1])
                & (next_left <= next_right)
            )
            next_left = next_left[is_valid]
            next_right = next_right[is_valid]
            for start in range(0, len(next_left), PAIRS_PER_STEP):
                stack.append(
                    (
                        level - 1,
                        next_left[start : start + PAIRS_PER_STEP],
                        next_right[start : start + PAIRS_PER_STEP],
                    )
                )


def _link_pages(max_distance: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compare each left page with its right page, or with itself if it has none, and yield a spanning forest of the matches."""
    for row_slice in bounded_slices(
        flatten(batch[0])[1] + flatten(batch[1])[1], FINGERPRINTS_PER_STEP
    ):
        (left, left_sizes), (right, right_sizes) = flatten(
            batch[0][row_slice]
        ), flatten(batch[1][row_slice])
        fingerprints = np.concatenate([left, right])
        has_right_page = right_sizes > 0
        left_pages = np.arange(len(left_sizes))
        trees = PageTrees(
            fingerprints.view(np.uint64),
            np.concatenate([left_sizes, right_sizes[has_right_page]]),
        )
        right_pages = np.where(
            has_right_page, len(left_pages) + np.cumsum(has_right_page) - 1, left_pages
        )
        nodes, inverse = np.unique(fingerprints, return_inverse=True)
        leaders = np.arange(len(nodes))
        for left_indices, right_indices in trees.close_pairs(
            left_pages, right_pages, max_distance
        ):
            union_components(leaders, inverse[left_indices], inverse[right_indices])
        is_non_leader = leaders != np.arange(len(nodes))
        yield nodes[is_non_leader], nodes[leaders[is_non_leader]]


def find_hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (node, neighbour) edges that give distinct fingerprints the same components as all pairs within `max_distance`.

    Each task emits at most one edge per fingerprint it reads, regardless of how many pairs match.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    pages = build_pages(fingerprints, max_distance)
    page_members = pages.drop("ones", "zeros", "volume")
    pairs = find_candidate_page_pairs(pages, max_distance)
    for side in ("left", "right"):
        pairs = pairs.join(
            _prefix_columns(page_members, side), ["layout", "root", f"{side}_rank"]
        )
    comparisons = pairs.unionByName(
        _prefix_columns(page_members.filter(F.size("members") > 1), "left"),
        allowMissingColumns=True,
    )
    comparisons = spread(comparisons, ["layout", "left_rank", "right_rank"]).select(
        "left_members", "right_members"
    )
    return map_batches(
        comparisons, partial(_link_pages, max_distance), "node long, neighbour long"
    )
