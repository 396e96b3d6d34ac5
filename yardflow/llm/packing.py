"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The heuristic keeps the remaining capacities of open sequences as varied as possible, so that later
chunks are likely to fit exactly (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares
algorithm for bin packing", JACM 2006).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.llm.arrays import bounded_slices
from yardflow.llm.tasks import Columns, map_partitions, text_bytes, iter_text_chunks
from yardflow.llm.tokens import TOKEN_DTYPE, Encoder, encoder_for

# Each task gets about TASK_BYTES of text and flushes its buffer for packing once it reaches HELD_TOKENS tokens.
TASK_BYTES = 16 << 20
HELD_TOKENS = 12 << 20
TOKENS_PER_BATCH = 1 << 20


class DocumentChunk(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def sum_of_squares_fit(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset in that bin. Lengths must be positive.

    Items are placed longest first. Each goes in the open bin that minimises the sum, over all gap sizes
    (remaining capacities), of the squared number of bins with that gap. Ties go to the tightest fit.
    To keep the bin count low, a new bin is opened only when an item fits in no open bin.
    """
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap = defaultdict(list)
    num_bins = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = lengths[item]
        remainders = np.flatnonzero(gap_counts[length:])
        if len(remainders):
            # Placing the item decrements the old gap's count and increments the new gap's, unless the bin is full.
            cost_delta = (
                2 * (gap_counts[remainders] - gap_counts[remainders + length])
                + 1
                + (remainders > 0)
            )
            gap = remainders[cost_delta.argmin()] + length
            gap_counts[gap] -= 1
            bins[item] = bins_by_gap[gap].pop()
        else:
            gap, bins[item], num_bins = capacity, num_bins, num_bins + 1
        offsets[item] = capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bins[item])
    return bins, offsets


def _buffer_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    capacity: int,
    eos_id: int,
    buffer_tokens: int,
) -> Iterator[list[DocumentChunk]]:
    """Tokenise and chunk a partition's documents, yielding about `buffer_tokens` tokens at a time to bound memory."""
    chunks = []
    num_tokens = 0
    eos = np.array([eos_id], TOKEN_DTYPE)
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            for doc_id, encoded in zip(
                batch["doc_id"][rows].to_pylist(), encoder.encode(texts), strict=True
            ):
                token_ids = np.concatenate([encoded, eos])
                for chunk_idx, start in enumerate(range(0, len(token_ids), capacity)):
                    chunk_tokens = token_ids[start : start + capacity]
                    chunks.append(
                        DocumentChunk(
                            doc_id,
                            chunk_idx,
                            start,
                            len(chunk_tokens),
                            chunk_tokens.tobytes(),
                        )
                    )
                num_tokens += len(token_ids)
                if num_tokens >= buffer_tokens:
                    yield chunks
                    chunks, num_tokens = [], 0
    if chunks:
        yield chunks


def _pack_partition(
    tokenizer_broadcast: Broadcast[str],
    capacity: int,
    eos_id: int,
    buffer_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    for chunks in _buffer_chunks(
        batches, encoder_for(tokenizer_broadcast.value), capacity, eos_id, buffer_tokens
    ):
        lengths = np.array([chunk.length for chunk in chunks])
        bins, offsets = sum_of_squares_fit(lengths, capacity)
        for rows in bounded_slices(lengths, TOKENS_PER_BATCH):
            yield *zip(*chunks[rows], strict=True), base_sequence_id + bins[
                rows
            ], offsets[rows]
        base_sequence_id += bins.max() + 1


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise documents, append `eos_id` to each, and pack them into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full chunks and a remainder. Returns one row per
    chunk: `doc_id`, `piece` (chunk index), `start` (position in the document), `length`, `ids` (token ids
    as little-endian uint32), `sequence_id` and `offset` (position in the sequence). Sequences have no gaps.

    Documents are repartitioned round-robin, so each task packs a representative sample of the corpus and
    tokens are never shuffled. Null or empty text produces only the EOS token. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by document id. Other columns
    are ignored, and empty input produces no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    # Add a per-row overhead, since even an empty document uses memory.
    total_bytes = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 1
    # Sort within partitions so that packing is deterministic across task retries.
    partitioned = texts.repartition(-(-total_bytes // TASK_BYTES)).sortWithinPartitions(
        "doc_id", "text"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return map_partitions(
        partitioned,
        partial(_pack_partition, tokenizer_broadcast, capacity, eos_id, HELD_TOKENS),
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus the chunk `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    boundary_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids.alias("ids"), *boundary_cols)
    )
