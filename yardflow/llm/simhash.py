"""Near-duplicate detection with SimHash (Charikar, STOC 2002), matching fingerprints through a Gray-order index."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from yardflow.llm.arrays import sizes_to_offsets, expand_runs
from yardflow.llm.components import with_components
from yardflow.llm.gray_index import find_hamming_links
from yardflow.llm.tasks import Columns, with_text_udf_columns
from yardflow.llm.words import Words
from yardflow.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from yardflow.sources.scratch import materialize

HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Columns:
    words = Words.of([b" ".join(text.lower().split()) for text in texts])
    widths = np.minimum(words.per_text, shingle_words)
    shingle_counts = np.where(widths > 0, words.per_text - widths + 1, 0)
    text_idx, positions = expand_runs(shingle_counts)
    first_word = sizes_to_offsets(words.per_text)[text_idx] + positions
    spans = map(
        slice,
        memoryview(words.starts[first_word]),
        memoryview(words.ends[first_word + widths[text_idx] - 1]),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(words.buffer.__getitem__, spans), repeat(HASH_SEED)),
        "<u8",
    )
    # A histogram of byte values counts eight bit positions in one pass.
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts))
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return [np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")]


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add each text's 64-bit `fingerprint`: the bits that are set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, joined by spaces and ASCII-lowercased; every occurrence
    counts. A shorter text forms a single shingle. A null or blank text has fingerprint 0.
    """
    return with_text_udf_columns(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def _assign_components(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add `label` and `component_id` to a narrow fingerprint table. Each distinct fingerprint is indexed once."""
    df = materialize(fingerprinted.withColumnRenamed("fingerprint", "node"))
    nodes = materialize(df.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_components(nodes, find_hamming_links(nodes, max_distance))
    return salted_join(df, components, ["node"], find_hot_keys(df, "node"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs`, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    `component_id` is the smallest id in the connected component. Null and blank texts are linked to each
    other. Rows with a null id are linked as usual, and a component with only such rows has a null id.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_components(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"),
        max_distance,
    )
    return grouped.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties between rows with equal id and text are broken arbitrarily.
    Null and blank texts are deduplicated as one group, and empty input returns no rows.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    keyed = with_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint", row_key.alias("identity")
    )
    keyed = materialize(
        _assign_components(keyed, max_distance).groupBy("label", "identity").count()
    )
    canonical = (
        keyed.groupBy("label")
        .agg(F.min(F.struct("identity", "count")).alias("first"))
        .select("first.*")
    )
    canonical = materialize(canonical)
    to_drop = materialize(
        keyed.select("identity").join(
            canonical.filter(F.col("count") == 1), "identity", "left_anti"
        )
    )

    def filter_docs(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("identity"))
        return docs.join(keys, row_key == keys["identity"], how)

    unique_docs = filter_docs(to_drop, "left_anti")
    duplicate_keys = canonical.filter(F.col("count") > 1)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_docs(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
