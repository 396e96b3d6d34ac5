"""Vectorized tokenization of a batch of texts, with words stored as offsets into a shared byte buffer."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from yardflow.llm.arrays import sizes_to_offsets, expand_runs, splitmix64_hash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables for bytes.translate that map word bytes to 1 and delimiter bytes to 0.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count() -> Column:
    """Count the words in the `text` column, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def fold_case(texts: list[bytes]) -> list[bytes]:
    """Apply Unicode case folding to each text."""
    return [text.decode(errors="replace").casefold().encode() for text in texts]


@dataclass(frozen=True)
class Words:
    """Word i is `buffer[starts[i]:ends[i]]`. Text j begins at `text_starts[j]` and is followed by a line feed."""

    buffer: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_byte_table: bytes = NOT_SPACE) -> Words:
        """Tokenize the texts into maximal runs of the bytes that `word_byte_table` maps to 1."""
        buffer = b"\n".join([*texts, b"\n" * 8])
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(buffer.translate(word_byte_table), bool), prepend=False
            )
        )
        return cls(
            buffer,
            sizes_to_offsets([len(text) + 1 for text in texts]),
            boundaries[::2].copy(),
            boundaries[1::2].copy(),
        )

    @property
    def data(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.buffer, np.uint8)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_starts))

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.text, values, len(self.per_text)).astype(float)

    def cut(self, max_length: int) -> Words:
        """Return a copy with words longer than `max_length` bytes split into consecutive chunks."""
        word_idx, chunk_idx = expand_runs(-(-self.lengths // max_length))
        starts = self.starts[word_idx] + chunk_idx * max_length
        return replace(
            self,
            starts=starts,
            ends=np.minimum(starts + max_length, self.ends[word_idx]),
        )

    def with_end_marks(self) -> Words:
        """Return a copy with an empty sentinel word appended to each text."""
        indices = np.cumsum(self.per_text)
        text_ends = self.text_starts[1:] - 1
        return replace(
            self,
            starts=np.insert(self.starts, indices, text_ends),
            ends=np.insert(self.ends, indices, text_ends),
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.buffer) - 7, "<u8", self.buffer, strides=1
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[lengths]

    def beginnings(self, size: int) -> np.ndarray:
        """Pack each word's prefix of up to `size` bytes into a uint64. `size` must be at most 8."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def endings(self, size: int) -> np.ndarray:
        """Pack each word's suffix of up to `size` bytes into a uint64. `size` must be at most 8."""
        lengths = np.minimum(self.lengths, size)
        return self._read(self.ends - lengths, lengths)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = splitmix64_hash(self.beginnings(8)) + self.lengths.astype(np.uint64)
        word_idx, block_idx = expand_runs(np.maximum(self.lengths - 1, 0) // 8)
        offsets = 8 * (block_idx + 1)
        blocks = self._read(
            self.starts[word_idx] + offsets,
            np.minimum(self.lengths[word_idx] - offsets, 8),
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64_hash(splitmix64_hash(blocks) + offsets.astype(np.uint64)),
        )
        return splitmix64_hash(hashes)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.buffer)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.buffer)]
        words_and_delimiters = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        )
        return words_and_delimiters.take(np.arange(0, len(words_and_delimiters), 2))
