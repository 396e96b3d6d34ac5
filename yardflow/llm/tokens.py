"""Encode text as token ids using the vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from yardflow.llm.arrays import sizes_to_offsets
from yardflow.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")

# Limits of the per-worker token id cache. Words beyond them are re-encoded on every lookup.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 32

WORDS_PER_CALL = 128
SEPARATOR = b" \x01 "

# The normalizers and pre-tokenizer split of a "wordwise" tokenizer: one that drops whitespace
# and encodes each whitespace-delimited word independently.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_IS_UPPERCASE = np.array([chr(byte) in string.ascii_uppercase for byte in range(256)])
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
# Exclude "|" because it is part of the closing delimiter of special tokens.
_PUNCTUATION = bytes(
    chr(byte) in string.punctuation.replace("|", "") for byte in range(256)
)


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _is_wordwise(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    all_delimited = all(
        re.fullmatch(r"<\|[a-z]+\|>", token["content"])
        for token in config["added_tokens"]
    )
    return (
        normalizers == WORDWISE_NORMALIZERS
        and pre_tokenizers[:1] == [WORDWISE_SPLIT]
        and all_delimited
    )


def _normalize_words(texts: list[bytes]) -> Words:
    """Split texts into words, normalized to reduce cardinality without changing a wordwise tokenizer's output.

    Lowercases an initial capital followed by an ASCII byte, and splits punctuation from a preceding ASCII letter.
    """
    words = Words.of(texts)
    data = words.data.copy()
    word_starts = words.starts
    data[
        word_starts[_IS_UPPERCASE[data[word_starts]] & (data[word_starts + 1] < 128)]
    ] += ord("a") - ord("A")
    punctuation_idx = np.flatnonzero(
        np.frombuffer(words.buffer.translate(_PUNCTUATION), bool)
    )
    splits = punctuation_idx[_IS_LETTER[data[punctuation_idx - 1]]]
    starts, ends = (
        np.insert(bounds, np.searchsorted(bounds, splits), splits)
        for bounds in (words.starts, words.ends)
    )
    return Words(data.tobytes(), words.text_starts, starts, ends)


class Encoder:
    """Encodes text using a `tokenizers` JSON definition, without truncation or added special tokens.

    If the tokenizer encodes words independently, each distinct word is encoded once, which is
    several times faster on natural text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode_each([SEPARATOR])[0]
        self._wordwise = len(self._separator) == 1 and _is_wordwise(
            json.loads(tokenizer_json)
        )
        self._remembered: dict[bytes, bytes] = {}

    def _encode_each(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids, using one tokenizer call unless a word contains the separator."""
        [ids] = self._encode_each([SEPARATOR.join([b"", *words, b""])])
        separator_offsets = TOKEN_DTYPE.itemsize * np.flatnonzero(
            ids == self._separator
        )
        if len(separator_offsets) != len(words) + 1:
            return [word_tokens.tobytes() for word_tokens in self._encode_each(words)]
        packed = ids.tobytes()
        return [
            packed[start + TOKEN_DTYPE.itemsize : stop]
            for start, stop in pairwise(separator_offsets.tolist())
        ]

    def _look_up(self, words: np.ndarray) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = misses[start : start + WORDS_PER_CALL]
            ids[batch] = np.array(self._encode_words(words[batch].tolist()), object)
        cacheable = (
            (word, tokens)
            for word, tokens in zip(words[misses], ids[misses])
            if len(word) <= MAX_CACHED_WORD_BYTES
        )
        self._remembered.update(
            islice(cacheable, MAX_CACHED_WORDS - len(self._remembered))
        )
        return pa.array(ids, pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if not self._wordwise:
            return self._encode_each(texts)
        words = _normalize_words(texts)
        encoded = words.to_arrow().dictionary_encode()
        _, offsets, ids = (
            self._look_up(encoded.dictionary.to_numpy(zero_copy_only=False))
            .take(encoded.indices)
            .buffers()
        )
        text_offsets = (
            np.frombuffer(offsets, np.int64)[sizes_to_offsets(words.per_text)]
            // TOKEN_DTYPE.itemsize
        )
        return np.split(
            np.frombuffer(ids, TOKEN_DTYPE, text_offsets[-1]).copy(), text_offsets[1:-1]
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the worker's cached encoder for a tokenizer definition, so its word cache is reused across tasks."""
    return Encoder(tokenizer_json)
