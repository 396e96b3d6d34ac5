"""Document scoring with a language model trained on a full corpus.

Tokens are words, with A-Z lowercased, plus one end marker per text. Every training word has its own
symbol in a maximum-entropy model, both as a context and as a target. The softmax first predicts a group,
which is either a very frequent word or a bucket of words hashed by suffix, and then the word within it.
The vocabulary is a distributed table with no size limit, and the weight tables grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.llm.arrays import (
    bounded_slices,
    flatten,
    to_list_array,
    sizes_to_offsets,
    splitmix64_hash,
)
from yardflow.llm.class_tree import Band
from yardflow.llm.frames import seeded_hash, collect_top_words, with_offsets
from yardflow.llm.maxent import SGDTrainer, MaxEnt
from yardflow.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    map_texts,
    with_text_udf_columns,
)
from yardflow.llm.words import Words
from yardflow.operators.relational import create_literal_df
from yardflow.operators.skew import find_hot_keys, salted_join
from yardflow.sources.scratch import materialize, materialize_with_cleanup

SUFFIX_BYTES = 2

# Number of most frequent words whose symbols are broadcast. All other words are looked up with a join.
BROADCAST_WORDS = 200_000
CHUNK_TOKENS = 300_000

# A weight table has at least this many rows times the square root of the training token count.
ROWS_PER_ROOT = 24
MIN_HASH_BITS = 14

# Each replica trains on about this many tokens. Weight deltas are sharded and summed `REPLICAS_PER_SUM` at a time.
TOKENS_PER_REPLICA = 3_000_000
SHARDS = 16
REPLICAS_PER_SUM = 256


@dataclass(frozen=True)
class WordGroups:
    """The group ID of each `shortlist` word, followed by the group ID of each suffix group."""

    shortlist: pa.Array
    groups: np.ndarray
    # For each group, the sum of count + 1 over its words. Each suffix group includes one out-of-vocabulary word.
    masses: np.ndarray

    @property
    def endings(self) -> int:
        """The number of suffix groups."""
        return len(self.groups) - len(self.shortlist)


@dataclass(frozen=True)
class LanguageModel:
    """A maximum-entropy language model and its vocabulary.

    `counts` holds the frequency (`uses`) and `symbol` of every training `word`. `words` is the vocabulary
    size and `tokens` is the total token count. Symbols from `words` upward represent the
    out-of-vocabulary words of each suffix group.
    """

    counts: DataFrame
    tokens: int
    words: int
    alphabet: WordGroups
    maxent: MaxEnt


def _tokenize(texts: list[bytes]) -> Words:
    return Words.of([text.lower() for text in texts]).with_end_marks()


def _assign_suffix_groups(tokens: Words, num_suffix_groups: int) -> np.ndarray:
    return (
        (splitmix64_hash(tokens.endings(SUFFIX_BYTES)) >> 32)
        * np.uint64(num_suffix_groups)
        >> 32
    ).view(np.int64)


def _count_words(num_suffix_groups: int, texts: list[bytes]) -> Columns:
    tokens = _tokenize(texts)
    encoded = tokens.to_arrow().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    suffix_groups = np.empty(len(encoded.dictionary), np.int32)
    suffix_groups[word_indices] = _assign_suffix_groups(tokens, num_suffix_groups)
    return encoded.dictionary, suffix_groups, np.bincount(word_indices)


def _build_word_groups(
    counts_df: DataFrame, size: int, num_suffix_groups: int
) -> WordGroups:
    """Assign group IDs by descending frequency, so that each class holds groups of similar frequency."""
    shortlist = collect_top_words(counts_df, size - num_suffix_groups)
    suffix_masses = np.ones(num_suffix_groups)
    for suffix_group, mass in (
        counts_df.groupBy("ending").agg(F.sum(F.col("uses") + 1)).collect()
    ):
        suffix_masses[suffix_group] += mass
    word_masses = shortlist["uses"].to_numpy() + 1
    masses = np.concatenate(
        [
            word_masses,
            suffix_masses
            - np.bincount(
                shortlist["ending"].to_numpy(), word_masses, num_suffix_groups
            ),
        ]
    )
    order = np.argsort(-masses, kind="stable")
    return WordGroups(
        shortlist["word"].combine_chunks(),
        np.argsort(order),
        np.pad(masses[order], (0, size - len(masses))),
    )


def _assign_symbols(
    counts_df: DataFrame, word_groups: WordGroups
) -> tuple[DataFrame, list[Band]]:
    """Assign each word a `symbol`, such that equally frequent words in a group form one contiguous band."""
    shortlist_df = create_literal_df(
        counts_df.sparkSession,
        enumerate(word_groups.shortlist.to_pylist()),
        "entry int, word binary",
    )
    entry_col = F.coalesce("entry", F.col("ending") + len(word_groups.shortlist)).alias(
        "entry"
    )
    words_df = counts_df.join(F.broadcast(shortlist_df), "word", "left").select(
        "word", "uses", entry_col
    )
    band_sizes = sorted(words_df.groupBy("entry", "uses").count().collect())
    band_sizes += [
        (oov_entry, 0, 1)
        for oov_entry in range(len(word_groups.shortlist), len(word_groups.groups))
    ]

    def with_symbols() -> DataFrame:
        ordered_df = with_offsets(words_df, ["entry", "uses", "word"], F.lit(1))
        return ordered_df.select("word", "uses", F.col("offset").alias("symbol"))

    vocab_df = materialize_with_cleanup(counts_df.sparkSession, with_symbols)
    return vocab_df, [
        (word_groups.groups[entry], count + 1, size)
        for entry, count, size in band_sizes
    ]


def _init_model(docs: DataFrame, width: int, hash_bits: int | None) -> LanguageModel:
    if width < 2 or width % 2:
        raise ValueError("width must be even and positive")
    num_suffix_groups = width**2 // 2
    chunk_counts_df = map_texts(
        docs,
        partial(_count_words, num_suffix_groups),
        "word binary, ending int, uses long",
    )
    totals_df = chunk_counts_df.groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("uses").alias("uses")
    )
    counts_df = materialize_with_cleanup(docs.sparkSession, lambda: totals_df)
    vocab_size, num_tokens = counts_df.agg(
        F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))
    ).first()
    word_groups = _build_word_groups(counts_df, width**2, num_suffix_groups)
    counts_df, bands = _assign_symbols(counts_df, word_groups)
    if hash_bits is None:
        hash_bits = choose_hash_bits(num_tokens)
    maxent = MaxEnt.from_masses(
        word_groups.masses.reshape(width, width), hash_bits, bands
    )
    return LanguageModel(counts_df, num_tokens, vocab_size, word_groups, maxent)


def choose_hash_bits(num_tokens: int) -> int:
    """Return a suitable `hash_bits` for a corpus of `num_tokens` tokens."""
    return max(MIN_HASH_BITS, (ROWS_PER_ROOT * math.isqrt(num_tokens)).bit_length())


def _symbol_dtype(words: int, num_suffix_groups: int) -> np.dtype:
    return np.min_scalar_type(words + num_suffix_groups)


def _encode_frequent(
    frequent_words_bc: Broadcast[pa.Table],
    words: int,
    num_suffix_groups: int,
    texts: list[bytes],
) -> Columns:
    """Return each text's packed symbols and its rare (non-broadcast) words, which are encoded as out-of-vocabulary."""
    tokens = _tokenize(texts)
    frequent_words = frequent_words_bc.value
    token_array = tokens.to_arrow()
    symbols = (
        frequent_words["symbol"]
        .take(pc.index_in(token_array, frequent_words["word"]))
        .fill_null(-1)
        .to_numpy()
    )
    is_rare = symbols < 0
    symbols = np.where(
        is_rare, words + _assign_suffix_groups(tokens, num_suffix_groups), symbols
    ).astype(_symbol_dtype(words, num_suffix_groups))
    packed = [
        text_symbols.tobytes()
        for text_symbols in np.split(symbols, np.cumsum(tokens.per_text)[:-1])
    ]
    return packed, to_list_array(
        token_array.filter(is_rare), tokens.sum_per_text(is_rare).astype(np.int64)
    )


def _look_up_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    frequent_words = (
        collect_top_words(model.counts, BROADCAST_WORDS)
        .select(["word", "symbol"])
        .combine_chunks()
    )
    frequent_words_bc = docs.sparkSession.sparkContext.broadcast(frequent_words)
    encode = partial(
        _encode_frequent, frequent_words_bc, model.words, model.alphabet.endings
    )
    encoded_df = with_text_udf_columns(
        docs.select("doc_id", "text"), encode, "symbols binary, rare array<binary>"
    )
    encoded_df = materialize(
        encoded_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    # A word that is rare in training can still be a hot key in the scored texts. A 1% row sample detects that skew.
    rare_df = encoded_df.select("row", F.posexplode("rare").alias("place", "word"))
    hot_keys = find_hot_keys(rare_df.filter(seeded_hash("row", 0) % 100 == 0), "word")
    matched_df = salted_join(
        rare_df, model.counts.select("word", "symbol"), ["word"], hot_keys
    ).select("row", "place", "symbol")
    matched_df = (
        matched_df.repartition("row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("place", "symbol")).alias("known"))
    )
    match_cols = F.col("known.place").alias("places"), F.col("known.symbol").alias(
        "found"
    )
    # Materialize first, so that the word shuffles are cleaned up before the text shuffle is written.
    row_matches_df = materialize_with_cleanup(
        docs.sparkSession, lambda: matched_df.select("row", *match_cols)
    )
    return encoded_df.join(row_matches_df.hint("merge"), "row", "left").select(
        "doc_id", "symbols", "places", "found"
    )


def _encode(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, packed `symbols`, and matched rare words' symbols (`found`) and indices (`places`)."""
    return materialize_with_cleanup(
        docs.sparkSession, partial(_look_up_words, docs, model)
    )


def _iter_symbol_chunks(
    words: int, num_suffix_groups: int, batch: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, concatenated symbols, text lengths) in chunks of about `CHUNK_TOKENS`, keeping texts whole."""
    dtype = _symbol_dtype(words, num_suffix_groups)
    text_lengths = (
        pc.binary_length(batch["symbols"]).to_numpy().astype(np.int64) // dtype.itemsize
    )
    for rows in bounded_slices(text_lengths, CHUNK_TOKENS):
        symbols = np.frombuffer(
            b"".join(batch["symbols"][rows].to_pylist()), dtype
        ).astype(np.int64)
        (match_indices, matches_per_text), (matched_symbols, _) = flatten(
            batch["places"][rows]
        ), flatten(batch["found"][rows])
        rare_positions = np.flatnonzero(symbols >= words)
        rare_offsets = np.searchsorted(
            rare_positions, sizes_to_offsets(text_lengths[rows])[:-1]
        )
        symbols[
            rare_positions[np.repeat(rare_offsets, matches_per_text) + match_indices]
        ] = matched_symbols
        yield rows, symbols, text_lengths[rows]


def _train_replica(
    maxent_bc: Broadcast[MaxEnt],
    words: int,
    num_suffix_groups: int,
    num_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Train a replica on one partition, and yield the token count and half-precision weight delta for each shard."""
    # A reused worker still holds the buffers it allocated to count and encode words.
    pa.default_memory_pool().release_unused()
    trainer = SGDTrainer(maxent_bc.value)
    num_tokens = 0
    for _, symbols, text_lengths in (
        chunk
        for batch in batches
        for chunk in _iter_symbol_chunks(words, num_suffix_groups, batch)
    ):
        trainer.learn(symbols, text_lengths)
        num_tokens += len(symbols)
    if num_tokens:
        weight_shards = (
            np.array_split(model.weights.ravel(), num_shards)
            for model in (maxent_bc.value, trainer.model)
        )
        for shard, (before, after) in enumerate(zip(*weight_shards, strict=True)):
            yield [shard], [num_tokens], [(after - before).astype(np.float16).tobytes()]


def _average_weight_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    shard_totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for shard, num_tokens, delta in zip(*batch.columns, strict=True):
            total_tokens, total_delta = shard_totals.get(
                shard.as_py(), (0, np.zeros(1, np.float32))
            )
            weighted_delta = np.frombuffer(delta.as_py(), np.float16) * np.float32(
                num_tokens.as_py()
            )
            shard_totals[shard.as_py()] = (
                total_tokens + num_tokens.as_py(),
                total_delta + weighted_delta,
            )
    for shard, (num_tokens, delta) in shard_totals.items():
        yield [shard], [num_tokens], [(delta / num_tokens).astype(np.float16).tobytes()]


def _train_round(
    encoded_df: DataFrame, num_replicas: int, model: LanguageModel
) -> None:
    """Train one replica per partition of the encoded texts, and add their token-weighted mean delta to the weights."""
    maxent = model.maxent
    schema = "shard int, tokens long, change binary"
    maxent_bc = encoded_df.sparkSession.sparkContext.broadcast(maxent)
    train = partial(
        _train_replica, maxent_bc, model.words, model.alphabet.endings, SHARDS
    )
    deltas_df = map_partitions(encoded_df.coalesce(num_replicas), train, schema)
    while num_replicas > 1:
        num_replicas = -(-num_replicas // REPLICAS_PER_SUM)
        grouped_df = deltas_df.withColumn("team", F.spark_partition_id() % num_replicas)
        grouped_df = grouped_df.repartition(
            SHARDS * num_replicas, "shard", "team"
        ).drop("team")
        deltas_df = map_partitions(grouped_df, _average_weight_deltas, schema)
    mean_deltas_df = materialize_with_cleanup(
        encoded_df.sparkSession, lambda: deltas_df
    )
    maxent_bc.destroy()
    # Update in place, one shard at a time, so that the driver never holds a second copy of the weight tables.
    weight_shards = np.array_split(maxent.weights.ravel(), SHARDS)
    for shard, _, delta in mean_deltas_df.toLocalIterator():
        weight_shards[shard] += np.frombuffer(delta, np.float16)


def _train(
    encoded_df: DataFrame, model: LanguageModel, rounds: int, seed: int
) -> LanguageModel:
    num_replicas = 1 + model.tokens // (rounds * TOKENS_PER_REPLICA)
    for round_index in range(rounds):
        _train_round(
            encoded_df.filter(seeded_hash("doc_id", seed) % rounds == round_index),
            num_replicas,
            model,
        )
    return model


def _score_texts(
    maxent_bc: Broadcast[MaxEnt],
    words: int,
    num_suffix_groups: int,
    batch: pa.RecordBatch,
) -> Iterator[Columns]:
    maxent = maxent_bc.value
    for rows, symbols, text_lengths in _iter_symbol_chunks(
        words, num_suffix_groups, batch
    ):
        blocks = maxent.tree.blocks(symbols)
        log_counts = np.log10(maxent.tree.masses[blocks])
        token_metrics = (
            (symbols < words).astype(np.int64),
            log_counts,
            maxent.log10_probabilities(symbols, text_lengths, blocks),
        )
        yield batch["doc_id"][rows], text_lengths, *(
            np.add.reduceat(values, sizes_to_offsets(text_lengths)[:-1])
            for values in token_metrics
        )


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    maxent_bc = encoded_df.sparkSession.sparkContext.broadcast(model.maxent)
    id_type = encoded_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, log_counts double, score double"
    scored_df = map_batches(
        encoded_df,
        partial(_score_texts, maxent_bc, model.words, model.alphabet.endings),
        schema,
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(model.tokens + model.words + 1)
    )
    return scored_df.select(
        "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
    )


def train_language_model(
    docs: DataFrame,
    width: int = 16,
    hash_bits: int | None = None,
    rounds: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count every token in `docs`, then train a language model for one epoch.

    Each softmax has `width` outcomes, which must be even, and the hierarchy has as many levels as the
    vocabulary needs. Each context type has 2 ** `hash_bits` weight rows, set by `choose_hash_bits` by
    default. The documents are split across `rounds`. In each round, replicas run gradient descent on their
    own partitions and are then averaged (McDonald, Hall and Mann, NAACL 2010). Null texts are treated as
    empty, duplicate rows are counted each time, and empty input gives a uniform model.
    """
    model = _init_model(docs, width, hash_bits)
    return _train(_encode(docs, model), model, rounds, seed)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores for each row of `docs`, including rows with null or duplicate IDs.

    Each row has `doc_id`, the full text's token count (`n_tokens`), the number of those tokens seen in
    training (`n_known`), and two log10 probabilities: `base_score` under a unigram model with add-one
    smoothing, and `score` under `model`. A null or blank text consists of just the end marker.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _score(_encode(docs, model), model)


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    width: int = 16,
    hash_bits: int | None = None,
    rounds: int = 3,
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows whose `doc_id` is not `held_out`, then score all rows.

    Equivalent to `train_language_model` followed by `score_documents`, but encodes each text only once.
    """
    model = _init_model(docs.filter(~held_out), width, hash_bits)
    encoded_df = _encode(docs, model)
    model = _train(encoded_df.filter(~held_out), model, rounds, seed)
    return model, _score(encoded_df, model)
