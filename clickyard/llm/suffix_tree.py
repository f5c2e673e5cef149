"""A variable-order language model: the probabilistic suffix tree of Ron, Singer and Tishby.

Tokens are ASCII-lowercased words and an end token, which is also the context of a text's first
word. The root is a unigram model with add-0.5 smoothing. The tree grows one level per pass over the
corpus: Spark counts the continuations of all frequent contexts, and a context becomes a state if
some continuation diverges from what the context's suffix predicts. A state gives those
continuations their discounted frequencies and backs off to its suffix for the remaining mass. Every
token is scored in the state matching the longest suffix of its history.

The tree grows with the corpus, so its levels are stored as tables. In log space, a text's score is
its unigram score plus a weight for every sequence in the text: the gain of its last token as a
diverging continuation, plus the backoff applied to the next token if the sequence is a state. The
weights of hot sequences are shipped in the task closure. All others are joined on 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.arrays import to_list_array, to_struct_array, run_ids, concat_ranges
from clickyard.llm.key_filter import BloomFilter, build_bloom_filter
from clickyard.llm.texts import as_bytes, map_text_chunks, iter_chunks
from clickyard.llm.words import split_words
from clickyard.session import get_parallelism
from clickyard.workspace import materialize, scratch_space

_END_TOKEN = 0
_DISCOUNT = 0.75
_CHUNKS_PER_AGGREGATION = 8
_TOKENS_PER_BUCKET = 1 << 19
_BUCKETS_PER_TASK = 4
_COUNT_COLUMNS = ("context", "suffix", "count")
_PARTIAL_FIELDS = "n_tokens: bigint, n_known: bigint, base: double, gain: double"
_XXHASH_SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class Level:
    """The hot sequences of one length, indexed by hash.

    ``rare`` is a Bloom filter of the other weighted sequences. Unigrams need no filter, since all
    are looked up. ``states`` counts the states, hot or not, that predict this level's last tokens.
    """

    keys: pd.Index
    counts: np.ndarray
    weights: np.ndarray
    rare: BloomFilter | None
    states: int


@dataclass(frozen=True)
class HotContexts:
    """The size-bounded part of the tree, shipped in the task closure. Level 0 holds unigrams.

    A word's probability is ``(count + 0.5) / root_mass``. All out-of-vocabulary words share one
    additional pseudocount of 0.5.
    """

    levels: tuple[Level, ...]
    root_mass: float

    def partial_scores(self, texts: list[bytes]) -> pa.Array:
        """Score each text on hot sequences only, and list the rare keys still to be looked up."""
        tokens, lengths = _tokenize(texts)
        text_indices = run_ids(lengths)
        positions = concat_ranges(0, lengths)
        gains, rare_lists = np.zeros(len(tokens)), {}
        for depth, (level, (keys, in_bounds)) in enumerate(
            zip(self.levels, _iter_sequence_keys(tokens, positions))
        ):
            hot_indices = np.where(in_bounds, level.keys.get_indexer(keys), -1)
            gains += _take_or_zero(level.weights, hot_indices)
            rare_indices = np.flatnonzero(in_bounds & (hot_indices < 0))
            if depth:
                rare_indices = rare_indices[level.rare.may_hold(keys[rare_indices])]
            else:
                counts = _take_or_zero(level.counts, hot_indices)
            rare_counts = np.bincount(text_indices[rare_indices], minlength=len(texts))
            rare_lists[f"rare_{depth}"] = to_list_array(keys[rare_indices], rare_counts)
        return to_struct_array(
            n_tokens=lengths,
            n_known=np.bincount(text_indices[counts > 0], minlength=len(texts)),
            base=np.bincount(text_indices, np.log10((counts + 0.5) / self.root_mass)),
            gain=np.bincount(text_indices, gains),
            **rare_lists,
        )


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. ``rare`` has one table per level of non-hot words or weighted sequences.

    Each table has the columns ``key`` (the 64-bit hash), ``count`` and ``weight``.
    """

    rare: tuple[DataFrame, ...]
    train_tokens: int
    distinct_tokens: int
    contexts: HotContexts

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score the full text of every row, regardless of its id. Null texts are treated as empty.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
        ``score`` is the text's log10 probability, and ``base_score`` its unigram log10 probability.
        """
        rare_fields = "".join(
            f", rare_{depth}: array<bigint>" for depth in range(len(self.rare))
        )
        hot_scores = map_text_chunks(
            text,
            self.contexts.partial_scores,
            f"struct<{_PARTIAL_FIELDS}{rare_fields}>",
        )
        partially_scored = materialize(
            docs.select(
                named(id_column).alias("id"), hot_scores.alias("partial")
            ).select("id", "partial.*", F.monotonically_increasing_id().alias("row"))
        )

        def score_rare_sequences(depth: int) -> DataFrame:
            word_count = F.when(F.lit(depth == 0), F.col("count"))
            return materialize(
                partially_scored.select("row", F.explode(f"rare_{depth}").alias("key"))
                .join(self.rare[depth].hint("shuffle_hash"), "key")
                .groupBy("row")
                .agg(
                    F.count(word_count).alias("rare_known"),
                    F.sum(F.log10((word_count + 0.5) / 0.5)).alias("rare_base"),
                    F.sum("weight").alias("rare_gain"),
                )
            )

        # Process levels sequentially, so only one level's shuffle files are on disk at a time.
        level_scores = reduce(
            DataFrame.union, map(score_rare_sequences, range(len(self.rare)))
        )
        sums = (F.sum(name).alias(name) for name in level_scores.columns[1:])
        rare_scores = level_scores.groupBy("row").agg(*sums)
        base_score = F.col("base") + F.zeroifnull("rare_base")
        return partially_scored.join(rare_scores, "row", "left").select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
        )


def train_suffix_tree(
    docs: DataFrame,
    max_context: int = 3,
    min_probability: float = 1e-6,
    min_count: int = 2,
    min_divergence: float = 6.0,
    text: str = "text",
) -> SuffixTree:
    """Train on the full text of every row, including duplicates. Null texts are treated as empty.

    A sequence is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    ``min_divergence`` is the Kullback-Leibler divergence in nats, summed over a context's
    occurrences, at which the context becomes a state. ``min_probability`` does not affect scores:
    it is the per-token probability at which a sequence is hot, so at most ``1 / min_probability``
    sequences per level are shipped to tasks. With an empty corpus, every text gets probability 1.
    """
    if min_probability <= 0:
        raise ValueError(
            "min_probability must be positive; it bounds what is sent to the tasks"
        )
    texts = docs.select(as_bytes(text))
    with _scratch_scope(docs.sparkSession) as materialize_result:
        vocabulary = materialize(_count_words(texts))
        num_tokens, vocabulary_size = vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        root_mass = num_tokens + 0.5 * (vocabulary_size + 1)
        is_hot = F.col("count") >= max(
            min_count, math.ceil(min_probability * num_tokens)
        )

        root_columns = {
            "probability": (F.col("count") + 0.5) / root_mass,
            "weight": F.lit(0.0),
        }
        level = vocabulary.withColumns(root_columns)
        sequences_by_level, states_by_level = [level], []
        for length in range(1, max_context + 1):
            level, states = _build_next_level(
                texts, num_tokens, level, length, min_count, min_divergence
            )
            sequences_by_level.append(level.filter(is_hot | (F.col("weight") != 0)))
            states_by_level.append(states)
        state_counts = [1, *(states.count() for states in states_by_level)]
        tables = [
            materialize_result(_compute_weights(*pair))
            for pair in zip_longest(sequences_by_level, states_by_level)
        ]

    levels = []
    rare_tables = tuple(table.filter(~is_hot) for table in tables)
    for depth, table in enumerate(tables):
        keys, counts, weights = (
            column.to_numpy() for column in table.filter(is_hot).toArrow().columns
        )
        rare_filter = build_bloom_filter(rare_tables[depth]) if depth else None
        levels.append(
            Level(pd.Index(keys), counts, weights, rare_filter, state_counts[depth])
        )
    return SuffixTree(
        rare_tables, num_tokens, vocabulary_size, HotContexts(tuple(levels), root_mass)
    )


def _build_next_level(
    texts: DataFrame,
    num_tokens: int,
    level: DataFrame,
    length: int,
    min_count: int,
    min_divergence: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the level for sequences of ``length + 1`` tokens, and the contexts that become states.

    A level has the ``key``, ``count`` and ``weight`` of each frequent sequence, and the conditional
    ``probability`` of its last token. A state's ``weight`` is its log10 backoff.
    """
    discounted_prob = F.col("own")
    suffix_prob = F.col("shorter")
    context_count = F.col("total")
    divergence = discounted_prob * F.log(discounted_prob / suffix_prob) + (
        1 - discounted_prob
    ) * F.log((1 - discounted_prob) / (1 - suffix_prob))
    level = level.filter(F.col("count") >= min_count)
    contexts = level.select("key", "count").toDF("context", "total")
    suffixes = level.select("key", "probability").toDF("suffix", "shorter")

    with _scratch_scope(texts.sparkSession) as materialize_result:
        continuation_counts = _count_continuations(
            texts, num_tokens, length, build_bloom_filter(level), min_count
        )
        continuations = materialize(
            materialize(continuation_counts)
            .join(suffixes.hint("shuffle_hash"), "suffix")
            .withColumn("key", F.xxhash64("context", "suffix"))
            .join(contexts.hint("shuffle_hash"), "context")
            .withColumn("own", (F.col("count") - _DISCOUNT) / context_count)
            .withColumn(
                "own",
                F.when(context_count * divergence >= min_divergence, discounted_prob),
            )
            .drop("suffix")
        )
        states = materialize_result(
            continuations.filter(discounted_prob.isNotNull())
            .groupBy("context", "total")
            .agg(
                ((1 - F.sum(discounted_prob)) / (1 - F.sum(suffix_prob))).alias(
                    "backoff"
                )
            )
        )
        backoff_prob = suffix_prob * F.coalesce("backoff", F.lit(1.0))
        next_level = materialize_result(
            continuations.join(
                states.drop("total").hint("shuffle_hash"), "context", "left"
            ).select(
                "key",
                "count",
                F.coalesce(discounted_prob, backoff_prob).alias("probability"),
                F.zeroifnull(F.log10(discounted_prob / backoff_prob)).alias("weight"),
            )
        )
    return next_level, states.select("context", context_count, F.log10("backoff")).toDF(
        "key", "count", "weight"
    )


def _compute_weights(sequences: DataFrame, states: DataFrame | None) -> DataFrame:
    """Sum each sequence's continuation and backoff weights. The deepest level has no states."""
    weights = sequences.select("key", "count", "weight")
    if states is None:
        return weights
    return (
        weights.union(states)
        .groupBy("key", "count")
        .agg(F.sum("weight").alias("weight"))
    )


@contextmanager
def _scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch space and yield a ``materialize`` function for results that must outlive it."""
    outer_context = copy_context()
    with scratch_space(spark):
        yield partial(outer_context.run, materialize)


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with an end token after each text, and the token count per text."""
    words = split_words([text.lower() for text in texts])
    return (
        np.insert(words.hashes().view(np.int64), np.cumsum(words.counts), _END_TOKEN),
        words.counts + 1,
    )


def _iter_sequence_keys(
    tokens: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the keys of the sequences ending at each token and an in-bounds mask."""
    keys, length = tokens, 1
    while True:
        yield keys, positions >= length - 2
        keys = _xxhash64(_preceding_keys(keys, positions), keys)
        length = length + 1


def _preceding_keys(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(positions > 0, np.roll(keys, 1), _END_TOKEN)


def _xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for bigint columns in NumPy."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _XXHASH_PRIMES)

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << np.uint64(bits) | values >> np.uint64(64 - bits)

    hashes = np.array([_XXHASH_SEED], np.uint64)
    for column in columns:
        lane = rotate_left(column.view(np.uint64) * prime2, 31) * prime1
        hashes = (
            rotate_left((hashes + (prime5 + np.uint64(8))) ^ lane, 27) * prime1 + prime4
        )
        hashes = (hashes ^ hashes >> np.uint64(33)) * prime2
        hashes = (hashes ^ hashes >> np.uint64(29)) * prime3
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    """Count words, pre-aggregating so each group of chunks emits even a hot word only once."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_chunks = (
            _tokenize(chunk)[0] for batch in batches for chunk in iter_chunks(batch[0])
        )
        while chunk_group := list(islice(token_chunks, _CHUNKS_PER_AGGREGATION)):
            keys, counts = np.unique(np.concatenate(chunk_group), return_counts=True)
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = texts.mapInArrow(count_chunks, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_continuations(
    texts: DataFrame,
    num_tokens: int,
    length: int,
    frequent_filter: BloomFilter,
    min_count: int,
) -> DataFrame:
    """Count frequent sequences by ``context`` and ``suffix``, each ``length`` tokens long.

    Both must pass ``frequent_filter``, which prunes many sequences before they are counted.
    Counts are shuffled as arrays, in hash buckets whose number scales with ``num_tokens``.
    """
    num_buckets = max(
        num_tokens // _TOKENS_PER_BUCKET,
        _BUCKETS_PER_TASK * get_parallelism(texts.sparkSession),
    )

    def extract_candidates(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokens, lengths = _tokenize(chunk)
        positions = concat_ranges(0, lengths)
        keys, _ = next(islice(_iter_sequence_keys(tokens, positions), length - 1, None))
        maybe_frequent = frequent_filter.may_hold(keys)
        indices = np.flatnonzero(
            maybe_frequent
            & (np.roll(maybe_frequent, 1) | (positions == 0))
            & (positions >= length - 1)
        )
        return _preceding_keys(keys, positions)[indices], keys[indices]

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_chunks = (
            extract_candidates(chunk)
            for batch in batches
            for chunk in iter_chunks(batch[0])
        )
        while chunk_group := list(islice(candidate_chunks, _CHUNKS_PER_AGGREGATION)):
            contexts, suffixes = map(np.concatenate, zip(*chunk_group))
            keys, *aggregated = _aggregate_sequence_counts(
                contexts, suffixes, np.ones(len(contexts), np.int64)
            )
            bucket_ids, sizes = np.unique(
                (keys >> 32) * num_buckets >> 32, return_counts=True
            )
            list_arrays = (to_list_array(column, sizes) for column in aggregated)
            yield pa.record_batch(
                {"bucket": bucket_ids, **dict(zip(_COUNT_COLUMNS, list_arrays))}
            )

    def count_bucket(partial_counts: pa.Table) -> pa.Table:
        columns = (
            partial_counts[name].combine_chunks().flatten().to_numpy()
            for name in _COUNT_COLUMNS
        )
        _, *aggregated = _aggregate_sequence_counts(*columns)
        frequent_indices = np.flatnonzero(aggregated[-1] >= min_count)
        return pa.table(
            {
                name: column[frequent_indices]
                for name, column in zip(_COUNT_COLUMNS, aggregated)
            }
        )

    array_fields = ", ".join(f"{name} array<bigint>" for name in _COUNT_COLUMNS)
    return (
        texts.mapInArrow(count_chunks, f"bucket bigint, {array_fields}")
        .groupBy("bucket")
        .applyInArrow(
            count_bucket, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        )
    )


def _aggregate_sequence_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the key, context, suffix and total count of each distinct sequence, sorted by key."""
    keys = _xxhash64(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first_indices = order[starts]
    return [
        keys[starts],
        contexts[first_indices],
        suffixes[first_indices],
        np.add.reduceat(counts[order], starts),
    ]


def _take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, or 0 where the index is -1."""
    return np.append(values, 0)[indices]
