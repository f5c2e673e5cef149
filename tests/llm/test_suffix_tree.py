"""Tests for the suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from clickyard.llm.suffix_tree import train_suffix_tree
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import random_words

SCHEMA = "doc_id bigint, text string"
END, UNKNOWN = b" ", b" unknown"


def tokens_of(text: str | None) -> tuple[bytes, ...]:
    return (END, *(text or "").encode().lower().split(), END)


def build_reference_model(
    texts: list, depth: int, least: int, min_divergence: float = 6.0
):
    """Return a function that computes P(symbol | context), and the unigram counts."""
    counts = defaultdict(Counter)
    for tokens in map(tokens_of, texts):
        for pos in range(1, len(tokens)):
            for context_size in range(min(depth, pos) + 1):
                counts[tokens[pos - context_size : pos]][tokens[pos]] += 1
    unigram_counts = counts[()]
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)

    @cache
    def compute_state(context: tuple) -> tuple[dict, float]:
        explicit_probs = {}
        total = counts[context].total()
        for symbol, count in counts[context].items():
            p = (count - 0.75) / total
            q = probability(context[1:], symbol)
            divergence = p * math.log(p / q) + (1 - p) * math.log((1 - p) / (1 - q))
            if count >= least and total * divergence >= min_divergence:
                explicit_probs[symbol] = p
        suffix_mass = sum(probability(context[1:], symbol) for symbol in explicit_probs)
        return explicit_probs, (1 - sum(explicit_probs.values())) / (1 - suffix_mass)

    def probability(context: tuple, symbol: bytes) -> float:
        if not context:
            return (unigram_counts[symbol] + 0.5) / smoothed_total
        explicit_probs, backoff = compute_state(context)
        return explicit_probs.get(symbol) or backoff * probability(context[1:], symbol)

    return probability, unigram_counts


def make_texts_with_phrases(rng: random.Random, count: int) -> list[str]:
    """Generate texts of random words and phrases whose endings depend on up to three prior words."""
    phrases = [
        "red old oak tree",
        "big old oak table",
        "New York",
        "the old man",
        "É é",
    ]
    return [
        " ".join(
            rng.choice(phrases + random_words(rng, 5))
            for _ in range(rng.randint(0, 25))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("depth", "min_probability"), [(3, 1e-6), (2, 0.002), (0, 1e-6), (3, 1.0)]
)
def test_scores_match_reference_model(spark, clashing_columns, depth, min_probability):
    rng = random.Random(16)
    train_texts = [
        *make_texts_with_phrases(rng, 300),
        None,
        "",
        "same again",
        "SAME\vagain",
    ]
    tree = train_suffix_tree(
        make_df(spark, "text string", zip(train_texts)), depth, min_probability
    )
    probability, vocabulary = build_reference_model(train_texts, depth, least=2)
    for context in [(END,), (b"old",), (b"red", b"old", b"oak"), (UNKNOWN, b"new")]:
        assert sum(
            probability(context, symbol) for symbol in (*vocabulary, UNKNOWN)
        ) == pytest.approx(1)

    def log_probability(text: str | None, context_size: int) -> float:
        tokens = tokens_of(text)
        ngrams = (
            (tokens[max(pos - context_size, 0) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        )
        return sum(math.log10(probability(*ngram)) for ngram in ngrams)

    texts = [
        *make_texts_with_phrases(rng, 40),
        *train_texts[-9:],
        " ".join(make_texts_with_phrases(rng, 400)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "same id"), (None, "no id")]
    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(token in vocabulary for token in doc_tokens),
            *scores,
        )
        for doc_id, text in rows
        for doc_tokens in [tokens_of(text)[1:]]
        for scores in [(log_probability(text, 0), log_probability(text, depth))]
    ]
    assert_same_rows(
        tree.score(make_df(spark, SCHEMA, rows).withColumns(clashing_columns)), expected
    )


def test_only_informative_contexts_become_states(spark):
    rng = random.Random(17)
    tree = train_suffix_tree(
        make_df(spark, "text string", zip(make_texts_with_phrases(rng, 1000)))
    )
    *_, parent_level, deepest_level = tree.contexts.levels
    assert 2 <= deepest_level.states < len(parent_level.keys) / 100

    original = " ".join(make_texts_with_phrases(rng, 30))
    shuffled = " ".join(rng.sample(original.split(), len(original.split())))
    scored = tree.score(
        make_df(spark, SCHEMA, enumerate([original, shuffled]))
    ).orderBy("doc_id")
    (base_score, score), (shuffled_base_score, shuffled_score) = collect_rows(
        scored.select("base_score", "score")
    )
    assert (
        shuffled_score < base_score == pytest.approx(shuffled_base_score)
        and base_score < 1.2 * score
    )


def test_learns_phrase_seen_twice_in_large_corpus(spark):
    phrase = "purple herons wade slowly"
    train_texts = [phrase] * 2 + ["a " * 30_000] * 70
    tree = train_suffix_tree(make_df(spark, "text string", zip(train_texts)))
    scored = tree.score(make_df(spark, SCHEMA, [(1, phrase)])).first()
    assert tree.train_tokens > 2_000_000
    assert scored.base_score < -25 and scored.score > -3
