"""Tests for raking to target marginals and sampling at the fitted rates."""

import random
from collections import Counter

import pytest

from clickyard.llm.mixing import OTHERS, fit_mixture, compute_tempered_targets
from clickyard.llm.topics import with_tokens_and_topic
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_rows

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"web": 2, "books": 1, OTHERS: 1},
    "lang": {"en": 5, "de": 4, None: 1},
    "topic": {"0": 1, "1": 1},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Generate documents skewed toward one source, with correlated source, language and topic."""
    rng, rows = random.Random(18), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news", None], [6, 2, 1, 1])[0]
        lang = rng.choices(
            ["en", "de", None], [6, 2, 1] if source == "web" else [3, 4, 1]
        )[0]
        topic = int(rng.random() < (0.7 if lang == "en" else 0.4))
        rows.append((doc_id, source, lang, topic, rng.choice([None, 0, 20, 50, 100])))
    return make_df(spark, SCHEMA, rows)


def marginals(rows: list[tuple]) -> dict:
    """Sum weighted tokens by (dimension, target value). Each row's last field is its weight."""
    totals = Counter()
    for _, *values, n_tokens, weight in rows:
        for dimension, value in zip(TARGETS, values):
            value = None if value is None else str(value)
            target = value if value in TARGETS[dimension] else OTHERS
            totals[dimension, target] += (n_tokens or 0) * weight
    return dict(totals)


@pytest.mark.parametrize(("budget_share", "max_repeats"), [(0.5, 1), (1.5, 4)])
def test_fitted_rates_and_sample_match_target_marginals(
    docs, budget_share, max_repeats
):
    mixture = fit_mixture(docs, TARGETS, budget_share, max_repeats)
    rows_with_rate = collect_rows(docs.select("*", mixture.rate()))
    budget = budget_share * sum(row[4] or 0 for row in rows_with_rate)
    expected = {
        (dimension, value): budget * weight / sum(weights.values())
        for dimension, weights in TARGETS.items()
        for value, weight in weights.items()
    }
    assert marginals(rows_with_rate) == pytest.approx(expected, rel=1e-4)
    assert all(0 < row[-1] <= max_repeats for row in rows_with_rate)

    sampled_rows = collect_rows(mixture.sample(docs))
    assert marginals([(*row, 1) for row in sampled_rows]) == pytest.approx(
        expected, rel=0.1
    )
    assert max(Counter(sampled_rows).values()) <= max_repeats
    assert_same_rows(mixture.sample(docs.repartition(7)), sampled_rows)
    assert "Exchange" not in get_physical_plan(mixture.sample(docs))


def test_fully_samples_scarce_values_and_excludes_values_without_targets(docs):
    mixture = fit_mixture(docs, {"source": {"news": 8, "web": 1, "absent": 1}}, 0.4)
    token_counts = dict(collect_rows(docs.groupBy("source").sum("n_tokens")))
    rates = dict(collect_rows(docs.select("source", mixture.rate()).distinct()))
    web_rate = (0.4 * sum(token_counts.values()) - token_counts["news"]) / token_counts[
        "web"
    ]
    assert rates == pytest.approx({"news": 1, "web": web_rate, "books": 0, None: 0})


def test_logs_conflicting_targets(spark, caplog):
    docs = make_df(spark, SCHEMA, [(1, "a", "en", 0, 10), (2, "b", "de", 0, 10)])
    mixture = fit_mixture(
        docs, {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}}, 0.5
    )
    assert "misses its target" in caplog.text and mixture.expected != mixture.wanted


def test_tempered_targets_upweight_rare_values_and_group_long_tail(spark):
    sizes = {"a": 100, None: 25, "b": 4, "c": 1, "d": None}
    docs = make_df(spark, "source string, n_tokens bigint", sizes.items())
    targets = compute_tempered_targets(docs, ["source"], named_values=2)
    assert targets == {"source": {"a": 10, None: 5, OTHERS: 3}}


def test_texts_with_same_dominant_word_share_a_topic(spark, clashing_columns):
    texts = [
        "Volcano, the the the volcano erupts",
        "a VOLCANO sleeps; volcano",
        "a b",
        "",
        None,
    ]
    docs = make_df(spark, "text string", zip(texts)).withColumns(clashing_columns)
    annotated_df = with_tokens_and_topic(docs, topics=10**6)
    assert annotated_df.columns == [*docs.columns, "n_tokens", "topic"]
    token_counts, topics = zip(*collect_rows(annotated_df.select("n_tokens", "topic")))
    assert token_counts == (6, 4, 2, 0, 0) and topics == (
        topics[0],
        topics[0],
        None,
        None,
        None,
    )
