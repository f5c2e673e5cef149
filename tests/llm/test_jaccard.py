"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from clickyard.llm import jaccard
from clickyard.llm.jaccard import (
    Banding,
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)
from clickyard.session import session_settings
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import brute_force_clusters, random_text, random_words
from tests.test_executor_loss import losing_shuffles

SCHEMA = "doc_id bigint, text string"


def ngram_set(text: str | None, ngram_size: int) -> set | None:
    if text is None:
        return None
    tokens = text.lower().split()
    return {
        tuple(tokens[i : i + ngram_size])
        for i in range(max(len(tokens) - ngram_size, 0) + 1)
    }


def expected_clusters(
    texts: dict, ngram_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    ngrams_by_id = {
        doc_id: ngram_set(text, ngram_size) for doc_id, text in texts.items()
    }
    return brute_force_clusters(
        ngrams_by_id, lambda a, b: a and b and len(a & b) / len(a | b) >= threshold
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    """Generate texts keyed by document ID.

    About a third are near-duplicates on either side of the similarity threshold. The rest
    include a transitive chain of matches, exact duplicates and edge cases.
    """
    rng = random.Random(3)
    base_words = random_words(rng, 150)
    chain_words = random_words(rng, 200)
    boilerplate = random_text(rng, 60)
    boundary_words, corpus = random_words(rng, 14), []
    for _ in range(70):
        replacements = dict.fromkeys(rng.sample(range(150), rng.randint(0, 4)), "other")
        corpus.append(
            " ".join(replacements.get(i, word) for i, word in enumerate(base_words))
        )
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    corpus += [
        f"{boilerplate} {random_text(rng, rng.randint(3, 30))}" for _ in range(30)
    ]
    corpus += [random_text(rng, 30)] * 25 + [
        random_text(rng, rng.randint(1, 80)) for _ in range(50)
    ]
    corpus += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[:10]),
    ]
    corpus += [None, None, "", " \n", "Two Wörds", "two\tWÖRDS", "two wörds more"]
    corpus += ["a " * 50, "a " * 5]
    long_text = random_text(rng, 30_000)
    corpus += [
        long_text,
        f"{long_text} {random_text(rng, 5000)}",
        f"{long_text} {random_text(rng, 15_000)}",
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(corpus)), corpus))


@pytest.mark.parametrize("block_size", [7, 1024])
def test_clusters_and_degrees_match_brute_force(spark, texts, block_size):
    clusters_df = jaccard_join(
        make_df(spark, SCHEMA, texts.items()), block_size=block_size
    )
    assert_same_rows(clusters_df, expected_clusters(texts))


def test_handles_custom_params_and_string_ids_under_shuffle_loss(spark, texts):
    texts_by_url = {f"d{doc_id}": text for doc_id, text in texts.items()}
    docs = make_df(spark, "url string, body string", texts_by_url.items())
    many_partitions_conf = {"spark.sql.shuffle.partitions": "40"}
    with session_settings(spark, many_partitions_conf), losing_shuffles(
        spark
    ) as shuffle_losses:
        clusters_df = jaccard_join(docs, 0.6, 3, id_column="url", text="body")
        assert_same_rows(clusters_df, expected_clusters(texts_by_url, 3, 0.6))
    assert shuffle_losses


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts pairwise text comparisons."""
    comparison_count = spark.sparkContext.accumulator(0)
    original_similar = jaccard._similar

    def count_comparisons(*args):
        comparison_count.add(len(args[-2]) * len(args[-1]))
        return original_similar(*args)

    monkeypatch.setattr(jaccard, "_similar", count_comparisons)
    return comparison_count


def test_shared_boilerplate_avoids_false_matches_and_excess_comparisons(
    spark, compared
):
    rng = random.Random(21)
    boilerplate = random_text(rng, 100)
    pages = [f"{boilerplate} {random_text(rng, 30)}" for _ in range(1500)]
    docs = make_df(
        spark, SCHEMA, [(n, pages[n // 2] + " again" * (n % 2)) for n in range(3000)]
    )
    assert_same_rows(
        jaccard_join(docs, block_size=50), [(n, n - n % 2, 1) for n in range(3000)]
    )
    assert compared.value < 10 * 3000


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    page = random_text(random.Random(20), 100)
    docs = make_df(
        spark, SCHEMA, [(n, f"{page} visitor {n % 2500}") for n in range(3000)]
    )
    assert_same_rows(
        jaccard_join(docs, block_size=100), [(n, 0, 2999) for n in range(3000)]
    )
    assert compared.value < 3000


def test_dedup_keeps_one_full_row_per_cluster(spark, clashing_columns):
    text = random_text(random.Random(4), 100)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (5, None),
        (6, None),
        (7, "alone"),
    ]
    docs = make_df(spark, SCHEMA, [*rows, (None, text), (None, text)]).withColumns(
        clashing_columns
    )
    expected = [rows[1], *rows[3:], (None, text), (None, text)]
    passthrough_values = ["theirs"] * len(clashing_columns)
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *passthrough_values) for row in expected]
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = choose_banding(0.8, 0.9999, 256)
    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 > Banding(256 // 7, 7).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 16)
