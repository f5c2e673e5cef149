"""Tests for the quality classifier and its components, using synthetic low-quality text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clickyard.llm.quality import FourierFeatures, fit_isotonic_curve, train_quality
from clickyard.llm.text_statistics import STATISTICS, document_statistics
from clickyard.workspace import materialize
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import random_words

TEXT_CORRUPTIONS = [
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    lambda words: f"{words[0]} " * len(words),
]


def make_docs_with_statistics(spark, seed: int, count: int, *extra_rows: tuple):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        words = random_words(rng, rng.randint(15, 200))
        is_clean = rng.random() < 0.8
        rows.append(
            (
                " ".join(words) if is_clean else rng.choice(TEXT_CORRUPTIONS)(words),
                int(is_clean),
            )
        )
    docs = make_df(spark, "text string, quality int", [*rows, *extra_rows]).repartition(
        5
    )
    return materialize(docs.withColumn("statistics", document_statistics()))


def test_statistics_for_short_empty_and_null_text(spark):
    docs = make_df(spark, "text string", zip(["The cat, the 42\n##\n##", "", None]))
    text_stats, *blank_stats = (
        values for (values,) in collect_rows(docs.select(document_statistics()))
    )
    assert blank_stats == [[0] * len(STATISTICS)] * 2
    word_stats = [
        math.log(7),
        math.log(1 + 16 / 6),
        5 / 6,
        4 / 6,
        2 / 6,
        5 / 6,
        math.log(3),
    ]
    assert text_stats == pytest.approx(
        [*word_stats, 2 / 21, 1 / 21, 2 / 21, 1 / 21, 4 / 21]
    )


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((30, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(
        pa.array(points.tolist())
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_curve_matches_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    bins = range(25)

    def mean(first: int, last: int) -> float:
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(mean(a, b) for b in bins[n:]) for a in bins[: n + 1]) for n in bins
    ]
    assert np.interp(
        bins, *fit_isotonic_curve(bins, positives, counts)
    ) == pytest.approx(expected)


def test_model_matches_ridge_solution_and_classifies_unseen_docs(
    spark, clashing_columns
):
    train_df = make_docs_with_statistics(
        spark, 13, 600, (None, None), ("", None), ("unsure", 7)
    )
    model = train_quality(train_df.withColumns(clashing_columns))
    labelled = train_df.filter("quality <= 1").toArrow()
    features = model.features(labelled["statistics"].combine_chunks())
    labels = labelled["quality"].to_numpy()
    normal_equations = features.T @ features + 0.01 * np.eye(
        features.shape[1]
    ), features.T @ (labels - labels.mean())
    assert model.weights == pytest.approx(np.linalg.solve(*normal_equations), abs=1e-6)

    test_df = make_docs_with_statistics(
        spark, 14, 400, (None, None), ("", None), ("x " * 10**6, None)
    )
    scores = collect_rows(test_df.select("quality", model.score()))
    assert all(0 <= score <= 1 for _, score in scores)
    assert sum(label == (score >= 0.7) for label, score in scores) >= 395


@pytest.mark.parametrize(
    ("labels", "score"), [("quality = 1", 1), ("quality > 1", 0.5)]
)
def test_single_class_or_empty_training_set_gives_constant_score(spark, labels, score):
    docs = make_docs_with_statistics(spark, 15, 9)
    assert set(
        collect_rows(docs.select(train_quality(docs.filter(labels)).score()))
    ) == {(score,)}
