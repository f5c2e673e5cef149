"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

Moderation provides positive labels but no negative ones: unreported texts are a mixture of toxic
and clean. Non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017) estimates the loss
on clean texts as the loss on unlabelled texts minus the contribution of their toxic fraction. A
negative estimate indicates overfitting, so training then takes a gradient ascent step on it.

The classifier is linear in unigrams, bigrams and word prefixes, which cover inflections.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.arrays import to_list_array, to_struct_array, count_hashes_by_owner
from clickyard.llm.texts import lowercase_texts, map_text_chunks
from clickyard.llm.words import ALNUM_OR_NON_ASCII_BYTES, split_words
from clickyard.workspace import materialize, scratch_space

_STEM_BYTES = (4, 5, 6, 7, 8)
_CANDIDATES_PER_FEATURE = 100
# Cap on term frequency within a text, so that repeating a harmless word cannot make it toxic.
_MAX_PRESENCE = 3
# Minimum log-likelihood ratio, in nats, against a feature being independent of toxicity.
_MIN_SURPRISE = 3.0
# Matches are down-weighted in texts much longer than this, where more occur by chance.
_BASELINE_WORD_COUNT = 200
_INPUT_TYPE = "array<struct<feature: int, value: float>>"

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_WEIGHT_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected features and their weights. The last weight is the bias."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Score the full text from 0 to 1. Null and empty texts get the model's minimum score."""
        features = pd.Index(self.features)
        weights = self.weights

        def score_chunk(texts: list[bytes]) -> pa.Array:
            return pa.array(
                _FeatureMatrix(_encode_features(features, texts)).scores(weights)
            )

        return map_text_chunks(text, score_chunk, "double")


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    max_unlabelled: int = 50_000,
    max_features: int = 1024,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train with the ids in ``confirmed`` as positives and all ``docs`` as unlabelled examples.

    ``prior`` is the fraction of toxic documents in ``docs``. The model is fitted on deterministic
    samples of at most ``max_positives`` confirmed and ``max_unlabelled`` unlabelled full texts.
    Spark counts their features to select the ``max_features`` most over-represented among the
    confirmed texts. Only the samples' values for those features are collected to the driver.

    Texts are deduplicated, and rows with a null text or id are ignored. If there is nothing to learn
    from, such as no confirmed text or a prior of 0 or 1, every text gets the prior as its score.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    texts = docs.select(named(id_column).alias("id"), named(text).alias("text"))
    toxic_ids = confirmed.select(named(id_column).alias("id")).distinct()
    fallback_model = ToxicityModel(np.zeros(0, np.uint64), np.array([_logit(prior)]))
    with scratch_space(docs.sparkSession):
        positives = _sample_texts(texts, toxic_ids, max_positives)
        unlabelled = _sample_texts(texts, texts.select("id"), max_unlabelled)
        if not (positives.size and unlabelled.size):
            return fallback_model
        # The prior is per row. Rescale it for distinct texts, as duplicate rates can vary by class.
        prior *= unlabelled.copies_per_text / positives.copies_per_text
        features = _select_features(positives, unlabelled, prior, max_features)
        if features.empty or prior >= 1:
            return fallback_model
        matrices = [sample.inputs(features) for sample in (positives, unlabelled)]
    weights = _minimise_risk(*matrices, len(features), prior)
    return ToxicityModel(features.to_numpy(), weights)


class _FeatureMatrix:
    """A sparse matrix of feature values in coordinate (COO) format, with one row per text."""

    def __init__(self, encoded: pa.ListArray):
        self.texts = len(encoded)
        self.rows = encoded.value_parent_indices().to_numpy()
        self.columns, self.values = (
            field.to_numpy() for field in encoded.flatten().flatten()
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(
            self.rows, self.values * weights[self.columns], self.texts
        )
        return 0.5 + 0.5 * np.tanh((margins + weights[-1]) / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all texts as clean."""
        scores = self.scores(weights)
        margin_gradients = scores * (1 - scores) / self.texts
        gradient = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(gradient, margin_gradients.sum())


class _Sample(NamedTuple):
    texts: DataFrame
    size: int
    copies_per_text: float

    def inputs(self, features: pd.Index) -> _FeatureMatrix:
        """Collect the feature matrix, sorted by text hash for a reproducible fit on any cluster."""
        encoded = map_text_chunks(
            "text", partial(_encode_features, features), _INPUT_TYPE
        ).alias("encoded")
        table = self.texts.select(encoded, F.xxhash64("text").alias("order")).toArrow()
        return _FeatureMatrix(table.sort_by("order")["encoded"].combine_chunks())


def _minimise_risk(
    positives: _FeatureMatrix,
    unlabelled: _FeatureMatrix,
    num_features: int,
    prior: float,
) -> np.ndarray:
    """Minimise the class-balanced nnPU risk with Adam, keeping feature weights non-negative."""
    weights = np.append(np.zeros(num_features), _logit(prior))
    momentum = variance = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        positive_score, positive_gradient = positives.mean_score(weights)
        unlabelled_score, unlabelled_gradient = unlabelled.mean_score(weights)
        clean_gradient = (unlabelled_gradient - prior * positive_gradient) / (1 - prior)
        is_overfitting = unlabelled_score < prior * positive_score
        gradient = (
            -2 * clean_gradient
            if is_overfitting
            else clean_gradient - positive_gradient
        )
        gradient[:-1] += _WEIGHT_PENALTY / positives.texts * weights[:-1]

        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sample_texts(texts: DataFrame, ids: DataFrame, size: int) -> _Sample:
    """Sample the ``size`` ids with the smallest hashes and return their deduplicated texts."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) * 2.0**-53
    # Pre-filter so that each task does not send ``size`` ids to the global top-k.
    candidate_ids = ids.filter(uniform_hash * ids.count() < 2 * size + 100)
    sampled = texts.join(
        F.broadcast(candidate_ids.orderBy(uniform_hash).limit(size)), "id", "left_semi"
    )
    distinct_texts = materialize(sampled.dropna().groupBy("text").count())
    return _Sample(
        distinct_texts, *distinct_texts.agg(F.count("*"), F.avg("count")).first()
    )


def _select_features(
    positives: _Sample, unlabelled: _Sample, prior: float, max_features: int
) -> pd.Index:
    """Select the features most over-represented in toxic texts relative to unlabelled texts."""
    frequent_features = (
        positives.texts.select(
            map_text_chunks("text", _distinct_features, "array<bigint>").alias("all")
        )
        .select(F.explode("all").alias("feature"))
        .groupBy("feature")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "feature")
        .limit(_CANDIDATES_PER_FEATURE * max_features)
        .toArrow()
    )
    candidates = pd.Index(frequent_features["feature"].to_numpy().view(np.uint64))
    encoded = map_text_chunks(
        "text", partial(_encode_features, candidates), _INPUT_TYPE
    ).alias("inputs")

    def sum_frequencies(sample: _Sample) -> np.ndarray:
        # Sum as integer thousandths so the result does not depend on aggregation order.
        scaled_frequency = F.floor(1000 * F.col("value") * F.col("value"))
        feature_values = sample.texts.select(encoded).select(F.inline("inputs"))
        sums = (
            feature_values.groupBy("feature")
            .agg(F.sum(scaled_frequency) / 1000)
            .toArrow()
        )
        return np.bincount(
            *(column.to_numpy() for column in sums.columns), len(candidates)
        )

    observed = sum_frequencies(positives)
    expected = (sum_frequencies(unlabelled) + 0.5) / unlabelled.size * positives.size
    log_likelihood_ratio = observed * np.log(observed / expected) - (
        observed - expected
    )
    # A feature exclusive to toxic texts has a lift of 1 / prior. Require at least its square root.
    significant = np.flatnonzero(
        (log_likelihood_ratio >= _MIN_SURPRISE) & (observed * prior**0.5 >= expected)
    )
    return candidates[
        significant[
            np.argsort(-log_likelihood_ratio[significant], kind="stable")[:max_features]
        ]
    ]


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence, and the word count per text."""
    words = split_words(lowercase_texts(texts), ALNUM_OR_NON_ASCII_BYTES)
    text_indices = words.owners
    hashes = words.hashes()
    occurrences = [(text_indices, hashes), words.pairs(hashes)]
    for size in _STEM_BYTES:
        long_enough = words.lengths >= size
        occurrences.append(
            (text_indices[long_enough], words.stem_hashes(size)[long_enough])
        )
    return *map(np.concatenate, zip(*occurrences)), words.counts


def _distinct_features(texts: list[bytes]) -> pa.Array:
    text_indices, hashes, _ = _extract_features(texts)
    text_indices, hashes, _ = count_hashes_by_owner(text_indices, hashes)
    return to_list_array(
        hashes.view(np.int64), np.bincount(text_indices, minlength=len(texts))
    )


def _encode_features(features: pd.Index, texts: list[bytes]) -> pa.ListArray:
    text_indices, hashes, word_counts = _extract_features(texts)
    feature_indices = features.get_indexer(hashes)
    flat_indices, counts = np.unique(
        (text_indices * len(features) + feature_indices)[feature_indices >= 0],
        return_counts=True,
    )
    text_indices, feature_indices = np.divmod(flat_indices, len(features))
    frequencies = counts / np.sqrt(1 + word_counts[text_indices] / _BASELINE_WORD_COUNT)
    values = np.sqrt(np.minimum(frequencies, _MAX_PRESENCE))
    entries = to_struct_array(
        feature=feature_indices.astype(np.int32), value=values.astype(np.float32)
    )
    return to_list_array(entries, np.bincount(text_indices, minlength=len(texts)))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(probability / (1 - probability)))
