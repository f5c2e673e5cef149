"""A quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces
training to a fixed-size linear system whose terms are summed per partition, so all labelled
documents are used without collecting any to the driver. The system is aggregated per fold, which
gives each document an out-of-fold score. Those scores are then calibrated into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.arrays import to_list_array

_NUM_FOLDS = 4
# Bin width for calibration. Ridge scores for 0/1 labels fall roughly between 0 and 1.
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Maps points to vectors whose dot products approximate a Gaussian kernel between them."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: pa.Array) -> np.ndarray:
        matrix = points.flatten().to_numpy().reshape(len(points), len(self.frequencies))
        return np.cos(matrix @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures | None
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of label 1 for a ``document_statistics`` column."""
        if self.features is None:
            return F.lit(float(self.probabilities[0]))

        @F.arrow_udf("double")
        def probability(points: pa.Array) -> pa.Array:
            raw_scores = (self.features(points) * self.weights).sum(axis=1)
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return probability(statistics)


def train_quality(
    examples: DataFrame,
    label_column: str = "quality",
    statistics_column: str = "statistics",
    n_features: int = 384,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows that have ``document_statistics`` and a label of 0 or 1.

    The kernel width is ``bandwidth`` times the typical distance from the mean, with each statistic
    scaled by its standard deviation. ``examples`` is scanned three times and should be
    materialized. Rows with a null or any other label are ignored, and duplicate rows count once per
    occurrence. If only one label occurs, it is every document's score; if none does, the score is
    0.5.
    """
    train_df = examples.select(
        named(statistics_column).alias("point"),
        named(label_column).cast("double").alias("label"),
    ).filter(F.col("point").isNotNull() & F.col("label").isin(0, 1))
    moments = (
        train_df.select(F.posexplode("point"), "label")
        .groupBy("pos")
        .agg(F.stddev_pop("col").alias("spread"), F.avg("label").alias("base_rate"))
        .collect()
    )
    base_rate = moments[0].base_rate if moments else 0.5
    if not moments or base_rate in (0, 1):
        return QualityModel(None, np.zeros(0), np.zeros(1), np.array([base_rate]))

    stddevs = np.array(
        [row.spread if row.spread > 1e-9 else 1.0 for row in sorted(moments)]
    )
    features = FourierFeatures.draw(
        stddevs * bandwidth * np.sqrt(len(stddevs)), n_features, seed
    )
    # Duplicates have identical statistics, so they hash to the same fold.
    train_df = train_df.withColumn(
        "fold", F.pmod(F.xxhash64("point"), F.lit(_NUM_FOLDS))
    )
    fold_equations = _build_normal_equations(train_df, features, base_rate)
    total = fold_equations.sum(axis=0)
    weights_by_fold = np.array(
        [_solve_ridge(total - held_out, l2_penalty) for held_out in fold_equations]
    )
    return QualityModel(
        features,
        _solve_ridge(total, l2_penalty),
        *_fit_calibration(train_df, features, weights_by_fold)
    )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return the curve's knots.

    ``scores`` must be in ascending order.
    """
    pools: list[tuple[float, float, float, float]] = []
    for high, n_positive, size in zip(scores, positives, counts):
        low = high
        while pools and pools[-1][2] * size >= n_positive * pools[-1][3]:
            low, _, prev_n_positive, prev_size = pools.pop()
            n_positive, size = n_positive + prev_n_positive, size + prev_size
        pools.append((low, high, n_positive, size))
    knots = {
        bound: n_positive / size
        for low, high, n_positive, size in pools
        for bound in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold, where y is centred."""
    n_features = len(features.phases)

    def to_columns(equation_ids: np.ndarray, equations: np.ndarray) -> dict:
        terms = to_list_array(
            equations.ravel(), np.full(len(equation_ids), n_features + 1)
        )
        return {"equation": equation_ids, "terms": terms}

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, n_features, n_features + 1))
        for batch in batches:
            for fold in np.unique(batch["fold"]):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                design_matrix = features(fold_batch["point"])
                targets = fold_batch["label"].to_numpy() - base_rate
                sums[fold] += design_matrix.T @ np.column_stack(
                    [design_matrix, targets]
                )
        if sums.any():
            yield pa.record_batch(to_columns(np.arange(_NUM_FOLDS * n_features), sums))

    def sum_equation(partial_sums: pa.Table) -> pa.Table:
        terms = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partial_sums), -1)
        )
        return pa.table(
            to_columns(partial_sums["equation"].to_numpy()[:1], terms.sum(axis=0))
        )

    schema = "equation bigint, terms array<double>"
    grouped_sums = train_df.mapInArrow(sum_partition, schema).groupBy("equation")
    equations = (
        grouped_sums.applyInArrow(sum_equation, schema).toArrow().sort_by("equation")
    )
    return (
        equations["terms"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(_NUM_FOLDS, n_features, -1)
    )


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    train_df: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def held_out_score(points: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features(points) * weights_by_fold[folds.to_numpy()]).sum(axis=1)
        return pa.array(np.round(scores.clip(-2, 2) / _SCORE_STEP) * _SCORE_STEP)

    score_bins = (
        train_df.select(held_out_score("point", "fold").alias("score"), "label")
        .groupBy("score")
        .agg(F.sum("label"), F.count("*"))
    )
    return fit_isotonic_curve(*np.array(sorted(score_bins.collect())).T)
