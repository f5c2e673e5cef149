"""Sample a corpus to match target token shares along several dimensions at once.

Source, language and topic shares cannot be matched one at a time, because each adjustment disturbs
the previous one. Iterative proportional fitting (raking) assigns a factor to every value of every
dimension and rescales the factors in turn until all marginals converge. A document's sampling rate
is the product of its factors. Spark sums the tokens per combination of values. Only those sums are
collected to the driver, and their number is bounded by the targets.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.functions.numbers import random_fraction
from clickyard.llm.groups import unique_column_name

# Catch-all key in a dimension's targets. Its weight is shared by all unlisted values.
OTHERS = ...

MAX_FACTOR = 1e30

Targets = Mapping[str, Mapping[object, float]]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted factors and target (``wanted``) and expected token counts, by dimension and value."""

    factors: Targets
    wanted: Targets
    expected: Targets
    max_repeats: float

    def rate(self) -> Column:
        """Return each row's expected draw count, a probability unless repeats are allowed."""
        rate = F.lit(1.0)
        for dimension, factors in self.factors.items():
            category_factors = F.lit([*map(float, factors.values()), 0.0])
            rate *= category_factors[_category_index(dimension, list(factors))]
        return F.least(rate, F.lit(float(self.max_repeats)))

    def draws(self, id_column: str = "doc_id", seed: int = 0) -> Column:
        """Return each row's draw count, which depends on the id and seed, not on partitioning."""
        return draw_count(self.rate(), id_column, seed)

    def sample(
        self, docs: DataFrame, id_column: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Return the sampled rows with all columns. Equal or null ids share one random value."""
        return repeat_rows(docs, self.draws(id_column, seed))


def draw_count(rate: Column, id_column: str = "doc_id", seed: int = 0) -> Column:
    """Return an integer draw count with mean ``rate``, deterministic for a given id and seed."""
    random_value = random_fraction(named(id_column), seed, "mixture")
    return F.ceil(rate - random_value).cast("int")


def repeat_rows(docs: DataFrame, num_copies: Column) -> DataFrame:
    copy_column = unique_column_name(docs, "copy")
    return docs.withColumn(
        copy_column, F.explode(F.array_repeat(F.lit(0), num_copies))
    ).drop(copy_column)


def fit_mixture(
    docs: DataFrame,
    targets: Targets,
    budget_share: float,
    max_repeats: float = 1.0,
    token_count_column: str = "n_tokens",
    tolerance: float = 1e-6,
    max_sweeps: int = 1000,
) -> Mixture:
    """Fit a mixture that samples ``budget_share`` of all tokens and matches the target marginals.

    ``targets`` maps each column to relative weights keyed by value: a string, None or ``OTHERS``.
    Rows whose value has no weight are never sampled. No row is sampled more than ``max_repeats``
    times: a value with too few tokens is used in full, and the shortfall is reallocated to the
    others. Conflicting targets are fitted as closely as ``max_sweeps`` allows, with a warning.
    Null token counts are treated as 0, and a table without tokens yields an empty sample.
    """
    weights = [
        np.array([*value_weights.values(), 0.0], float)
        for value_weights in targets.values()
    ]
    if (
        not weights
        or min(budget_share, max_repeats) <= 0
        or min(map(np.min, weights)) < 0
    ):
        raise ValueError(
            "need targets without negative weights, a budget and repeats above 0"
        )
    categories = [
        _category_index(name, list(values)) for name, values in targets.items()
    ]
    cell_totals = docs.groupBy(*categories).agg(
        F.zeroifnull(F.sum(named(token_count_column))).cast("double")
    )
    *cells, cell_tokens = (
        column.to_numpy() for column in cell_totals.toArrow().columns
    )

    budget = budget_share * cell_tokens.sum()
    cell_tokens = cell_tokens * np.prod(
        [weight[cell] > 0 for weight, cell in zip(weights, cells)], axis=0
    )
    fitted = rake_marginals(
        cells, cell_tokens, weights, budget, max_repeats, tolerance, max_sweeps
    )

    def to_targets(arrays: Sequence[np.ndarray]) -> Targets:
        return {
            name: dict(zip(targets[name], x.tolist()))
            for name, x in zip(targets, arrays)
        }

    return Mixture(*map(to_targets, fitted), max_repeats)


def rake_marginals(
    cells: Sequence[np.ndarray],
    cell_tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    budget: float,
    max_repeats: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[list[np.ndarray], ...]:
    """Return the factors, target tokens and expected tokens per dimension, ordered as ``weights``.

    For each dimension, ``cells`` maps every entry of ``cell_tokens`` to its index in the weights.
    """
    target_tokens = [
        _allocate_budget(
            weight, max_repeats * np.bincount(cell, cell_tokens, len(weight)), budget
        )
        for weight, cell in zip(weights, cells)
    ]
    factors = [np.sign(tokens) for tokens in target_tokens]

    def compute_marginal(dimension: int) -> np.ndarray:
        rates = np.prod([factor[cell] for factor, cell in zip(factors, cells)], axis=0)
        sampled_tokens = cell_tokens * np.minimum(rates, max_repeats)
        return np.bincount(
            cells[dimension], sampled_tokens, len(target_tokens[dimension])
        )

    def rescale_factors(dimension: int) -> float:
        target = target_tokens[dimension]
        marginal = compute_marginal(dimension)
        rescaled = factors[dimension] * target / np.where(marginal > 0, marginal, 1)
        factors[dimension] = np.minimum(rescaled, MAX_FACTOR)
        return np.abs(marginal - target).sum()

    sweep_until_converged(
        rescale_factors, len(target_tokens), budget, tolerance, max_sweeps
    )
    return (
        factors,
        target_tokens,
        [compute_marginal(dimension) for dimension in range(len(target_tokens))],
    )


def sweep_until_converged(
    rescale_factors: Callable[[int], float],
    num_dimensions: int,
    budget: float,
    tolerance: float,
    max_sweeps: int,
) -> None:
    """Rescale each dimension in turn until no error exceeds ``tolerance`` times the budget.

    ``rescale_factors`` returns the absolute error before its update, summed over all values so
    that errors spread across many small categories count in full.
    """
    for _ in range(max_sweeps):
        max_error = max(map(rescale_factors, range(num_dimensions)))
        if max_error <= tolerance * budget:
            return
    _log.warning(
        "a marginal misses its target by %.2g of the budget", max_error / budget
    )


def compute_tempered_targets(
    docs: DataFrame,
    dimensions: Sequence[str],
    exponent: float = 0.5,
    named_values: int | None = None,
    token_count_column: str = "n_tokens",
) -> Targets:
    """Weight each value by its token count raised to ``exponent``, which upweights rare values.

    Every value, including null, gets its own weight. If ``named_values`` is set, only that many of
    the largest do, and the remaining weights are summed under ``OTHERS``. The weights are collected
    to the driver for inspection or manual editing; ``balancing.fit_tempered_mixture`` does not need
    them.
    """
    targets = {}
    for dimension in dimensions:
        token_counts = docs.groupBy(named(dimension).cast("string")).agg(
            F.sum(named(token_count_column))
        )
        weighted = token_counts.toDF("value", "size").filter(F.col("size") > 0)
        weighted = weighted.select(
            "value", F.pow("size", F.lit(exponent)).alias("weight")
        )
        ranked = weighted.orderBy(F.desc("weight"), "value")
        weights = dict(
            ranked.collect() if named_values is None else ranked.take(named_values)
        )
        if len(weights) == named_values:
            total = weighted.agg(F.sum("weight")).first()[0]
            weights[OTHERS] = max(total - math.fsum(weights.values()), 0.0)
        targets[dimension] = weights
    return targets


def _category_index(dimension: str, values: list) -> Column:
    """Return the index of a row's value in ``values``, or ``len(values)`` if no entry covers it."""
    value = named(dimension).cast("string")
    indices = {key: index for index, key in enumerate(values)}
    default_index = indices.pop(OTHERS, len(values))
    null_index = indices.pop(None, default_index)
    lookup = F.map_from_arrays(
        F.lit([*indices]).cast("array<string>"),
        F.lit([*indices.values()]).cast("array<int>"),
    )
    return F.when(value.isNull(), null_index).otherwise(
        F.coalesce(lookup[value], F.lit(default_index))
    )


def _allocate_budget(
    weights: np.ndarray, capacities: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any amount that exceeds a capacity."""
    at_capacity = capacities == 0
    while not at_capacity.all():
        shares = (
            weights
            * (budget - capacities[at_capacity].sum())
            / weights[~at_capacity].sum()
        )
        over_capacity = ~at_capacity & (shares > capacities)
        if not over_capacity.any():
            return np.where(at_capacity, capacities, shares)
        at_capacity |= over_capacity
    return capacities
