"""Temperature-based sampling for dimensions of any cardinality, such as web domains.

Applies the raking from :mod:`clickyard.llm.mixing` with a target for every value in the corpus.
Factors are stored in lookup tables joined to the documents. Sweeps run over the token totals per
cell (combination of values): in memory if there are few cells, otherwise as equivalent joins.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.groups import unique_column_name
from clickyard.llm.mixing import (
    MAX_FACTOR,
    draw_count,
    rake_marginals,
    repeat_rows,
    sweep_until_converged,
)
from clickyard.operators.lookup import join_lookup
from clickyard.workspace import materialize


@dataclass(frozen=True)
class TemperedMixture:
    """Per-dimension lookup tables mapping each ``value`` (as a string) to a sampling ``factor``."""

    factors: Mapping[str, DataFrame]
    max_repeats: float

    def with_rate(self, docs_df: DataFrame, rate_column: str = "rate") -> DataFrame:
        """Add each row's expected sample count. The rate is 0 for values that had no tokens."""
        value_column, factor_column, product_column = (
            unique_column_name(docs_df, x) for x in ("_value", "_factor", "_product")
        )
        docs_df = docs_df.withColumn(product_column, F.lit(1.0))
        for dimension, factors_df in self.factors.items():
            keyed_df = docs_df.withColumn(value_column, named(dimension).cast("string"))
            docs_df = (
                join_lookup(
                    keyed_df,
                    factors_df.toDF(value_column, factor_column),
                    [value_column],
                    stored=True,
                )
                .withColumn(
                    product_column, F.col(product_column) * F.zeroifnull(factor_column)
                )
                .drop(value_column, factor_column)
            )
        return docs_df.withColumn(
            rate_column, F.least(product_column, F.lit(float(self.max_repeats)))
        ).drop(product_column)

    def sample(
        self, docs_df: DataFrame, id_column: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Sample rows, keeping all columns. Rows with equal or null IDs share a random draw."""
        rate_column = unique_column_name(docs_df, "_rate")
        num_copies = draw_count(F.col(rate_column), id_column, seed)
        return repeat_rows(self.with_rate(docs_df, rate_column), num_copies).drop(
            rate_column
        )


def fit_tempered_mixture(
    docs_df: DataFrame,
    dimensions: Sequence[str],
    budget_share: float,
    exponent: float = 0.5,
    max_repeats: float = 1.0,
    token_count_column: str = "n_tokens",
    tolerance: float = 1e-6,
    max_sweeps: int = 1000,
    cells_in_memory: int = 500_000,
) -> TemperedMixture:
    """Fit sampling factors so each value's share is proportional to ``token_count ** exponent``.

    Null is treated as a regular value. Scarce values, conflicting targets and null token counts are
    handled as in ``fit_mixture``. ``cells_in_memory`` only controls where the sweeps run.
    """
    if not dimensions or min(budget_share, max_repeats) <= 0:
        raise ValueError("need dimensions, and a budget and repeats above 0")
    value_columns = [f"value_{i}" for i in range(len(dimensions))]
    cells = materialize(
        docs_df.groupBy(*(named(dimension).cast("string") for dimension in dimensions))
        .agg(F.sum(named(token_count_column)).cast("double"))
        .toDF(*value_columns, "supply")
        .filter(F.col("supply") > 0)
    )
    num_cells, total_tokens = cells.agg(
        F.count("*"), F.zeroifnull(F.sum("supply"))
    ).first()
    fit = _fit_in_memory if num_cells <= cells_in_memory else _fit_by_joins
    factors = fit(
        cells, exponent, budget_share * total_tokens, max_repeats, tolerance, max_sweeps
    )
    return TemperedMixture(dict(zip(dimensions, factors)), max_repeats)


def _fit_in_memory(
    cells: DataFrame,
    exponent: float,
    budget: float,
    max_repeats: float,
    tolerance: float,
    max_sweeps: int,
) -> list[DataFrame]:
    *columns, token_totals = cells.toArrow().columns
    encoded = [
        column.combine_chunks().dictionary_encode("encode") for column in columns
    ]
    value_codes = [column.indices.to_numpy() for column in encoded]
    supply = token_totals.to_numpy()
    weights = [np.bincount(codes, supply) ** exponent for codes in value_codes]
    factors, *_ = rake_marginals(
        value_codes, supply, weights, budget, max_repeats, tolerance, max_sweeps
    )
    tables = (
        pa.table(
            {"value": column.dictionary, "factor": dimension_factors.astype(float)}
        )
        for column, dimension_factors in zip(encoded, factors)
    )
    return [cells.sparkSession.createDataFrame(table) for table in tables]


def _fit_by_joins(
    cells: DataFrame,
    exponent: float,
    budget: float,
    max_repeats: float,
    tolerance: float,
    max_sweeps: int,
) -> list[DataFrame]:
    value_columns = cells.columns[:-1]
    target_tokens = F.col("wanted")
    expected_tokens = F.col("drawn")
    tables = {
        name: _compute_token_targets(cells, name, exponent, budget, max_repeats)
        for name in value_columns
    }
    tables = {
        name: table.withColumn("factor", F.signum(target_tokens))
        for name, table in tables.items()
    }

    def get_factors() -> dict[str, DataFrame]:
        return {name: table.select("value", "factor") for name, table in tables.items()}

    def update_factors(dimension_index: int) -> float:
        name = value_columns[dimension_index]
        marginals_df = (
            TemperedMixture(get_factors(), max_repeats)
            .with_rate(cells)
            .groupBy(name)
            .agg(F.sum(F.col("supply") * F.col("rate")).alias("drawn"))
        )
        scaled_factor = (
            F.col("factor")
            * target_tokens
            / F.when(expected_tokens > 0, expected_tokens).otherwise(1)
        )
        factor = F.least(scaled_factor, F.lit(MAX_FACTOR)).alias("factor")
        joined_df = (
            tables[name]
            .drop("drawn")
            .join(marginals_df, F.col("value").eqNullSafe(F.col(name)))
        )
        tables[name] = materialize(
            joined_df.select("value", target_tokens, expected_tokens, factor)
        )
        return (
            tables[name].agg(F.sum(F.abs(expected_tokens - target_tokens))).first()[0]
        )

    sweep_until_converged(
        update_factors, len(value_columns), budget, tolerance, max_sweeps
    )
    return [*get_factors().values()]


def _compute_token_targets(
    cells: DataFrame,
    value_column: str,
    exponent: float,
    budget: float,
    max_repeats: float,
) -> DataFrame:
    """Compute the token target (``wanted``) per ``value``, redistributing any shortfall."""
    sizes_df = materialize(
        cells.groupBy(value_column).agg(F.sum("supply")).toDF("value", "size")
    )
    weight = F.pow("size", F.lit(exponent))
    capacity = F.col("size") * max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale > capacity
        aggregates = F.zeroifnull(F.sum(F.when(is_capped, capacity))), F.sum(
            F.when(~is_capped, weight)
        )
        capped_tokens, uncapped_weight = sizes_df.agg(*aggregates).first()
        next_scale = (
            (budget - capped_tokens) / uncapped_weight if uncapped_weight else math.inf
        )
        if next_scale <= scale:
            return sizes_df.select(
                "value", F.least(weight * scale, capacity).alias("wanted")
            )
        scale = next_scale
