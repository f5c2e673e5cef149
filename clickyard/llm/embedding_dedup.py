"""Near-duplicate vectors: random-hyperplane signs find candidates, the exact cosine decides."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.arrays import to_list_array, to_struct_array, mix64, slice_by_weight
from clickyard.llm.linking import ROUNDING_MARGIN, SKETCH_TYPE, Similarity, link_similar

# Real vectors are not spread evenly, so a table gets this many bits more than it takes to count
# the rows. Unrelated vectors then seldom share a bucket.
_SPARE_BITS = 8
_VALUES_PER_CHUNK = 1 << 21
# A longer vector takes up the room of several in a block.
_BASELINE_DIMENSIONS = 1024


@dataclass(frozen=True)
class SignLshParams:
    """Vectors become candidates if all ``bits`` signs in one of the ``tables`` agree."""

    tables: int
    bits: int

    def recall(self, cosine: float) -> float:
        """The chance that a pair with this cosine becomes a candidate."""
        return 1 - (1 - (1 - math.acos(cosine) / math.pi) ** self.bits) ** self.tables


def choose_lsh_params(
    rows: int, threshold: float, recall: float, max_tables: int
) -> SignLshParams:
    """Enough bits to keep buckets small among so many rows, and enough tables for the recall."""
    for bits in range(min(rows.bit_length() + _SPARE_BITS, 64), 0, -1):
        for tables in range(1, max_tables + 1):
            if SignLshParams(tables, bits).recall(threshold) >= recall:
                return SignLshParams(tables, bits)
    raise ValueError(
        f"{max_tables} tables cannot reach a recall of {recall} at {threshold}"
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.9999,
    max_tables: int = 128,
    block_size: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more, computed in double precision.

    Returns one row per id with ``n_links`` (the vectors linked directly), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own). A pair right at the
    threshold is found with probability ``recall`` whatever the table's size, and a closer one more
    surely. No pair below the threshold is linked.

    Only vectors of equal length are compared and, if ``within`` names a column, only those where it
    is equal and not null. A vector that is null, empty or zero, or has a null or non-finite
    component, links with nothing. Rows that share an id count as one vector, and rows without an id
    are left out. Other columns are ignored.
    """
    if not -1 < threshold <= 1:
        raise ValueError("the threshold must lie in (-1, 1]")
    hashing = choose_lsh_params(vectors.count(), threshold, recall, max_tables)
    scope = named(within) if within else F.lit(0)
    value = F.struct(
        # Hashes skip nulls, so only its length tells [1, null, 2] from a copy of [1, 2].
        F.xxhash64(scope, F.array_size(named(vector))).alias("scope"),
        F.when(scope.isNotNull(), named(vector)).alias("vector"),
    )
    values = vectors.select(named(id_column).alias("id"), value.alias("value"))
    similarity = Similarity(
        sketch=_compute_sign_sketch(hashing, seed),
        linked=partial(_meets_cosine_threshold, threshold),
        halfway=partial(
            _meets_cosine_threshold,
            math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN,
        ),
    )
    linked = link_similar(values, similarity, block_size)
    return linked.select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("root").alias("component_id"),
        (F.col("id") == F.col("root")).alias("kept"),
    )


def _compute_sign_sketch(hashing: SignLshParams, seed: int) -> Column:
    planes = hashing.tables * hashing.bits
    bit_values = np.uint64(1) << np.arange(hashing.bits, dtype=np.uint64)
    table_numbers = np.arange(hashing.tables, dtype=np.uint64)

    def sketch_piece(scopes: np.ndarray, vectors: pa.Array) -> pa.Array:
        buckets = mix64(scopes[:, None] + table_numbers)
        weights = np.zeros(len(vectors))
        for places, matrix in _build_valid_matrices(vectors):
            normals = np.random.default_rng(seed).standard_normal(
                (matrix.shape[1], planes)
            )
            signs = (matrix @ normals > 0).reshape(
                len(places), hashing.tables, hashing.bits
            )
            buckets[places] = mix64(buckets[places] + signs @ bit_values)
            weights[places] = max(matrix.shape[1] / _BASELINE_DIMENSIONS, 1)
        usable = weights > 0
        buckets = buckets[usable].ravel().view(np.int64)
        return to_struct_array(
            buckets=to_list_array(buckets, usable * hashing.tables), weight=weights
        )

    @F.arrow_udf(SKETCH_TYPE)
    def sign_buckets(scopes: pa.Array, vectors: pa.Array) -> pa.Array:
        scopes = scopes.to_numpy().view(np.uint64)
        parts = slice_by_weight(_vector_lengths(vectors) + planes, _VALUES_PER_CHUNK)
        return pa.concat_arrays(
            [sketch_piece(scopes[part], vectors[part]) for part in parts]
        )

    return sign_buckets("value.scope", "value.vector")


def _meets_cosine_threshold(
    threshold: float, values: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    close = np.zeros((len(left), len(right)), bool)
    for places, matrix in _build_valid_matrices(values.field("vector")):
        ones = matrix[np.isin(places, left)]
        others = matrix[np.isin(places, right)]
        norms = np.sqrt(np.outer((ones**2).sum(axis=1), (others**2).sum(axis=1)))
        cells = np.ix_(np.isin(left, places), np.isin(right, places))
        close[cells] = ones @ others.T / norms >= threshold
    scopes = values.field("scope").to_numpy()
    return close & (scopes[left, None] == scopes[right])


def _build_valid_matrices(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of the vectors that have a direction, and those as a matrix.

    Each is scaled by a power of two, which is exact, so that no square overflows or vanishes.
    """
    lengths, found = _vector_lengths(vectors), []
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        numbers = vectors.take(places).flatten().to_numpy(zero_copy_only=False)
        matrix = numbers.astype(np.float64).reshape(-1, length)
        largest = np.abs(matrix).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        _, exponents = np.frexp(largest[usable])
        found.append((places[usable], np.ldexp(matrix[usable], -exponents[:, None])))
    return found


def _vector_lengths(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).fill_null(0).to_numpy().astype(np.int64)
