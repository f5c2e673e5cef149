"""NumPy helpers for ragged arrays, stored as flat values plus one run length per document."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in the flat array."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every run."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_offsets(lengths), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_weight(weights: np.ndarray, capacity: int) -> list[slice]:
    """Split into slices whose total weight, excluding the last element, is below ``capacity``."""
    split_points = np.flatnonzero(np.diff(run_offsets(weights) // capacity)) + 1
    bounds = [0, *split_points.tolist(), len(weights)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:]) if start < end]


def count_hashes_by_owner(
    owner_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count each distinct (owner, hash) pair; return owners, hashes and counts sorted by owner."""
    codes, unique_hashes = pd.factorize(hashes)
    pair_keys, counts = np.unique(
        owner_ids * len(unique_hashes) + codes, return_counts=True
    )
    owner_ids, codes = np.divmod(pair_keys, len(unique_hashes))
    return owner_ids, unique_hashes[codes], counts
