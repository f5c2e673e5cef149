"""Integer arithmetic and deterministic random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BUCKETS = 20


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers with full 64-bit precision (``/`` converts to double)."""
    return F.call_function("div", dividend, F.lit(divisor))


def shift_left(value: int, bits: Column) -> Column:
    """Left-shift a 64-bit integer by a column; ``shiftleft`` only accepts a constant shift."""
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), bits)


def highest_bit(value: Column) -> Column:
    """Return the zero-based position of the highest set bit of a positive integer."""
    return F.length(F.bin(value)) - 1


def bucket_index(value: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Return ``value`` modulo ``num_buckets``, in ``[0, num_buckets)`` even for negative values."""
    return F.pmod(value, F.lit(num_buckets)).cast("int")


def interval_index(
    value: Column, boundaries: Sequence[Column], start_index: int = 0
) -> Column:
    """Return the index of the value's interval, where each ascending boundary starts a new one.

    Nulls map to the first interval. Uses binary search, so 100 boundaries take seven comparisons.
    """
    if not boundaries:
        return F.lit(start_index)
    mid = len(boundaries) // 2
    lower_index = interval_index(value, boundaries[:mid], start_index)
    upper_index = interval_index(value, boundaries[mid + 1 :], start_index + mid + 1)
    return F.when(value >= boundaries[mid], upper_index).otherwise(lower_index)


def random_integer(row_id: Column, seed: int, salt: str, upper_bound: int) -> Column:
    """Return a uniform random integer in ``[0, upper_bound)``.

    The value is a hash of the seed, salt and row ID, so it is independent of partitioning and
    stable across task retries.
    """
    return F.pmod(_random_bits(row_id, seed, salt), F.lit(upper_bound))


def random_fraction(row_id: Column, seed: int, salt: str, bits: int = 53) -> Column:
    """Return a uniform random double in ``[0, 1)``, in steps of ``2 ** -bits``."""
    return (
        F.shiftrightunsigned(_random_bits(row_id, seed, salt), 64 - bits) * 2.0**-bits
    )


def _random_bits(row_id: Column, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}|{salt}"), row_id)
