"""Hash-based random values that are deterministic regardless of partitioning or task retries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    get,
    lit,
    log1p,
    shiftrightunsigned,
    size,
    sqrt,
    xxhash64,
)


def uniform(
    seed: int, salt: str, *key_cols: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform value in ``[low, high)`` determined by ``key_cols``. Different salts give independent values."""
    bits = shiftrightunsigned(xxhash64(lit(f"{seed}/{salt}"), *key_cols), 11)
    return bits * ((high - low) / 2**53) + low


def random_int_below(
    upper_bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a random integer in ``[0, upper_bound)``."""
    return floor(uniform(seed, salt, *key_cols) * upper_bound)


def choice(options: Column, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a random element of an array, or null if the array is empty."""
    return get(
        options, random_int_below(size(options), seed, salt, *key_cols).cast("int")
    )


def normal(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-uniform(seed, f"{salt}/radius", *key_cols)))
    return radius * cos(uniform(seed, f"{salt}/angle", *key_cols, high=2 * math.pi))
