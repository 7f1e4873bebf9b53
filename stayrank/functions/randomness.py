"""Deterministic hash-based randomness, independent of partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed for all random operations and model training.
SEED = 2195

_MANTISSA_BITS = 53


def random_key(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudorandom 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(key: Column) -> Column:
    """Map a random key to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(key, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
