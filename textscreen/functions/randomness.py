"""Deterministic pseudo-random keys.

``rand(seed)`` depends on partitioning, so its output can change when a task is retried or
the cluster is resized. A seeded hash of a row's identifying columns is stable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, xxhash64


def random_key(seed: int, salt: str, *id_cols: Column | str) -> Column:
    """Hash ``id_cols`` to a uniform 64-bit key. Different salts produce independent keys."""
    return xxhash64(lit(f"{seed}:{salt}"), *id_cols)


def key_fraction(key: Column) -> Column:
    """Scale a random key to [0, 1], preserving order."""
    return key / 2.0**64 + 0.5


def key_bucket(key: Column, max_buckets: int) -> Column:
    """Assign a key to one of at most ``max_buckets`` equal-width buckets, preserving order."""
    bits = max(1, max_buckets.bit_length() - 1)
    return shiftright(key, 64 - bits)
