"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `rand()`, they do not depend on partitioning or row order, so task retries and reruns over repartitioned
files produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int | str, *keys: Column | str) -> Column:
    """Return a 64-bit hash for ordering rows randomly. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(str(seed)), *keys)


def random_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a double uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(seed, *keys), 11) / float(2**53)
