"""Deterministic random values derived from a seed and a row key, independent of partitioning.

``rand(seed)`` changes with partitioning and on task retries. Hashing the seed, a salt and the key
gives the same value on any cluster, and independent values for each salt.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


class KeyedRandom:
    """Hash-based random value generator for rows identified by ``key``."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._key)

    def uniform(
        self, salt: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        fraction = (
            F.shiftrightunsigned(self.bits(salt), 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
        )
        return low + fraction * (high - low)

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
        return (F.pmod(self.bits(salt), F.lit(high - low + 1)) + low).cast("int")

    def choice(self, salt: str, values: Sequence[Column | str]) -> Column:
        """Return one of ``values``, chosen uniformly at random."""
        return F.element_at(
            F.array(*map(F.lit, values)), self.integer(salt, 1, len(values))
        )
