"""Seeded pseudorandom values derived by hashing a row's key.

Unlike ``rand()``, they are deterministic across task retries, row orderings and partitionings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(
    key: Column | str, seed: int, salt: str, epoch: Column | int = 0
) -> Column:
    """Hash the key to a uniform 64-bit integer. Different salts, seeds or epochs give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.lit(epoch).cast("long"), key)


def uniform(hash_value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Map a hash to a uniformly distributed double in ``[low, high)``."""
    return F.shiftrightunsigned(hash_value, 11) * ((high - low) / 2**53) + low


def bernoulli_flag(hash_value: Column, probability: float) -> Column:
    """Map a hash to a boolean that is true with the given probability."""
    return uniform(hash_value) < probability
