"""Deterministic pseudorandom values derived from a row's key and a seed.

Unlike ``rand()``, they are unaffected by row order, file layout and task retries.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

# The two multipliers of the SplitMix64 generator.
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def random_bits(key: Column, seed: int, salt: str) -> Column:
    """Hash each key to 64 pseudorandom bits. Different salts give independent values.

    The hash is a bijection on 64-bit integers, so distinct ids never collide.
    """
    return xxhash64(lit(salt), lit(seed), key.cast("long"))


def random_uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1) for each key."""
    return shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)


def scrambled(keys: np.ndarray) -> np.ndarray:
    """Hash uint64 keys with the collision-free SplitMix64 finalizer, for use on executors."""
    keys = (keys ^ (keys >> 30)) * np.uint64(_MIX_1)
    keys = (keys ^ (keys >> 27)) * np.uint64(_MIX_2)
    return keys ^ (keys >> 31)
