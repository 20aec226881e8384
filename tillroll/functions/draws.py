"""Deterministic pseudorandom column expressions.

``rand(seed)`` depends on the partitioning of its input. These functions hash a seed, a salt and
the row's key columns instead, so a row gets the same value in any task and on any retry.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tillroll.functions.columns import ColumnLike

_FRACTION_BITS = 53


def random_bits(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Return 64 pseudorandom bits. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_below(
    bound: Column | int, seed: int, salt: str, *keys: ColumnLike
) -> Column:
    """Return a pseudorandom integer in ``[0, bound)``."""
    return pmod(random_bits(seed, salt, *keys), lit(bound))


def random_fraction(seed: int, salt: str, *keys: ColumnLike) -> Column:
    """Return a pseudorandom double in ``[0, 1)``."""
    scale = 2**_FRACTION_BITS
    return random_below(scale, seed, salt, *keys) / scale
