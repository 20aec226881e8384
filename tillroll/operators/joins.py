"""Joins between large DataFrames and lookup tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    xxhash64,
)

from tillroll.functions.columns import all_of

MAX_BROADCAST_ROWS = 500_000

# The Bloom filter's bit array is at most 16 MB, and only its non-zero words are broadcast.
_SCREEN_WORDS = 2**21
_PREFILTER_BITS_PER_KEY = 3


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes narrow rows."""
    return broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The join is null-safe. There is no broadcast hint: Spark broadcasts the lookup if its measured
    size is small, and otherwise splits skewed partitions of ``df`` across tasks. Adaptive query
    execution only splits them if the join does not share its partitioning with an adjacent
    operator. Null-safe equality ensures this by hashing on its own key expressions, except for
    consecutive lookups on the same keys; join such lookups to each other first.

    Materialize a lookup that is derived from a large table but usually small. Spark then knows
    its size before the join starts and can avoid shuffling ``df``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), all_of(join_conditions), how
    )
    return joined.drop(*key_aliases.values())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size and must have the same types on both
    sides. Rows with the same key are all kept or all dropped, and null is a regular key value.
    More keys raise the false positive rate, but there are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftright(key_hash, 32).bitwiseAND(_SCREEN_WORDS - 1)
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_PREFILTER_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    bloom_filter = keys_df.groupBy(word_index.alias("_word_no")).agg(
        bit_or(reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)).alias("_word")
    )
    all_bits_set = all_of(getbit("_word", pos) == 1 for pos in bit_positions)
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word_no")) & all_bits_set,
        "left_semi",
    )


def filter_known_merchants(df: DataFrame, known_merchants: DataFrame) -> DataFrame:
    """Keep the rows whose merchant exactly matches a known merchant."""
    return join_lookup(
        df, known_merchants.select("merchant"), ["merchant"], "left_semi"
    )


def with_known_merchant(df: DataFrame, known_merchants: DataFrame) -> DataFrame:
    """Add the merchant's ``category``. Both columns are null if no known merchant matches exactly."""
    lookup = known_merchants.select(
        col("merchant").alias("_text"), "merchant", "category"
    )
    renamed = df.withColumnRenamed("merchant", "_text")
    return join_lookup(renamed, lookup, ["_text"], "left").drop("_text")
