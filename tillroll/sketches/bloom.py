"""A blocked Bloom filter of transaction IDs, stored as a table.

All bits for an ID fall in one 64-bit word (Putze, Sanders and Singler, WEA 2007). Building the
filter is therefore a group-by and probing it is an equi-join on the word index, so it never has to
fit on one machine. At five IDs per word it uses under 3.2 bytes per ID, with a false positive
rate of about 1%.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, call_function, col, count, lit, shiftright

from tillroll.functions.draws import random_below, random_bits
from tillroll.schemas import TRANSACTION_KEY
from tillroll.sources.tables import Table

_IDS_PER_WORD = 5
_BITS_PER_ID = 6
# Extra words added to every filter (256 KB), so small filters have almost no false positives.
_SPARE_WORDS = 2**14
_SEED = 0


def _word_index(word_count: int) -> Column:
    return random_below(word_count, _SEED, "bloom word", *TRANSACTION_KEY).alias(
        "word_no"
    )


def _bit_mask() -> Column:
    hash_bits = random_bits(_SEED, "bloom bits", *TRANSACTION_KEY)
    mask = lit(0).cast("bigint")
    for i in range(_BITS_PER_ID):
        position = shiftright(hash_bits, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask


def write_bloom_filter(served: DataFrame, filter_path: str) -> None:
    """Build a Bloom filter from a keyed table's IDs and write it to ``filter_path``."""
    word_count = math.ceil(served.count() / _IDS_PER_WORD) + _SPARE_WORDS
    words_df = served.groupBy(_word_index(word_count)).agg(
        bit_or(_bit_mask()).alias("word")
    )
    Table(served.sparkSession, filter_path).replace(
        words_df.withColumn("word_count", lit(word_count).cast("bigint"))
    )


def probe_bloom_filter(
    spark: SparkSession, raw_df: DataFrame, filter_path: str
) -> DataFrame:
    """Return each distinct ID with its row count and ``maybe_served`` (false means it is new)."""
    words_df = Table(spark, filter_path).read()
    first_row = words_df.select("word_count").first()
    word_index = _word_index(first_row["word_count"] if first_row else 1)
    has_all_bits = col("word").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return (
        raw_df.dropna(subset=TRANSACTION_KEY)
        .groupBy(*TRANSACTION_KEY)
        .agg(count("*").alias("row_count"))
        .select("*", word_index, _bit_mask().alias("mask"))
        .join(words_df, "word_no", "left")
        .select(*TRANSACTION_KEY, "row_count", has_all_bits.alias("maybe_served"))
    )
