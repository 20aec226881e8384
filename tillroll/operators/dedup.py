"""Deduplication to one full row per key. Null is treated as a regular key value.

Each task deduplicates locally before the shuffle, so a key with millions of duplicates shuffles
only one row per task: Spark pushes a ``row_number`` limit below the shuffle, much like a partial
aggregation.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, min_by, struct


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order: Iterable[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``."""
    return _deduplicate(df, keys, map(asc, order))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``. Null sorts lowest and NaN highest."""
    return _deduplicate(df, keys, map(desc, order))


def keep_unseen(
    df: DataFrame, seen: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the first row of each key that is not in ``seen``. ``order_col`` must be non-null."""
    # Seen keys are unioned in with a null order value, so they sort first and displace new rows.
    unioned = df.unionByName(seen.select(*keys), allowMissingColumns=True)
    return keep_first(unioned, keys, [order_col]).filter(col(order_col).isNotNull())


def keep_first_with_count(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep each key's first row, with its row count as ``copies``. ``order_col`` must be non-null."""
    payload = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        min_by(payload, order_col).alias("_kept"), count("*").alias("copies")
    )
    return deduplicated.select(*keys, "_kept.*", "copies").select(*df.columns, "copies")
