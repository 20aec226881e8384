"""Counting the customers that merchants share, without listing any customer's pairs.

A customer's merchants become a vector of zeros and ones, and each merchant adds up the vectors of
its customers. The merchant list is cut into *tiles*, so a vector stays short however long the list
grows, and the sums are complete within each task before the shuffle.
"""

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tillroll.operators.joins import join_lookup

TILE_WIDTH = 256


class Tiling(NamedTuple):
    """The merchant list in ``count`` tiles: rows of ``tile`` and its sorted ``names``."""

    count: int
    tiles: DataFrame

    @classmethod
    def of(cls, known_merchants: DataFrame, width: int = TILE_WIDTH) -> "Tiling":
        """Spread the listed merchants over tiles of about ``width`` names."""
        count = max(1, math.ceil(known_merchants.count() / width))
        tile = pmod(F.hash("merchant"), lit(count)).alias("tile")
        names = sort_array(collect_list("merchant")).alias("names")
        return cls(count, known_merchants.groupBy(tile).agg(names))

    def slots(self) -> DataFrame:
        """Each ``merchant`` with its ``tile``, its ``slot`` there and the tile's ``width``."""
        placed = posexplode("names").alias("slot", "merchant")
        return self.tiles.select("tile", size("names").alias("width"), placed)


def vector_sum(numbers: Column, weight: Column | None = None) -> Column:
    """Aggregate: the element-wise sum of equally long arrays."""
    return vector_to_array(Summarizer.sum(array_to_vector(numbers), weight))


def count_shared_customers(visits: DataFrame, tiling: Tiling) -> DataFrame:
    """Per listed ``merchant`` and ``tile``: how many customers it has ``shared`` with each slot.

    ``visits`` has ``customer_id`` and ``merchant`` and may repeat. A merchant's own slot holds its
    number of customers.
    """
    basket = collect_set(
        struct("merchant", struct("tile", "width").alias("place"), "slot")
    )
    slots = F.filter("basket", lambda item: item["place"]["tile"] == col("tile"))[
        "slot"
    ]
    flags = transform(
        sequence(lit(0), col("width") - 1),
        lambda slot: array_contains("slots", slot).cast("double"),
    )
    return (
        join_lookup(visits, tiling.slots(), ["merchant"])
        .groupBy("customer_id")
        .agg(basket.alias("basket"))
        .select("basket", inline(array_distinct("basket.place")))
        # Exploding an array of one keeps the slots from being recomputed for every flag.
        .withColumn("slots", explode(array(slots)))
        .select("tile", flags.alias("flags"), col("basket.merchant").alias("merchants"))
        .select("tile", "flags", explode("merchants").alias("merchant"))
        .groupBy("merchant", "tile")
        .agg(vector_sum(col("flags")).alias("shared"))
    )
