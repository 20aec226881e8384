"""Spend by merchant and category, and which merchants share their customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillroll.functions import money
from tillroll.operators.cleaning import clean, clean_with_day, compute_partial_totals
from tillroll.operators.cooccurrence import TILE_WIDTH, Tiling, count_shared_customers
from tillroll.operators.joins import filter_known_merchants, with_known_merchant
from tillroll.sources.scratch import materialize

DIMENSIONS = ["category", "merchant", "transaction_date"]
# Grains that can share a sort stand next to each other.
GRAINS = {
    "merchant_day": ["category", "merchant", "transaction_date"],
    "merchant": ["category", "merchant"],
    "category": ["category"],
    "all": [],
    "category_day": ["transaction_date", "category"],
    "day": ["transaction_date"],
}


def _aggregate_finest_grain(purchases: DataFrame) -> DataFrame:
    """Tallies per merchant and day, with a count of customers for each grain that can be summed.

    A customer counts in a group through the first of their cells in it. They have at most one
    cell per listed merchant and day, so all grains are settled in one shuffle of those cells.
    """
    is_first = {}
    for grain, kept in GRAINS.items():
        rest = [name for name in DIMENSIONS if name not in kept]
        group = Window.partitionBy("customer_id", *kept).orderBy(*rest)
        is_first[f"new_in_{grain}"] = (
            row_number().over(group) == 1 if rest else lit(True)
        )
    return (
        compute_partial_totals(purchases, "customer_id", *DIMENSIONS)
        .repartition("customer_id")
        .withColumns(is_first)
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum("transactions").alias("transactions"),
            money.add_up("spend").alias("spend"),
            *[count_if(name).alias(name) for name in is_first],
        )
    )


def spend_rollup(raw: DataFrame, known_merchants: DataFrame) -> DataFrame:
    """Clean purchases, distinct customers and spend at each of :data:`GRAINS`.

    Purchases without a valid merchant have a null merchant and category; ``grain`` tells such a
    null from a column that was rolled up.
    """
    groups = [
        struct(
            lit(grain).alias("grain"),
            *[when(lit(name in kept), col(name)).alias(name) for name in DIMENSIONS],
            col(f"new_in_{grain}").alias("customers"),
        )
        for grain, kept in GRAINS.items()
    ]
    return (
        _aggregate_finest_grain(
            with_known_merchant(clean_with_day(raw, "merchant"), known_merchants)
        )
        .select("transactions", "spend", inline(array(*groups)))
        .groupBy("grain", *DIMENSIONS)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("customers").alias("customers"),
            money.to_cents(money.add_up("spend")).alias("total_amount"),
        )
    )


def affinity(
    raw: DataFrame, known_merchants: DataFrame, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Pairs of merchants with customers in common. A ``lift`` above 1 is more than chance."""
    purchases = filter_known_merchants(clean(raw, "merchant"), known_merchants)
    visits = materialize(purchases.select("customer_id", "merchant").distinct())
    tiling = Tiling.of(known_merchants, tile_width)
    pairs = (
        count_shared_customers(visits, tiling)
        .join(tiling.tiles, "tile")
        .select("merchant", inline(arrays_zip("names", "shared")))
        .toDF("merchant_a", "merchant_b", "shared")
        .filter((col("merchant_a") < col("merchant_b")) & (col("shared") > 0))
    )
    reach = visits.groupBy("merchant").count()
    all_customers = visits.agg(count_distinct("customer_id")).scalar()
    by_chance = col("customers_a").cast("double") * col("customers_b")
    return (
        pairs.join(reach.toDF("merchant_a", "customers_a"), "merchant_a")
        .join(reach.toDF("merchant_b", "customers_b"), "merchant_b")
        .select(
            "merchant_a",
            "merchant_b",
            "customers_a",
            "customers_b",
            col("shared").cast("bigint").alias("shared_customers"),
            (col("shared") * all_customers / by_chance).alias("lift"),
        )
    )
