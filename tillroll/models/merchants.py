"""Merchant recommendations using item-to-item collaborative filtering."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.rules import has_customer
from tillroll.models.fitting import Evaluated
from tillroll.operators.cooccurrence import (
    TILE_WIDTH,
    Tiling,
    count_shared_customers,
    vector_sum,
)
from tillroll.operators.joins import filter_known_merchants, join_lookup
from tillroll.sources.scratch import materialize, release

# Similarities are scaled to integers so that their rounded sums are independent of summation order.
_SIMILARITY_SCALE = 1e9
# Used as a merchant's self-similarity, so already visited merchants get a negative score.
_VISITED_PENALTY = -1e30


def _popularity_order() -> list[Column]:
    return [desc("customers"), asc("merchant")]


def _build_catalog(visits: DataFrame, tiling: Tiling) -> DataFrame:
    """Return each known merchant's slot, customer count and popularity rank within its tile."""
    tile_window = Window.partitionBy("tile").orderBy(*_popularity_order())
    return (
        tiling.slots()
        .join(visits.groupBy("merchant").count(), "merchant", "left")
        .select("merchant", "tile", "slot", zeroifnull("count").alias("customers"))
        .withColumn("rank_in_tile", row_number().over(tile_window))
    )


def _compute_similarities(
    visits: DataFrame, catalog: DataFrame, tiling: Tiling
) -> DataFrame:
    """Compute an array of scaled cosine similarities, indexed by slot, per merchant and tile."""

    def similarity(other: Column) -> Column:
        shared = zeroifnull(get("shared", other["slot"]))
        norm = sqrt("customers") * sqrt(other["customers"])
        cosine = rint(_SIMILARITY_SCALE * shared / greatest(norm, lit(1.0)))
        return when(other["merchant"] == col("merchant"), _VISITED_PENALTY).otherwise(
            cosine
        )

    tile_merchants = sort_array(collect_list(struct("slot", "merchant", "customers")))
    return (
        catalog.withColumn("tile", explode(sequence(lit(0), lit(tiling.count - 1))))
        .join(catalog.groupBy("tile").agg(tile_merchants.alias("others")), "tile")
        .join(count_shared_customers(visits, tiling), ["merchant", "tile"], "left")
        .select(
            "merchant", "tile", transform("others", similarity).alias("similarities")
        )
    )


def _generate_candidates(visits: DataFrame, tiling: Tiling, top_k: int) -> DataFrame:
    """Return unvisited merchants that could be in a customer's top k by ``score`` or popularity.

    All known merchants are scored, then pruned per tile: a merchant outside its tile's top k
    cannot be in the overall top k.
    """
    catalog = materialize(_build_catalog(visits, tiling))
    similarities = materialize(_compute_similarities(visits, catalog, tiling))
    scores = vector_sum(col("similarities"))
    threshold = zeroifnull(get(sort_array(scores), size(scores) - top_k))
    scored_slots = (
        join_lookup(visits.repartition("customer_id"), similarities, ["merchant"])
        .groupBy("customer_id", "tile")
        .agg(
            scores.alias("scores"),
            rint(threshold).alias("bar"),
            count("*").alias("used"),
        )
        .select(
            "customer_id",
            "tile",
            "bar",
            "used",
            posexplode("scores").alias("slot", "score"),
        )
        .withColumn("score", rint("score"))
        .filter(col("score") >= 0)
    )
    is_popular = col("rank_in_tile") <= col("used") + top_k
    candidates = join_lookup(scored_slots, catalog, ["tile", "slot"])
    return candidates.filter((col("score") >= col("bar")) | is_popular)


def recommend(
    raw: DataFrame,
    known_merchants: DataFrame,
    cutoff: datetime.datetime,
    top_k: int = 3,
    tile_width: int = TILE_WIDTH,
) -> Evaluated:
    """Recommend up to ``top_k`` unvisited merchants to each customer.

    A merchant's score is the sum of its similarities to the merchants the customer visited before
    ``cutoff``, with ties broken by popularity. A recommendation is a ``hit`` if the customer
    visited it later. The metrics compare hits against a most-popular-unvisited baseline.
    """
    visit_keys = ["customer_id", "merchant"]
    visits = materialize(
        filter_known_merchants(raw.filter(has_customer()), known_merchants)
        .groupBy(*visit_keys)
        .agg(bool_or(col("landed_at") < cutoff).alias("early"))
    )
    customer_window = Window.partitionBy("customer_id")
    score_window = customer_window.orderBy(desc("score"), *_popularity_order())
    popularity_window = customer_window.orderBy(*_popularity_order())
    is_recommended = col("suggestion_no") <= top_k
    is_baseline = col("baseline_no") <= top_k
    ranked = materialize(
        _generate_candidates(
            visits.filter("early"), Tiling.of(known_merchants, tile_width), top_k
        )
        .withColumn("suggestion_no", row_number().over(score_window))
        .withColumn("baseline_no", row_number().over(popularity_window))
        .filter(is_recommended | is_baseline)
        .join(visits.filter(~col("early")), visit_keys, "left")
        .select(
            *visit_keys,
            "suggestion_no",
            "baseline_no",
            col("early").isNotNull().alias("hit")
        )
    )
    release(visits)
    metrics = ranked.filter("hit").agg(
        count_if(is_recommended).alias("hits"),
        count_if(is_baseline).alias("baseline_hits"),
    )
    output_cols = ["customer_id", "suggestion_no", "merchant", "hit"]
    result = Evaluated(
        ranked.filter(is_recommended).select(*output_cols), metrics.first().asDict()
    )
    return result.logged("merchant suggestions")
