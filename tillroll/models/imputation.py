"""Impute corrupt or missing merchants.

By Bayes' rule, a merchant's posterior is proportional to the customer's prior for that merchant
times the likelihood of the *context* (the purchase's amount and hour bands) given the merchant's
category. Within a category only the prior differs, so comparing the top merchant of each category
finds the most probable merchant overall.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.dates import purchase_instant, utc_hour
from tillroll.functions.rules import has_corrupt_merchant, has_customer, is_finite
from tillroll.models.fitting import Evaluated, round_stable
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.scratch import materialize, materialize_counted, release

# Pseudo-counts that smooth each customer's and context's counts towards the global distribution.
_CUSTOMER_PRIOR = 2.0
_CONTEXT_PRIOR = 5.0

_CONTEXT_COLUMNS = ["amount_band", "hour_band"]


def _assign_splits(
    raw_df: DataFrame, merchants_df: DataFrame, cutoff: datetime.datetime
) -> DataFrame:
    """Return the rows in the 'train', 'test' and 'imputed' splits, with their context columns."""
    is_labelled = col("category").isNotNull()
    split = (
        when(is_labelled & (col("landed_at") < cutoff), "train")
        .when(is_labelled, "test")
        .when(col("merchant").isNull() | has_corrupt_merchant(), "imputed")
    )
    amount_band = when(is_finite("amount"), floor(log(F.abs("amount")) * 2))
    hour_band = floor(utc_hour(purchase_instant()) / 3)
    return (
        join_lookup(raw_df, merchants_df, ["merchant"], "left")
        .withColumns(
            {"row_role": split, "amount_band": amount_band, "hour_band": hour_band}
        )
        .dropna(subset="row_role")
        .select(
            "seq", "row_role", "customer_id", *_CONTEXT_COLUMNS, "merchant", "category"
        )
    )


def _get_top_merchants(weights_df: DataFrame, *keys: str) -> DataFrame:
    """Return the top merchant, its ``weight`` and the total ``mass`` for each key and category."""
    top_merchant = F.max(struct("weight", "merchant"))
    return weights_df.groupBy(*keys, "category").agg(
        top_merchant["merchant"].alias("favourite"),
        top_merchant["weight"].alias("weight"),
        F.sum("mass").alias("mass"),
    )


def _score_candidate(weight: Column, merchant: Column, likelihood: Column) -> Column:
    return struct(
        round_stable(weight * likelihood).alias("score"), merchant.alias("favourite")
    )


def _global_candidate_aggs(likelihood: Column) -> list[Column]:
    """Build aggregates for the top-scoring global candidate and the total global evidence."""
    likelihood = likelihood + _CONTEXT_PRIOR
    return [
        F.max(_score_candidate(col("weight"), col("favourite"), likelihood)).alias(
            "common_best"
        ),
        F.sum(col("mass") * likelihood).alias("common_evidence"),
    ]


def _customer_candidate_columns() -> dict[str, Column]:
    """Build columns for the customer's top-scoring candidate and total evidence.

    Candidates in ``habits`` are scored against the likelihoods in ``fits`` within each row, so no
    task has to hold or sort one row per purchase and category.
    """

    def likelihood(candidate: Column) -> Column:
        return coalesce(col("fits")[candidate["category"]], lit(0.0)) + _CONTEXT_PRIOR

    scores = transform(
        "habits", lambda x: _score_candidate(x["weight"], x["favourite"], likelihood(x))
    )
    evidence = aggregate(
        "habits", lit(0.0), lambda acc, x: acc + x["mass"] * likelihood(x)
    )
    return {"own_best": array_max(scores), "own_evidence": evidence}


def _predict_merchants(
    train_df: DataFrame, catalog_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Add ``predicted_merchant`` and ``confidence``; ``catalog_df`` has each merchant's ``share``."""
    prior = col("share") * _CUSTOMER_PRIOR
    global_top_df = _get_top_merchants(
        catalog_df.withColumns({"weight": prior, "mass": prior})
    )
    likelihoods_df, likelihood_count = materialize_counted(
        train_df.groupBy(*_CONTEXT_COLUMNS, "category")
        .count()
        .join(global_top_df, "category")
        .withColumn("fit", col("count") * _CUSTOMER_PRIOR / col("mass"))
    )
    likelihood_map = map_from_entries(collect_list(struct("category", "fit"))).alias(
        "fits"
    )
    contexts_df = likelihoods_df.groupBy(*_CONTEXT_COLUMNS).agg(
        likelihood_map, *_global_candidate_aggs(col("fit"))
    )

    purchase_counts_df = (
        train_df.filter(has_customer()).groupBy("customer_id", "merchant").count()
    )
    weight_columns = {"weight": col("count") + prior, "mass": col("count")}
    weights_df = join_lookup(purchase_counts_df, catalog_df, ["merchant"]).withColumns(
        weight_columns
    )
    candidates = sort_array(
        collect_list(struct("category", "favourite", "weight", "mass"))
    )
    customer_top_df = (
        _get_top_merchants(weights_df, "customer_id")
        .groupBy("customer_id")
        .agg(candidates.alias("habits"))
    )

    scored_df = join_lookup(df, customer_top_df, ["customer_id"], "left")
    scored_df = join_lookup(
        scored_df,
        broadcast_if_small(contexts_df, likelihood_count),
        _CONTEXT_COLUMNS,
        "left",
    )
    scored_df = scored_df.withColumns(_customer_candidate_columns())

    # A context not seen in training has the same likelihood under every category.
    fallback_df = global_top_df.agg(*_global_candidate_aggs(lit(0.0)))
    best_candidate = greatest(
        "own_best", "common_best", fallback_df.select("common_best").scalar()
    )
    evidence = zeroifnull("own_evidence") + greatest(
        "common_evidence", lit(_CUSTOMER_PRIOR * _CONTEXT_PRIOR)
    )
    confidence = least(round_stable(best_candidate["score"] / evidence), lit(1.0))
    return scored_df.withColumns(
        {"predicted_merchant": best_candidate["favourite"], "confidence": confidence}
    )


def impute_merchants(
    raw_df: DataFrame, known_merchants: DataFrame, cutoff: datetime.datetime
) -> Evaluated:
    """Predict the merchant for rows where it is corrupt or missing, and for later held-out rows.

    Training uses only rows that landed before ``cutoff``. Accuracy is reported against a baseline
    that always predicts the most frequent merchant.
    """
    merchants_df = known_merchants.withColumn("category", coalesce("category", lit("")))
    splits_df = materialize(_assign_splits(raw_df, merchants_df, cutoff))
    train_df = splits_df.filter(col("row_role") == "train")
    counts_df = merchants_df.join(
        train_df.groupBy("merchant").count(), "merchant", "left"
    )
    smoothed_count = zeroifnull("count") + 1
    share = smoothed_count / counts_df.agg(F.sum(smoothed_count)).scalar()
    catalog_df = materialize(
        counts_df.select("merchant", "category", share.alias("share"))
    )

    inference_df = splits_df.filter(col("row_role") != "train").drop("category")
    output_columns = ["seq", "row_role", "predicted_merchant", "confidence"]
    predictions_df = materialize(
        _predict_merchants(train_df, catalog_df, inference_df).select(
            *output_columns, "merchant"
        )
    )
    release(splits_df)

    baseline_merchant = catalog_df.agg(
        max_by("merchant", struct("share", "merchant"))
    ).scalar()
    test_df = predictions_df.filter(col("row_role") == "test").withColumn(
        "commonest", baseline_merchant
    )
    metrics_df = test_df.agg(
        avg((col("merchant") == col("predicted_merchant")).cast("int")).alias(
            "accuracy"
        ),
        avg((col("merchant") == col("commonest")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    result = Evaluated(
        predictions_df.select(*output_columns), metrics_df.first().asDict()
    )
    return result.logged("merchant imputation")
