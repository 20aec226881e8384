"""Purchase-level models: inflated amount detection and per-customer anomaly scoring."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    rint,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.functions.columns import first_label
from tillroll.functions.dates import purchase_instant, utc_hour
from tillroll.functions.rules import is_finite
from tillroll.models.fitting import Evaluated, fit_logistic_regression, round_stable
from tillroll.operators.cleaning import CLEANING_COLUMNS, clean
from tillroll.operators.joins import join_lookup, with_known_merchant
from tillroll.operators.medians import find_median_bins
from tillroll.operators.ordered import with_rank
from tillroll.sources.scratch import materialize, release

_BINS_PER_LOG_UNIT = 10
# Prior strengths: purchases needed for a customer's own data to weigh as much as the global prior.
_LEVEL_PRIOR = 1
_FREQUENCY_PRIOR = 5
# Degrees of freedom of the Student-t distribution used to score log amounts.
_DEGREES_OF_FREEDOM = 8
_MAD_TO_STDDEV = 1.4826
_CATEGORICAL_FEATURES = ("hour", "merchant")


def _approx_median_by_key(
    df: DataFrame, keys: list[str], value: Column, output_col: str
) -> DataFrame:
    """Estimate the per-key median of a log-scale value to within 5%. Robust to outliers."""
    median_bins = find_median_bins(df, keys, floor(value * _BINS_PER_LOG_UNIT))
    return median_bins.select(
        *keys, "row_count", ((col("bin") + 0.5) / _BINS_PER_LOG_UNIT).alias(output_col)
    )


def _approx_global_median(df: DataFrame, value: Column) -> Column:
    return (
        _approx_median_by_key(df, [], value, "typical").agg(F.max("typical")).scalar()
    )


def _smooth_customer_level(level_col: str, global_level: Column) -> Column:
    weight = col("row_count") / (col("row_count") + _LEVEL_PRIOR)
    return weight * col(level_col) + (1 - weight) * global_level


def _is_multiple(value: Column, divisor: int) -> Column:
    return F.abs(value / divisor - rint(value / divisor)) < 1e-6


def score_inflated_amounts(
    raw: DataFrame, reviews: DataFrame, cutoff: datetime.datetime
) -> Evaluated:
    """Predict the probability that each finite, non-zero amount was wrongly multiplied by 1,000.

    Magnitude alone is not enough, because trade customers legitimately spend that much. The model
    also uses how far the amount exceeds the customer's typical amount and whether it is a round
    number. It is trained on reviews before ``cutoff`` and evaluated on the rest by mean squared
    error, against a baseline that always predicts the training set's positive rate.
    """
    abs_amount = F.abs("amount")
    amounts = raw.filter(is_finite("amount") & (abs_amount > 0)).select(
        "seq", "customer_id", "amount"
    )
    customer_levels = materialize(
        _approx_median_by_key(amounts, ["customer_id"], log(abs_amount), "level")
    )
    log_excess = log(abs_amount) - _smooth_customer_level(
        "level", _approx_global_median(amounts, log(abs_amount))
    )
    split = (
        when(col("inflated").isNull(), "unlabelled")
        .when(col("reviewed_at") < cutoff, "train")
        .otherwise("test")
    )
    dataset = materialize(
        join_lookup(amounts, customer_levels, ["customer_id"])
        .join(reviews, "seq", "left")
        .select(
            "seq",
            "amount",
            log_excess.alias("excess"),
            "inflated",
            split.alias("row_role"),
        )
    )
    release(customer_levels)
    # Ramps from 0 at 20x the customer's typical amount to 1 at 400x.
    scaled_excess = least(greatest((col("excess") - 3) / 3, lit(0.0)), lit(1.0))
    features = {
        "size": log(abs_amount),
        "leap": scaled_excess,
        "large_and_whole": (abs_amount >= 1000) & _is_multiple(abs_amount, 1),
        "large_and_in_tens": (abs_amount >= 1000) & _is_multiple(abs_amount, 10),
    }
    train_df = dataset.filter(col("row_role") == "train")
    label = col("inflated").cast("int")
    scored = dataset.withColumn(
        "probability", fit_logistic_regression(train_df, label, features)
    )

    test_df = scored.filter(col("row_role") == "test")
    metrics = test_df.withColumn("share", train_df.agg(avg(label)).scalar()).agg(
        avg((col("probability") - label) ** 2).alias("error"),
        avg((col("share") - label) ** 2).alias("baseline_error"),
    )
    predictions = scored.select("seq", "row_role", "probability")
    return Evaluated(predictions, metrics.first().asDict()).logged("inflated amounts")


def _feature_key(trait: str) -> Column:
    return struct(lit(trait).alias("trait"), col(trait).cast("string").alias("value"))


def _compute_feature_surprisals(purchases: DataFrame) -> DataFrame:
    """Build a per-customer map from feature value to its surprisal above the customer's mean.

    Counts are leave-one-out and smoothed towards the global frequencies, which dominate for
    customers with few purchases. A map has at most one entry per hour bucket and known merchant.
    """
    feature_keys = ["trait", "value"]
    observations = purchases.select(
        "customer_id", inline(array(*map(_feature_key, _CATEGORICAL_FEATURES)))
    ).dropna()
    frequency = count("*") / F.sum(count("*")).over(Window.partitionBy("trait"))
    global_frequencies = materialize(
        observations.groupBy(*feature_keys).agg(frequency.alias("share"))
    )
    feature_window = Window.partitionBy("customer_id", "trait")
    mean_surprisal = F.sum(col("rarity") * col("count")).over(feature_window) / F.sum(
        "count"
    ).over(feature_window)
    surprisal_map = map_from_entries(
        collect_list(struct(struct(*feature_keys), "surprise"))
    )
    return (
        join_lookup(
            observations.groupBy("customer_id", *feature_keys).count(),
            global_frequencies,
            feature_keys,
        )
        .withColumn("rarity", -log(col("count") - 1 + _FREQUENCY_PRIOR * col("share")))
        .repartition("customer_id")
        .withColumn("surprise", round_stable(col("rarity") - mean_surprisal))
        .filter(col("surprise") > 0)
        .groupBy("customer_id")
        .agg(surprisal_map.alias("surprises"))
    )


def _log_price_ratio() -> Column:
    return log("amount") - col("price")


def _build_customer_profiles(priced_purchases: DataFrame) -> DataFrame:
    """Build one profile row per customer, so that purchases need only one join."""
    customer_levels = _approx_median_by_key(
        priced_purchases, ["customer_id"], _log_price_ratio(), "level"
    )
    return customer_levels.join(
        _compute_feature_surprisals(priced_purchases), "customer_id", "left"
    )


def _add_profile_deviations(
    priced_purchases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add each categorical feature's surprisal and the ``residual`` of the log amount.

    The residual is the part not explained by the category's median price and the customer's level.
    """
    deviations = {
        "residual": _log_price_ratio() - _smooth_customer_level("level", lit(0.0))
    }
    for feature in _CATEGORICAL_FEATURES:
        deviations[f"{feature}_surprise"] = zeroifnull(
            try_element_at("surprises", _feature_key(feature))
        )
    with_deviations = join_lookup(
        priced_purchases, profiles, ["customer_id"]
    ).withColumns(deviations)
    return with_deviations.select(*CLEANING_COLUMNS, "merchant", *deviations)


def score_anomalies(raw: DataFrame, known_merchants: DataFrame) -> DataFrame:
    """Rank clean purchases by an unsupervised anomaly score based on each customer's profile.

    ``anomaly_score`` sums the surprisals of the amount, time of day and merchant, each a negative
    log-likelihood relative to a typical purchase. ``main_reason`` names the largest contributor.
    An unknown time or merchant is a known data quality issue and contributes zero.
    """
    hour_bucket = floor(utc_hour(purchase_instant()) / 3).alias("hour")
    purchases = materialize(
        with_known_merchant(clean(raw, "merchant", hour_bucket), known_merchants)
    )
    category_prices = materialize(
        _approx_median_by_key(purchases, ["category"], log("amount"), "price")
    )
    priced_purchases = join_lookup(
        purchases, category_prices.drop("row_count"), ["category"]
    )
    profiles = materialize(_build_customer_profiles(priced_purchases))
    with_deviations = _add_profile_deviations(priced_purchases, profiles)

    robust_stddev = (
        _approx_global_median(with_deviations, F.abs("residual")) * _MAD_TO_STDDEV
    )
    z_squared = (col("residual") / robust_stddev) ** 2
    amount_surprisal = round_stable(
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM)
    )
    surprisals = {
        reason: col(f"{reason}_surprise")
        for reason in ("amount", *_CATEGORICAL_FEATURES)
    }
    scored = (
        with_deviations.withColumn("amount_surprise", amount_surprisal)
        .withColumn("anomaly_score", round_stable(sum(surprisals.values())))
        .select(*CLEANING_COLUMNS, "merchant", *surprisals.values(), "anomaly_score")
    )
    max_surprisal = greatest(*surprisals.values())
    main_reason = first_label(
        {reason: value == max_surprisal for reason, value in surprisals.items()}
    )
    ranked = with_rank(scored, [desc("anomaly_score"), "seq"], "anomaly_rank")
    release(purchases, category_prices, profiles)
    return ranked.withColumn("main_reason", main_reason)
