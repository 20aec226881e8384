"""Customer segmentation, weekly spend forecasting and churn prediction from keyed daily totals."""

import datetime
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expm1,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillroll.analytics.series import filter_positive_totals
from tillroll.models.fitting import (
    Evaluated,
    fit_logistic_regression,
    fit_ridge_regression,
    round_stable,
)
from tillroll.operators.ordered import sum_fold, with_prefix_aggregates
from tillroll.schemas import TOTALS_KEY
from tillroll.sources.scratch import materialize, materialize_counted

logger = logging.getLogger(__name__)

SEGMENT_FEATURES = ["log_active_days", "mean_log_total", "weekend_share"]

_DAYS_PER_WEEK = 7
_MIN_TASKS = 4
_MAX_ITERATIONS = 100
_CUSTOMERS_PER_TASK = 200_000
_HALF_LIFE_DAYS = {"lately": 5, "usually": 28}
# Prior strength: after this many weeks, a weekday's purchase rate and the overall rate have
# equal weight.
_WEEKDAY_PRIOR = 2
_MAX_LOG_VALUE = 700.0
_EPSILON = 1e-12


def segment_customers(
    totals_df: DataFrame, seed: int, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardised purchase frequency, spend and weekend share."""
    customers_df, customer_count = materialize_counted(
        filter_positive_totals(totals_df)
        .groupBy("customer_id")
        .agg(
            log(count("*")).alias("log_active_days"),
            avg(log("daily_total")).alias("mean_log_total"),
            avg((weekday("transaction_date") >= 5).cast("int")).alias("weekend_share"),
        )
    )
    moments = [struct(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES]
    scaled_features = [
        round_stable((col(name) - mean) / stddev)
        for name, (mean, stddev) in zip(
            SEGMENT_FEATURES, customers_df.agg(*moments).first()
        )
        if stddev and stddev > _EPSILON
    ]
    if not scaled_features:
        return customers_df.withColumn("segment", lit(0))

    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # MLlib samples initial centroids per partition, so partitioning must depend only on the data.
    num_partitions = _MIN_TASKS + customer_count // _CUSTOMERS_PER_TASK
    partitioned_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=2e-3,
        predictionCol="segment",
    )
    model = kmeans.fit(partitioned_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "segments: the centres had not settled after %d passes", _MAX_ITERATIONS
        )
    return model.transform(features_df).drop("features")


def _build_forecast_features(daily_df: DataFrame, start: datetime.date) -> DataFrame:
    """Build seven daily rows of prior features and actuals per customer seen before ``start``."""
    days_ago = datediff(lit(start), "transaction_date")
    is_past = days_ago > 0

    def decayed_count(half_life: int, condition: Column = is_past) -> Column:
        return zeroifnull(
            F.sum(when(condition, F.pow(0.5, (days_ago - 1) / half_life)))
        )

    def total_at_offset(offset: int) -> Column:
        return zeroifnull(F.max(when(days_ago == -offset, col("daily_total"))))

    day_structs = [
        struct(
            lit(start + datetime.timedelta(offset)).alias("transaction_date"),
            total_at_offset(offset).alias("actual_total"),
            total_at_offset(offset - _DAYS_PER_WEEK).alias("baseline_total"),
            decayed_count(
                _HALF_LIFE_DAYS["usually"],
                is_past & ((days_ago + offset) % _DAYS_PER_WEEK == 0),
            ).alias("on_weekday"),
        )
        for offset in range(_DAYS_PER_WEEK)
    ]
    return (
        daily_df.groupBy("customer_id")
        .agg(
            F.max(days_ago).alias("tenure"),
            avg(when(is_past, log1p("daily_total"))).alias("level"),
            *[
                decayed_count(half_life).alias(name)
                for name, half_life in _HALF_LIFE_DAYS.items()
            ],
            array(*day_structs).alias("week"),
        )
        .filter(col("tenure") > 0)
        .select("*", inline("week"))
    )


def _expected_log_spend() -> dict[str, Column]:
    """Estimate log(1 + spend) as the customer's mean log spend times each purchase-day rate."""
    exposure = {
        name: (1 - F.pow(0.5, col("tenure") / half_life)) / (1 - 0.5 ** (1 / half_life))
        for name, half_life in _HALF_LIFE_DAYS.items()
    }
    rates = {name: col(name) / (days + 1) for name, days in exposure.items()}
    rates["on_weekday"] = (col("on_weekday") + _WEEKDAY_PRIOR * rates["usually"]) / (
        exposure["usually"] / _DAYS_PER_WEEK + _WEEKDAY_PRIOR
    )
    rates["on_weekday_lately"] = sqrt(rates["on_weekday"] * rates["lately"])
    return {name: col("level") * rate for name, rate in rates.items()}


def forecast_week(totals_df: DataFrame, start: datetime.date) -> Evaluated:
    """Forecast each customer's daily total for seven days from ``start``, using only earlier data.

    Weights for the recent, long-term and weekday features are trained on the previous week.
    The target is log(1 + total), so the forecast is a typical total rather than a mean. It is
    evaluated by RMSE on that scale, against a baseline that repeats the previous week.
    """
    daily_df = filter_positive_totals(totals_df)
    features = _expected_log_spend()
    train_df = _build_forecast_features(
        daily_df, start - datetime.timedelta(_DAYS_PER_WEEK)
    )
    log_spend = fit_ridge_regression(
        train_df, log1p("actual_total"), features, features["usually"]
    )
    clipped_log_spend = least(greatest(log_spend, lit(0.0)), lit(_MAX_LOG_VALUE))
    forecast = F.round(expm1(clipped_log_spend), 2).alias("forecast_total")
    forecasts_df = materialize(
        _build_forecast_features(daily_df, start).select(
            *TOTALS_KEY, forecast, "actual_total", "baseline_total"
        )
    )

    def rmsle(col_name: str) -> Column:
        return sqrt(avg((log1p(col_name) - log1p("actual_total")) ** 2))

    metrics_df = forecasts_df.agg(
        rmsle("forecast_total").alias("error"),
        rmsle("baseline_total").alias("baseline_error"),
    )
    return Evaluated(forecasts_df, metrics_df.first().asDict()).logged("spend forecast")


def _build_churn_features(
    daily_df: DataFrame, start: datetime.date, active_days: int, horizon_days: int
) -> DataFrame:
    """Build features and the ``lapsed`` label for customers active shortly before ``start``."""
    days_ago = datediff(lit(start), "transaction_date")
    return (
        daily_df.groupBy("customer_id")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("tenure"),
            count_if(days_ago > 0).alias("ever"),
            count_if(days_ago.between(1, active_days)).alias("recently"),
            count_if(days_ago.between(1, horizon_days)).alias("very_recently"),
            (~bool_or(days_ago.between(1 - horizon_days, 0))).alias("lapsed"),
        )
        .filter(col("idle_days") <= active_days)
    )


def compute_roc_auc(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    counts_df = scored_df.groupBy(probability_col).agg(
        count_if(col(label_col)).alias("trues"),
        count_if(~col(label_col)).alias("falses"),
    )
    bucket = floor(col(probability_col) * 1000)
    ranked_df = with_prefix_aggregates(
        counts_df, [], [probability_col], bucket, falses_below=sum_fold("falses")
    )
    u_statistic = F.sum(col("trues") * (col("falses_below") + col("falses") / 2))
    return ranked_df.agg(
        try_divide(try_divide(u_statistic, F.sum("trues")), F.sum("falses"))
    ).first()[0]


def predict_churn(
    totals_df: DataFrame,
    start: datetime.date,
    active_days: int = 28,
    horizon_days: int = 14,
) -> Evaluated:
    """Predict the churn probability of each recently active customer.

    Churn means no purchases in the ``horizon_days`` from ``start``. The model is trained on the
    same task one horizon earlier, so no data from ``start`` onwards leaks into it. It is evaluated
    by ROC AUC.
    """
    daily_df = filter_positive_totals(totals_df)
    purchase_rate = col("ever") / (col("tenure") - col("idle_days") + _DAYS_PER_WEEK)
    features = {
        "idle_days": log("idle_days"),
        "missed_purchases": log1p(purchase_rate * (col("idle_days") - 1)),
        "pace": log(purchase_rate),
        "recently": log("recently"),
        "very_recently": log1p("very_recently"),
    }
    train_start = start - datetime.timedelta(horizon_days)
    train_df = _build_churn_features(daily_df, train_start, active_days, horizon_days)
    probability = fit_logistic_regression(train_df, col("lapsed"), features).alias(
        "probability"
    )
    customers_df = _build_churn_features(daily_df, start, active_days, horizon_days)
    scored_df = materialize(customers_df.select("customer_id", "lapsed", probability))
    metrics = {
        "auc": compute_roc_auc(scored_df, "lapsed", "probability"),
        "baseline_auc": 0.5,
    }
    return Evaluated(scored_df, metrics).logged("lapse prediction")
