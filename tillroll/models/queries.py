"""Queries that run the models on a data directory's tables with a time-based train/test split.

Metrics are logged; the underlying model functions also return them.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import customers, imputation, merchants, purchases
from tillroll.sources.datasets import load

SEED = 42
HELD_OUT_FROM = datetime.datetime(2024, 3, 18, tzinfo=datetime.timezone.utc)
FORECAST_FROM = datetime.date(2024, 3, 25)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by purchase frequency, spend and timing."""
    return customers.segment_customers(load(spark, data_dir, "served_totals"), SEED)


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual spend per customer for the week starting :data:`FORECAST_FROM`."""
    totals = load(spark, data_dir, "served_totals")
    return customers.forecast_week(totals, FORECAST_FROM).predictions


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active customer's probability of no purchase in the two-week holdout."""
    totals = load(spark, data_dir, "served_totals")
    return customers.predict_churn(totals, HELD_OUT_FROM.date()).predictions


def impute_invalid_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the most likely merchant for rows without a valid one and for held-out rows."""
    raw = load(spark, data_dir, "bronze_transactions")
    known_merchants = load(spark, data_dir, "known_merchants")
    return imputation.impute_merchants(raw, known_merchants, HELD_OUT_FROM).predictions


def recommend_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unvisited merchants per customer and flag those visited later."""
    raw = load(spark, data_dir, "bronze_transactions")
    known_merchants = load(spark, data_dir, "known_merchants")
    return merchants.recommend(raw, known_merchants, HELD_OUT_FROM).predictions


def detect_inflated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each raw amount was wrongly multiplied by 1,000."""
    raw = load(spark, data_dir, "bronze_transactions")
    reviews = load(spark, data_dir, "amount_reviews")
    return purchases.score_inflated_amounts(raw, reviews, HELD_OUT_FROM).predictions


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every clean purchase by how anomalous it is for its customer."""
    return purchases.score_anomalies(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "known_merchants"),
    )
