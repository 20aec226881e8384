"""Analytics queries over the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import customers, merchants, series, suspicious
from tillroll.sources.datasets import load

SCORED_AS_OF = datetime.date(2024, 3, 31)


def rolling_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's trailing 7-day, 30-day and lifetime spend per active day."""
    return series.rolling_spend(load(spark, data_dir, "served_totals"))


def gap_filled_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's totals as a dense daily series."""
    return series.fill_gaps(load(spark, data_dir, "served_totals"))


def monthly_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly statement for each customer."""
    return series.monthly_statements(load(spark, data_dir, "served_totals"))


def daily_total_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served totals far above the customer's trailing median."""
    return series.detect_spikes(load(spark, data_dir, "served_totals"))


def spending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's streaks of consecutive purchase days."""
    return series.find_streaks(load(spark, data_dir, "served_totals"))


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend to each customer's daily totals."""
    return series.fit_trends(load(spark, data_dir, "served_totals"))


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend per day, with their share of that day's spend."""
    return customers.top_spenders(load(spark, data_dir, "served_totals"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active customer counts per day and over the trailing 7 and 28 days."""
    return customers.active_customers(load(spark, data_dir, "served_totals"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and spend by weekly cohort."""
    return customers.cohort_retention(load(spark, data_dir, "served_totals"))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with their cumulative share."""
    return customers.rank_customers_by_spend(load(spark, data_dir, "served_totals"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores as of :data:`SCORED_AS_OF`."""
    return customers.rfm_scores(load(spark, data_dir, "served_totals"), SCORED_AS_OF)


def merchant_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cleaned spend by merchant and category, per day and overall."""
    return merchants.spend_rollup(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "known_merchants"),
    )


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs that share customers, with the lift of each pair."""
    return merchants.affinity(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "known_merchants"),
    )


def double_charge_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases charged again under a different transaction id within two minutes."""
    return suspicious.detect_double_charges(
        load(spark, data_dir, "bronze_transactions")
    )


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases where the customer made at least five in the trailing ten minutes."""
    return suspicious.detect_bursts(load(spark, data_dir, "bronze_transactions"))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared transaction ids."""
    return suspicious.group_linked_customers(
        load(spark, data_dir, "bronze_transactions")
    )
