"""Approximate queries over a data directory's tables. Sketches are stored in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sketches import bloom, counts
from tillroll.sources.datasets import load
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import Table


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, week, month and overall from stored daily sketches."""
    sketch_table = Table(spark, create_scratch_folder(spark, "customer-sketches"))
    sketch_table.replace(
        counts.build_daily_customer_sketches(
            load(spark, data_dir, "bronze_transactions")
        )
    )
    return counts.estimate_customers_per_period(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of each merchant's cleaned amounts."""
    return counts.estimate_amount_percentiles(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "known_merchants"),
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the bronze table's transaction IDs, customers and merchants."""
    raw_df = load(spark, data_dir, "bronze_transactions")
    return counts.find_heavy_hitters(
        raw_df, ["transaction_id", "customer_id", "merchant"]
    )


def approx_served_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the bronze table's IDs against a stored Bloom filter of the served IDs."""
    filter_path = create_scratch_folder(spark, "id-filter")
    bloom.write_bloom_filter(load(spark, data_dir, "served_transactions"), filter_path)
    return bloom.probe_bloom_filter(
        spark, load(spark, data_dir, "bronze_transactions"), filter_path
    )
