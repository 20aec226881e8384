"""Generate rows for a data folder's listed landing files, and inject defects into its bronze table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.schemas import TRANSACTION_COLUMNS
from tillroll.sources import deliveries
from tillroll.sources.datasets import load
from tillroll.sources.scratch import create_scratch_folder
from tillroll.synthetic import defects, generator

SEED = 42


def _generate_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    transactions = generator.generate_valid_transactions(
        load(spark, data_dir, "landing_files"), SEED
    )
    return transactions.select(col("batch_id").alias("file_id"), "row_index", *columns)


def _generate_dirty_rows(
    spark: SparkSession, data_dir: str, inject: Callable, *args
) -> DataFrame:
    transactions = defects.number_rows(load(spark, data_dir, "bronze_transactions"))
    return inject(transactions, *args).select(
        "seq", "batch_id", "row_index", *TRANSACTION_COLUMNS
    )


def generate_landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dirty CSV file to the landing folder for each listed file, and read the records back."""
    batches = load(spark, data_dir, "landing_files")
    landing_folder = create_scratch_folder(spark, "landing")
    records = deliveries.read_batches(
        spark, generator.land_batches(batches, landing_folder, SEED)
    )
    row_index = (col("record_no") - 1).cast("int").alias("row_index")
    return records.select("file_id", row_index, *TRANSACTION_COLUMNS)


def generate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a batch of valid transactions for each listed file."""
    return _generate_rows(spark, data_dir, *TRANSACTION_COLUMNS)


def generate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate unique 23-digit ids: the issue timestamp to the microsecond plus three random digits."""
    return _generate_rows(spark, data_dir, "transaction_id")


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate customer ids sampled from a pool of 50 per batch."""
    return _generate_rows(spark, data_dir, "customer_id")


def generate_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate amounts with cent precision, uniformly distributed from 5 to 500."""
    return _generate_rows(spark, data_dir, "amount")


def generate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate purchase timestamps as UTC strings, uniform over the 24 hours before landing."""
    return _generate_rows(spark, data_dir, "transaction_date")


def generate_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate merchants sampled uniformly from five names."""
    return _generate_rows(spark, data_dir, "merchant")


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with all six default defects injected."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_all, SEED)


def inject_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with every 50th row of a batch duplicating the previous row's id."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_duplicate_ids)


def inject_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with every 75th amount of a batch negated."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_negative_amounts)


def inject_null_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with every 30th customer id of a batch set to null."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_null_customers)


def inject_invalid_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with merchants corrupted at an increasing rate within each batch."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_invalid_merchants, SEED)


def inject_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with every 60th timestamp of a batch in day-first format."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_day_first_dates)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table with every 90th amount of a batch multiplied by 1,000."""
    return _generate_dirty_rows(spark, data_dir, defects.inject_outliers)
