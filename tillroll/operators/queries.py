"""Standalone queries for each cleaning and aggregation step, run on a data directory's raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tillroll.functions import money
from tillroll.functions.dates import day_first_day, iso_day, purchase_day
from tillroll.functions.rules import has_customer, is_finite, is_positive
from tillroll.operators import cleaning
from tillroll.operators.dedup import keep_first_with_count
from tillroll.schemas import LANDING_HEADER, TRANSACTION_COLUMNS, TRANSACTION_KEY
from tillroll.sources.datasets import load


def _load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bronze_transactions").select(
        "seq", *TRANSACTION_COLUMNS
    )


def _load_with_parsed_dates(
    spark: SparkSession, data_dir: str, **days: Column
) -> DataFrame:
    return (
        _load_raw_transactions(spark, data_dir)
        .select("seq", "transaction_date")
        .withColumns(days)
    )


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction id's first row, valid or not, with its row count as ``copies``."""
    return keep_first_with_count(
        _load_raw_transactions(spark, data_dir), TRANSACTION_KEY, "seq"
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction id's first row, if it has a customer and a positive amount."""
    return cleaning.clean(
        _load_raw_transactions(spark, data_dir), "transaction_date", "merchant"
    )


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a finite, positive amount."""
    return _load_raw_transactions(spark, data_dir).filter(is_positive("amount"))


def filter_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a customer id."""
    return _load_raw_transactions(spark, data_dir).filter(has_customer())


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date as ISO year-month-day."""
    return _load_with_parsed_dates(spark, data_dir, iso_day=iso_day("transaction_date"))


def parse_day_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date as day/month/year."""
    return _load_with_parsed_dates(
        spark, data_dir, day_first_day=day_first_day("transaction_date")
    )


def parse_mixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date using whichever supported format matches."""
    return _load_with_parsed_dates(spark, data_dir, parsed_day=purchase_day())


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date in both formats and coalesce the results into ``parsed_day``."""
    date_col = "transaction_date"
    parsed = _load_with_parsed_dates(
        spark,
        data_dir,
        iso_day=iso_day(date_col),
        day_first_day=day_first_day(date_col),
    )
    return parsed.withColumn("parsed_day", coalesce("iso_day", "day_first_day"))


def derive_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw rows with a ``parsed_day`` column added."""
    return _load_raw_transactions(spark, data_dir).withColumn(
        "parsed_day", purchase_day()
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source column names and rename the parsed date to ``transaction_date``."""
    column_mapping = dict(zip(TRANSACTION_COLUMNS, LANDING_HEADER)) | {
        "parsed_day": "transaction_date"
    }
    return derive_date_column(spark, data_dir).withColumnsRenamed(column_mapping)


def round_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's control total: the exact sum of finite amounts, rounded once to cents."""
    finite_df = load(spark, data_dir, "bronze_transactions").filter(is_finite("amount"))
    return finite_df.groupBy("batch_id").agg(
        money.sum_amounts("amount").alias("control_total")
    )


def sum_by_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncleaned daily totals per customer, including duplicates and negative amounts."""
    finite_df = _load_raw_transactions(spark, data_dir).filter(is_finite("amount"))
    return cleaning.sum_by_customer_day(
        finite_df.withColumn("transaction_date", purchase_day())
    )
