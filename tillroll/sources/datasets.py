"""Schemas and loaders for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TOTALS_SCHEMA, TRANSACTION_SCHEMA
from tillroll.sources.deliveries import restore_files
from tillroll.sources.scratch import create_scratch_folder

_TRANSACTION, _TOTAL = (
    ", ".join(f"{column.name} {column.dataType.simpleString()}" for column in schema)
    for schema in (TRANSACTION_SCHEMA, TOTALS_SCHEMA)
)

SCHEMAS = {
    # Raw lines of the landing files, and the upstream file manifest.
    "landing_lines": "file_id bigint, line_no int, run_id bigint, line string",
    "landing_files": (
        "file_id bigint, file_name string, landed_at timestamp_ltz, declared_rows bigint"
    ),
    # Raw rows. seq is unique and gives the load order.
    "bronze_transactions": (
        f"seq bigint, batch_id bigint, run_id bigint, landed_at timestamp_ltz, {_TRANSACTION}"
    ),
    # Every run appends its totals, so a (customer, date) pair can appear many times.
    "silver_totals": f"{_TOTAL}, run_id bigint, run_at timestamp_ltz",
    # The two keyed serving tables and their request logs. Retries duplicate entire requests.
    "served_transactions": _TRANSACTION,
    "served_totals": _TOTAL,
    "lookup_requests": "request_id bigint, requested_at timestamp_ltz, transaction_id string",
    "history_requests": (
        "request_id bigint, requested_at timestamp_ltz, customer_id string,"
        " from_date date, until_date date, max_rows int"
    ),
    # Review labels indicating whether a raw row's amount was incorrectly multiplied by 1,000.
    "amount_reviews": "seq bigint, reviewed_at timestamp_ltz, inflated boolean",
    # Lookup table of valid merchants, unique by name.
    "known_merchants": "merchant string, category string",
}


def location(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(location(data_dir, name))


def restored_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore ``landing_lines`` as CSV files in a scratch landing folder and return its path."""
    folder = create_scratch_folder(spark, "landing")
    restore_files(load(spark, data_dir, "landing_lines"), folder)
    return folder
