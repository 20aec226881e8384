"""Queries that round-trip the tables of a data folder through the sources and sinks."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.dedup import keep_first
from tillroll.schemas import TRANSACTION_KEY
from tillroll.sources import deliveries, landing
from tillroll.sources.connectors import open_lake_table
from tillroll.sources.datasets import load, location, restored_landing_folder
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import Table


def csv_landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the landing files without loading them into a table."""
    folder = restored_landing_folder(spark, data_dir)
    return landing.select_fields_with_position(landing.read_records(spark, folder))


def export_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as one CSV file per batch, in load order, and read it back."""
    bronze_df = load(spark, data_dir, "bronze_transactions").withColumnRenamed(
        "batch_id", "file_id"
    )
    delivery = deliveries.write_batches(
        bronze_df, create_scratch_folder(spark, "landing"), ["seq"]
    )
    return deliveries.read_batches(spark, delivery).withColumnRenamed(
        "file_id", "batch_id"
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the raw table by path and return its current contents."""
    return open_lake_table(spark, location(data_dir, "bronze_transactions")).read()


def bronze_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the raw table in place, keeping each id's first row, and read it back."""
    table = Table(spark, create_scratch_folder(spark, "bronze"))
    table.replace(load(spark, data_dir, "bronze_transactions"))
    table.replace(keep_first(table.read(), TRANSACTION_KEY, ["seq"]))
    return spark.read.parquet(table.location).select(*table.schema.names)
