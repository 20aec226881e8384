"""Ingest landing files into the raw (bronze) table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.dedup import keep_unseen
from tillroll.plans.reports import StageReport
from tillroll.schemas import TRANSACTION_KEY
from tillroll.session import small_file_settings
from tillroll.sources import landing
from tillroll.sources.connectors import open_lake_table
from tillroll.sources.scratch import staged

logger = logging.getLogger(__name__)


class AppendReport(NamedTuple):
    """Counts of rows appended, skipped and quarantined by the bronze load ``run_id``."""

    run_id: int
    rows_appended: int
    rows_skipped: int
    rows_set_aside: int


def rebuild_bronze(
    spark: SparkSession, landing_folder: str, bronze: str, run_id: int = 1
) -> StageReport:
    """Overwrite the bronze table with every record in the landing folder, unfiltered."""
    with small_file_settings(spark):
        records_df = landing.read_records(spark, landing_folder, landing.Load(run_id))
        rows_written = open_lake_table(spark, bronze).replace(records_df)
    return StageReport("bronze", rows_written, rows_written, 0, rows_written).logged()


def next_load(spark: SparkSession, bronze: str) -> landing.Load:
    """Return the load metadata for the next append, continuing from the existing bronze rows."""
    table = open_lake_table(spark, bronze)
    return landing.Load.after(table.read()) if table.exists() else landing.Load()


def append_records(records_df: DataFrame, bronze: str) -> int:
    """Append records to a bronze table, selecting only its columns if it already exists."""
    table = open_lake_table(records_df.sparkSession, bronze)
    return table.append(
        records_df.select(*table.read().columns) if table.exists() else records_df
    )


def append_new_transactions(
    spark: SparkSession, landing_folder: str, bronze: str, quarantine: str
) -> AppendReport:
    """Load bronze incrementally by appending the first record of each new transaction ID.

    Records with a null ID go to ``quarantine``. Rerunning on the same input appends nothing.
    """
    table = open_lake_table(spark, bronze)
    load = next_load(spark, bronze)
    has_id = col("transaction_id").isNotNull()
    with (
        small_file_settings(spark),
        staged(spark, landing.read_records(spark, landing_folder, load)) as records_df,
    ):
        rows_quarantined = open_lake_table(spark, quarantine).replace(
            records_df.filter(~has_id)
        )
        stored_df = table.read() if table.exists() else records_df.limit(0)
        new_df = keep_unseen(
            records_df.filter(has_id), stored_df, TRANSACTION_KEY, "seq"
        )
        rows_appended = append_records(new_df, bronze)
        rows_skipped = records_df.count() - rows_appended - rows_quarantined
    report = AppendReport(load.run_id, rows_appended, rows_skipped, rows_quarantined)
    logger.info("bronze run %d: %d rows appended, %d skipped, %d set aside", *report)
    return report
