"""Enforce data retention by erasing customers with no activity since a cutoff date."""

import datetime
import logging
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, translate, when
from pyspark.sql.types import DateType

from tillroll.functions.dates import purchase_day
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.sources.connectors import CASSANDRA_PREFIX, DELTA_PREFIX
from tillroll.sources.scratch import materialize_counted, release
from tillroll.sources.tables import Table

logger = logging.getLogger(__name__)


def _normalize_customer_id() -> Column:
    """Normalize the customer ID by trimming whitespace and uppercasing ASCII letters."""
    trimmed = btrim("customer_id", lit(string.whitespace))
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase).alias(
        "person"
    )


def _is_totals_table(table: Table) -> bool:
    return table.schema["transaction_date"].dataType == DateType()


def _date_column(table: Table) -> Column:
    return col("transaction_date") if _is_totals_table(table) else purchase_day()


def _find_inactive_customers(
    tables: Sequence[Table], cutoff: datetime.date
) -> DataFrame:
    activity_dfs = [
        table.read().select(_normalize_customer_id(), _date_column(table).alias("day"))
        for table in tables
    ]
    by_customer = (
        reduce(DataFrame.union, activity_dfs).dropna(subset="person").groupBy("person")
    )
    return by_customer.agg((F.max("day") < cutoff).alias("is_inactive")).filter(
        "is_inactive"
    )


def _erase_customers(table: Table, inactive_df: DataFrame, row_filter: Column) -> None:
    stored_df = table.read(with_notes=True)
    flagged_df = join_lookup(
        stored_df.select("*", _normalize_customer_id()), inactive_df, ["person"], "left"
    )
    is_retained = col("is_inactive").isNull() | ~row_filter
    if _is_totals_table(table):
        result_df = flagged_df.filter(is_retained)
    else:
        result_df = flagged_df.withColumn(
            "customer_id", when(is_retained, col("customer_id"))
        )
    table.replace(result_df.select(*stored_df.columns), table.last_token())


def _erase_undated(table: Table, inactive_df: DataFrame) -> None:
    is_undated = _date_column(table).isNull()
    customers_df = table.read().filter(is_undated).select(_normalize_customer_id())
    if not join_lookup(customers_df, inactive_df, ["person"], "left_semi").isEmpty():
        _erase_customers(table, inactive_df, is_undated)


def erase_inactive(
    spark: SparkSession,
    cutoff: datetime.date,
    bronze: str,
    silver: str,
    served_transactions: str,
    served_totals: str,
) -> list[str]:
    """Erase customers whose latest activity across the four Parquet tables is before ``cutoff``.

    Their totals are deleted. Their raw rows are kept with a null customer ID, so deduplication
    does not promote a duplicate in their place. Customers with no dated rows are retained. The job
    is idempotent and safe to restart.

    Earlier table versions become unreadable, but the superseded files remain in storage. Erasure
    is complete once the returned folders are deleted. Landing files, quarantine tables and derived
    tables are not modified, and a rebuild from old landing files restores the erased customers.
    """
    locations = (bronze, silver, served_transactions, served_totals)
    if any(
        location.startswith((DELTA_PREFIX, CASSANDRA_PREFIX)) for location in locations
    ):
        raise ValueError("customers can be erased only from Parquet tables")
    bronze_table, *downstream_tables = tables = [
        Table(spark, location) for location in locations
    ]
    materialized_df, inactive_count = materialize_counted(
        _find_inactive_customers(tables, cutoff)
    )
    if inactive_count:
        inactive_df = broadcast_if_small(materialized_df, inactive_count)
        # Erase undated rows first, or a restart could find a customer with no dated rows and
        # retain them. Bronze, the largest table, can have both kinds erased in a single write.
        for table in downstream_tables:
            _erase_undated(table, inactive_df)
        for table in (bronze_table, *downstream_tables):
            _erase_customers(table, inactive_df, lit(True))
    release(materialized_df)
    superseded_folders = [folder for table in tables for folder in table.superseded()]
    logger.info(
        "erased %d customers; %d folders are left to remove",
        inactive_count,
        len(superseded_folders),
    )
    return superseded_folders
