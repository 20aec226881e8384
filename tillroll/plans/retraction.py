"""Roll back one day's bad delivery from a warehouse, which a rerun cannot do."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillroll.functions.dates import DAY_MICROS, purchase_day, time_bucket
from tillroll.operators.cleaning import clean_with_day, compute_daily_totals
from tillroll.operators.dedup import keep_last
from tillroll.operators.joins import join_lookup, prefilter_by_keys
from tillroll.plans.serving import (
    get_or_create_totals_table,
    get_or_create_transactions_table,
)
from tillroll.plans.silver import SILVER_LAYOUT, with_run_metadata, get_latest_run_id
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import (
    PURCHASE_COLUMNS,
    TOTALS_COLUMNS,
    TOTALS_KEY,
    TRANSACTION_KEY,
)
from tillroll.sources.connectors import open_lake_table
from tillroll.sources.scratch import materialize_counted, release, staged
from tillroll.sources.tables import Table, tombstone_when

logger = logging.getLogger(__name__)

RETRACTED = "retracted"


def _find_affected_keys(affected_df: DataFrame, is_retracted: Column) -> DataFrame:
    """Return the keys that lose or gain a counted row. Only rows with a retracted id matter."""
    before_df = clean_with_day(affected_df, is_retracted.alias("is_lost"))
    after_df = clean_with_day(affected_df.filter(~is_retracted)).withColumn(
        "is_after", lit(True)
    )
    # Retained rows that were counted before still are, so any extra rows are promoted duplicates.
    promoted_count = count_if("is_after") - count_if(~col("is_lost"))
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*TOTALS_KEY)
        .agg(
            count_if("is_lost").alias("removed_rows"),
            promoted_count.alias("promoted_rows"),
        )
        .filter(col("removed_rows") + col("promoted_rows") > 0)
    )


def _recompute_totals(keys_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Add each key's ``daily_total`` recomputed from bronze, or null if no row contributes to it.

    Every id with a row under one of the keys is cleaned using all of its rows, so these totals
    are complete. Totals for other keys are partial and are dropped.
    """
    candidates_df = prefilter_by_keys(
        bronze_df.withColumn("transaction_date", purchase_day()), keys_df, TOTALS_KEY
    )
    totals_df = compute_daily_totals(
        prefilter_by_keys(bronze_df, candidates_df, TRANSACTION_KEY)
    )
    return join_lookup(keys_df, totals_df, TOTALS_KEY, "left")


def _restore_served_rows(
    served: Table, affected_df: DataFrame, is_retracted: Column
) -> None:
    flagged_df = affected_df.dropna(subset=TRANSACTION_KEY).withColumn(
        "stays", ~is_retracted
    )
    is_retained = col("stays")
    masked_df = flagged_df.withColumns(
        {name: when(is_retained, col(name)) for name in PURCHASE_COLUMNS}
    )
    latest_df = keep_last(masked_df, TRANSACTION_KEY, ["stays", "seq"])
    served.append(
        latest_df.select(
            *TRANSACTION_KEY, *PURCHASE_COLUMNS, tombstone_when(~is_retained)
        )
    )


def _correct_totals(warehouse: Warehouse, served: Table, changes_df: DataFrame) -> None:
    spark = changes_df.sparkSession
    has_total = col("daily_total").isNotNull()
    corrected_df = changes_df.filter(has_total).select(*TOTALS_COLUMNS)
    served.append(
        changes_df.dropna(subset=TOTALS_KEY).select(
            *TOTALS_COLUMNS, tombstone_when(~has_total)
        )
    )
    silver_table = open_lake_table(spark, warehouse.silver, SILVER_LAYOUT)
    unchanged_df = join_lookup(
        silver_table.read(with_notes=True), changes_df, TOTALS_KEY, "left_anti"
    )
    restated_df = with_run_metadata(corrected_df, get_latest_run_id(silver_table) + 1)
    silver_table.replace(
        unchanged_df.unionByName(restated_df, allowMissingColumns=True)
    )


def retract_landing_day(
    spark: SparkSession, warehouse: Warehouse, day: datetime.date
) -> DataFrame:
    """Roll back the rows that landed on a UTC day from all four tables.

    The rows are written to the :data:`RETRACTED` quarantine first and deleted from bronze last, so
    the job is safe to restart or rerun. Remove their files from the landing directory too, or the
    next run will ingest them again. Returns each total that lost counted rows or gained former
    duplicates, with its served value before and after.
    """
    if warehouse.uses_cassandra:
        raise ValueError("rows cannot be deleted through the CQL connector")
    bronze_table = open_lake_table(spark, warehouse.bronze)
    totals_table = get_or_create_totals_table(spark, warehouse.served_totals)
    bronze_df = bronze_table.read()
    epoch_day = (day - datetime.date(1970, 1, 1)).days
    is_retracted = time_bucket("landed_at", DAY_MICROS).eqNullSafe(epoch_day)
    retracted_ids_df, id_count = materialize_counted(
        bronze_df.filter(is_retracted).select(*TRANSACTION_KEY).distinct()
    )

    def join_served_totals(df: DataFrame, keys_df: DataFrame, alias: str) -> DataFrame:
        served_df = totals_table.read(screen=keys_df)
        return df.join(
            served_df.withColumnRenamed("daily_total", alias), TOTALS_KEY, "left"
        )

    candidates_df = prefilter_by_keys(bronze_df, retracted_ids_df, TRANSACTION_KEY)
    matched_df = join_lookup(
        candidates_df, retracted_ids_df, TRANSACTION_KEY, "left_semi"
    )
    with staged(spark, matched_df) as affected_df:
        release(retracted_ids_df)
        with staged(spark, _find_affected_keys(affected_df, is_retracted)) as keys_df:
            recomputed_df = _recompute_totals(keys_df, bronze_df.filter(~is_retracted))
            changes_df, change_count = materialize_counted(
                join_served_totals(recomputed_df, keys_df, "old_total")
            )
        if id_count:
            retracted_df = affected_df.filter(is_retracted)
            quarantine_table = Table(spark, warehouse.quarantine(RETRACTED)).create(
                retracted_df.schema
            )
            quarantine_table.append(retracted_df.subtract(quarantine_table.read()))
            transactions_table = get_or_create_transactions_table(
                spark, warehouse.served_transactions
            )
            _restore_served_rows(transactions_table, affected_df, is_retracted)
            _correct_totals(warehouse, totals_table, changes_df)
            bronze_table.replace(bronze_df.filter(~is_retracted))
    logger.info("retracted the rows of %s, which changes %d totals", day, change_count)
    valid_changes_df = changes_df.dropna(subset=TOTALS_KEY).drop("daily_total")
    return join_served_totals(valid_changes_df, valid_changes_df, "new_total")
