"""Compute daily totals from bronze, either in full for each run or incrementally."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.functions.dates import purchase_day
from tillroll.functions.rules import is_purchase
from tillroll.operators.cleaning import (
    CLEANING_COLUMNS,
    clean_with_day,
    compute_daily_totals,
    to_partial_totals,
)
from tillroll.operators.dedup import keep_unseen
from tillroll.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from tillroll.plans.reports import StageReport
from tillroll.plans.serving import TOTALS_LAYOUT
from tillroll.schemas import SILVER_SCHEMA, TOTALS_KEY, TRANSACTION_KEY
from tillroll.sources.connectors import DeltaTable, open_lake_table
from tillroll.sources.scratch import staged
from tillroll.sources.tables import Layout, Table, validate_schema

logger = logging.getLogger(__name__)

# Rows are partitioned by run until compaction merges them and repartitions them by day.
SILVER_LAYOUT = Layout(
    split_by="if(merged_rows IS NULL, concat('run_', run_id), string(transaction_date))",
    notes={"merged_rows": "long"},
)
RUNNING_TOTALS_LAYOUT = Layout(TOTALS_KEY, split_by=TOTALS_LAYOUT.split_by)


def get_latest_run_id(silver: Table | DeltaTable) -> int:
    """Return the highest run id in silver, or 0 if there is none.

    Until silver is compacted, the id is parsed from partition names without scanning any rows.
    """
    partition_names = silver.partitions() if isinstance(silver, Table) else ()
    if partition_names and all(name.startswith("run_") for name in partition_names):
        return max(int(name.removeprefix("run_")) for name in partition_names)
    return (
        silver.read().agg(zeroifnull(F.max("run_id"))).first()[0]
        if silver.exists()
        else 0
    )


def with_run_metadata(
    totals: DataFrame, run_id: int, run_at: datetime.datetime | None = None
) -> DataFrame:
    """Add silver's ``run_id`` and ``run_at`` columns. The run's start time defaults to now."""
    started_at = lit(run_at) if run_at else current_timestamp()
    return totals.withColumns(
        {"run_id": lit(run_id).cast("bigint"), "run_at": started_at}
    )


def append_daily_totals(
    spark: SparkSession,
    bronze: str,
    silver: str,
    run_id: int = 1,
    run_at: datetime.datetime | None = None,
    raw_rows: int | None = None,
) -> StageReport:
    """Clean bronze, aggregate it by customer and day, and append the totals to silver.

    Silver is created if needed and keeps its existing rows; a schema mismatch is rejected. The
    totals get silver's latest run id plus one, or ``run_id`` if that is higher. A run is identified
    by its start time, so retrying with the same ``run_at`` is idempotent. Bronze is counted for
    the report unless ``raw_rows`` provides its row count.
    """
    source = open_lake_table(spark, bronze)
    target = open_lake_table(spark, silver, SILVER_LAYOUT)
    rows_stored = rows_written = 0
    if target.exists():
        validate_schema(SILVER_SCHEMA, target.read().schema, silver)
        is_current_run = (col("run_id") >= run_id) & (col("run_at") == run_at)
        agg_exprs = (count("*"), count_if(is_current_run), zeroifnull(F.max("run_id")))
        rows_stored, rows_written, latest_run_id = target.read().agg(*agg_exprs).first()
        run_id = max(run_id, latest_run_id + 1)
    if not rows_written:
        rows_written = target.append(
            with_run_metadata(compute_daily_totals(source.read()), run_id, run_at)
        )
        rows_stored += rows_written
    rows_read = source.count() if raw_rows is None else raw_rows
    return StageReport("silver", rows_read, rows_written, 0, rows_stored).logged()


def _to_increments(purchases_df: DataFrame) -> DataFrame:
    return to_partial_totals(purchases_df, *TOTALS_KEY).withColumn(
        "is_added", lit(True)
    )


def _sum_partial_totals(partials_df: DataFrame) -> DataFrame:
    spend = money.add_up("spend")
    added_rows = count_if("is_added")
    earlier_spend = money.add_up(when(~col("is_added"), col("spend")))
    return partials_df.groupBy(*TOTALS_KEY).agg(
        money.to_cents(spend).alias("daily_total"),
        F.sum("transactions").alias("transactions"),
        spend.alias("spend"),
        added_rows.alias("added_rows"),
        when(added_rows > 0, earlier_spend).alias("earlier_spend"),
    )


def add_to_totals(totals: Table, purchases_df: DataFrame, token: str) -> DataFrame:
    """Add purchases to the running totals, writing only the affected keys.

    The table stores ``spend`` unrounded, so rounding errors never accumulate. Returns the changed
    rows with their ``added_rows`` and ``earlier_spend``. Those columns are persisted too, so a
    retry with the same token returns the same rows.
    """
    partials_df = _to_increments(purchases_df)
    if totals.exists():
        existing_df = totals.look_up(purchases_df).withColumn("is_added", lit(False))
        partials_df = partials_df.union(existing_df.select(*partials_df.columns))
    totals.append(_sum_partial_totals(partials_df), token)
    return totals.written_with_last_token()


def _checkpoint_token(condition: Column) -> Column:
    """Aggregate the matching bronze rows into a token of their max ``seq``, count and checksum."""
    row_hash = xxhash64(*CLEANING_COLUMNS, "transaction_date")
    agg_exprs = [F.max(when(condition, col("seq"))), count_if(condition)]
    agg_exprs.append(bit_xor(when(condition, row_hash)))
    return concat_ws("_", *map(zeroifnull, agg_exprs))


def refresh_totals(spark: SparkSession, bronze: str, totals: str) -> DataFrame:
    """Incrementally refresh the stored totals with rows appended to bronze since the last call.

    The result matches a full recompute, but only changed keys are written, and the call is
    idempotent. The totals record a checksum of the rows already processed. If those rows change,
    such as after a rebuild with a late-arriving file, all totals are recomputed. Returns
    ``added_rows``, ``old_total`` and ``new_total`` for each key written.
    """
    bronze_df = open_lake_table(spark, bronze).read()
    target = Table(spark, totals, RUNNING_TOTALS_LAYOUT)
    last_token = target.last_token()
    is_processed = (
        col("seq") <= int(last_token.partition("_")[0]) if last_token else lit(False)
    )
    agg_exprs = (
        _checkpoint_token(is_processed),
        _checkpoint_token(lit(True)),
        count_if(~is_processed),
    )
    recomputed_token, new_token, new_count = bronze_df.agg(*agg_exprs).first()

    if last_token != recomputed_token:
        logger.info("totals: computed from the whole raw table")
        target.replace(
            _sum_partial_totals(_to_increments(clean_with_day(bronze_df))), new_token
        )
        changed_df = target.read()
    elif new_count:
        logger.info("totals: refreshed with %d raw rows", new_count)
        day = purchase_day().alias("transaction_date")
        new_df = bronze_df.filter(~is_processed).select(*CLEANING_COLUMNS, day)
        processed_df = bronze_df.filter(is_processed)
        if new_count <= MAX_BROADCAST_ROWS:
            new_ids_df = broadcast(new_df.select(*TRANSACTION_KEY))
            processed_df = join_lookup(
                processed_df, new_ids_df, TRANSACTION_KEY, "left_semi"
            )
        deduplicated_df = keep_unseen(new_df, processed_df, TRANSACTION_KEY, "seq")
        with staged(spark, deduplicated_df.filter(is_purchase())) as purchases_df:
            changed_df = add_to_totals(target, purchases_df, new_token)
    else:
        changed_df = target.read(partitions=[])
    return changed_df.select(
        *TOTALS_KEY,
        "added_rows",
        money.to_cents("earlier_spend").alias("old_total"),
        col("daily_total").alias("new_total"),
    )
