"""Maintenance of the totals tables: clustering, compaction, history, backfills and archiving."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from tillroll.functions import money
from tillroll.functions.rules import is_finite
from tillroll.operators.cleaning import clean_with_day, sum_by_customer_day
from tillroll.operators.upsert import replace_rows
from tillroll.plans.serving import (
    LATEST_TOTAL_ORDER,
    TOTALS_LAYOUT,
    get_or_create_totals_table,
)
from tillroll.plans.silver import SILVER_LAYOUT
from tillroll.schemas import TOTALS_COLUMNS, TOTALS_KEY
from tillroll.sources.connectors import open_lake_table
from tillroll.sources.scratch import staged
from tillroll.sources.tables import Layout, Table

CLUSTERED_LAYOUT = Layout(TOTALS_LAYOUT.partition_key, TOTALS_LAYOUT.newest_first)
ARCHIVE_LAYOUT = Layout(["customer_id", "month_start"], split_by="month_start")


def cluster_totals(
    spark: SparkSession, totals_path: str, clustered_path: str
) -> DataFrame:
    """Rewrite totals with each customer's rows clustered in one file, sorted by date descending.

    Returns the stored rows with their file name, position in the file and row number within the
    customer (``row_no``).
    """
    target = Table(spark, clustered_path, CLUSTERED_LAYOUT)
    target.replace(Table(spark, totals_path).read())
    stored_df = target.read().select(
        "*", "_metadata.file_name", col("_metadata.row_index").alias("file_position")
    )
    row_no = row_number().over(
        Window.partitionBy("customer_id").orderBy("file_position")
    )
    return stored_df.select(
        *TOTALS_COLUMNS, row_no.alias("row_no"), "file_name", "file_position"
    )


def compact_totals(
    spark: SparkSession, silver: str, compacted: str | None = None
) -> DataFrame:
    """Compact silver to the latest row per customer and day, partitioned by day.

    Compaction is in place unless ``compacted`` names another table. Later runs can still append.
    ``merged_rows`` is the cumulative row count per key. Serving the compacted table gives the same
    result as serving the original.
    """
    silver_df = open_lake_table(spark, silver, SILVER_LAYOUT).read(with_notes=True)
    latest_df = silver_df.groupBy(*TOTALS_KEY).agg(
        F.max(struct(*LATEST_TOTAL_ORDER, "run_at")).alias("newest"),
        F.sum(coalesce("merged_rows", lit(1))).alias("merged_rows"),
    )
    compacted_df = latest_df.select(*TOTALS_KEY, "newest.*", "merged_rows").select(
        *silver_df.columns
    )
    target = open_lake_table(spark, compacted or silver, SILVER_LAYOUT)
    # Rebalance to write a few large files per day while still splitting skewed days across tasks.
    target.replace(compacted_df.hint("rebalance", "transaction_date"))
    return target.read(with_notes=True)


def _deduplicate_per_run(silver: DataFrame) -> DataFrame:
    """Return one total per key and run, taking the maximum if a retried run wrote several."""
    return silver.groupBy(*TOTALS_KEY, "run_id").agg(
        F.max("daily_total").alias("daily_total")
    )


def build_total_versions(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each daily total, with validity ranges given as run IDs."""
    run_window = Window.partitionBy(*TOTALS_KEY).orderBy("run_id")
    is_first = lag("run_id").over(run_window).isNull()
    is_changed = ~lag("daily_total").over(run_window).eqNullSafe(col("daily_total"))
    return (
        _deduplicate_per_run(silver)
        .withColumn("starts_version", is_first | is_changed)
        .filter("starts_version")
        .select(
            *TOTALS_KEY,
            row_number().over(run_window).alias("version_no"),
            "daily_total",
            col("run_id").alias("from_run_id"),
            lead("run_id").over(run_window).alias("until_run_id"),
        )
    )


def write_total_history(
    spark: SparkSession, silver: str, history_path: str
) -> DataFrame:
    """Write the output of :func:`build_total_versions` to the history table and return it."""
    target = Table(spark, history_path)
    target.replace(build_total_versions(open_lake_table(spark, silver).read()))
    return target.read()


def backfill_totals(
    spark: SparkSession,
    bronze: str,
    served: str,
    first_day: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Recompute totals from bronze for an inclusive date range and overwrite only those dates.

    Deduplication scans all of bronze because an ID's first row may fall outside the range.
    Served keys in the range with no recomputed total are deleted. Returns the updated table.
    """
    if first_day > last_day:
        raise ValueError(f"the range {first_day} to {last_day} is reversed")
    in_range = col("transaction_date").between(first_day, last_day)
    purchases_df = clean_with_day(open_lake_table(spark, bronze).read())
    target = get_or_create_totals_table(spark, served)
    with staged(
        spark, sum_by_customer_day(purchases_df.filter(in_range))
    ) as recomputed_df:
        stale_df = (
            target.read().filter(in_range).join(recomputed_df, TOTALS_KEY, "left_anti")
        )
        target.append(recomputed_df, removed=stale_df)
    return target.read()


def add_to_archive(archive: Table, totals_df: DataFrame) -> None:
    """Roll up daily totals into one archive row per customer and month.

    Each archive row also stores its daily totals (at most 31), so a day that is replayed after a
    restart or restated overwrites its previous value instead of being double counted.
    """
    month_start = trunc("transaction_date", "month").alias("month_start")

    def aggregate_by_month(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy("customer_id", month_start).agg(
            count("*").alias("day_count"),
            money.sum_amounts(when(is_finite("daily_total"), col("daily_total"))).alias(
                "total"
            ),
            sort_array(collect_list(struct("transaction_date", "daily_total"))).alias(
                "days"
            ),
        )

    def merge_totals(stored_df: DataFrame) -> DataFrame:
        archived_df = stored_df.select("customer_id", inline("days"))
        return aggregate_by_month(
            replace_rows(archived_df, totals_df, TOTALS_KEY, order=[])
        )

    if archive.exists():
        archive.rewrite(
            archive.partitions_of(totals_df.select(month_start)), merge_totals
        )
    else:
        archive.append(aggregate_by_month(totals_df.repartition("customer_id")))


def archive_totals(
    spark: SparkSession, served: str, archive: str, cutoff: datetime.date
) -> DataFrame:
    """Move served totals dated before ``cutoff`` into monthly archive rows.

    The archive write completes before any rows are deleted from the serving table. Returns the
    union of both updated tables, with ``tier`` identifying the source of each row.
    """
    is_before_cutoff = col("transaction_date") < cutoff
    serving_table = get_or_create_totals_table(spark, served)
    archive_table = Table(spark, archive, ARCHIVE_LAYOUT)
    expired_df = serving_table.read().filter(is_before_cutoff)
    add_to_archive(archive_table, expired_df)
    serving_table.rewrite(
        serving_table.partitions_of(expired_df),
        lambda stored_df: stored_df.filter(~is_before_cutoff),
    )

    daily_df = serving_table.read().select(
        lit("served"), "customer_id", "transaction_date", lit(1), "daily_total"
    )
    monthly_df = archive_table.read().select(
        lit("archive"), "customer_id", "month_start", "day_count", "total"
    )
    return daily_df.union(monthly_df).toDF(
        "tier", "customer_id", "period_start", "day_count", "total"
    )
