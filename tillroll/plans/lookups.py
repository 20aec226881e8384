"""Point and bulk lookups against the serving tables, by transaction ID or customer ID."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.functions.dates import purchase_day
from tillroll.functions.rules import has_customer, is_finite
from tillroll.operators.joins import join_lookup
from tillroll.plans.serving import LATEST_TOTAL_ORDER
from tillroll.schemas import PURCHASE_COLUMNS, TOTALS_KEY, TRANSACTION_KEY
from tillroll.session import create_literal_df
from tillroll.sources.connectors import CASSANDRA_PREFIX, read_table
from tillroll.sources.tables import Table


def find_transaction(
    spark: SparkSession, served: str, transaction_id: str
) -> DataFrame:
    """Fetch a transaction from the serving table by ID.

    The scan is pruned to the partition for the month the ID was issued. Files are sorted by ID,
    so most Parquet pages are skipped.
    """
    matches_id = col("transaction_id") == transaction_id
    if served.startswith(CASSANDRA_PREFIX):
        return read_table(spark, served).filter(matches_id)
    table = Table(spark, served)
    partitions = table.partitions_of(
        create_literal_df(spark, [[transaction_id]], "transaction_id string")
    )
    return table.read(partitions).filter(matches_id)


def find_totals(
    spark: SparkSession,
    served: str,
    customer_id: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Fetch one customer's served totals within an inclusive date range, newest first."""
    date_col = col("transaction_date")
    return (
        read_table(spark, served)
        .filter(col("customer_id") == customer_id)
        .filter(date_col.between(first_day or date_col, last_day or date_col))
        .orderBy(date_col.desc())
    )


def look_up_transactions(requests_df: DataFrame, served: DataFrame) -> DataFrame:
    """Left join distinct requests to served transactions by exact ID. ``found`` flags matches."""
    distinct_requests_df = requests_df.select("request_id", "transaction_id").distinct()
    joined_df = join_lookup(
        distinct_requests_df,
        served.withColumn("found", lit(True)),
        TRANSACTION_KEY,
        "left",
    )
    is_found = col("found").isNotNull().alias("found")
    return joined_df.select("request_id", "transaction_id", is_found, *PURCHASE_COLUMNS)


def _in_requested_range(date_col: Column) -> Column:
    return date_col.between(
        coalesce("from_date", date_col), coalesce("until_date", date_col)
    )


def _collect_daily_series(totals_df: DataFrame) -> DataFrame:
    """Collect each customer's daily totals into a ``days`` array, newest first.

    The array is bounded at one element per calendar day. Each request then joins to at most one
    row, so no sort or shuffle is needed after the join.
    """
    daily_totals = collect_list(struct("transaction_date", "daily_total"))
    return totals_df.groupBy("customer_id").agg(
        sort_array(daily_totals, asc=False).alias("days")
    )


def trace_purchases(
    requests_df: DataFrame, served: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Enrich each requested transaction with its customer's same-day and latest prior totals."""
    purchase_date = col("purchase_day")
    same_day_entry = get(
        F.filter("days", lambda entry: entry["transaction_date"] == purchase_date), 0
    )
    previous_entry = get(
        F.filter("days", lambda entry: entry["transaction_date"] < purchase_date), 0
    )
    columns = ["request_id", "found", "customer_id", "amount"]
    transactions_df = look_up_transactions(requests_df, served)
    purchases_df = transactions_df.select(
        *columns, purchase_day().alias("purchase_day")
    )
    return join_lookup(
        purchases_df, _collect_daily_series(totals_df), ["customer_id"], "left"
    ).select(
        *purchases_df.columns,
        same_day_entry["daily_total"].alias("daily_total"),
        previous_entry["transaction_date"].alias("previous_day"),
        previous_entry["daily_total"].alias("previous_total"),
    )


def look_up_history(requests_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return up to ``max_rows`` daily totals within each request's date range, newest first."""
    distinct_requests_df = requests_df.drop("requested_at").distinct()

    days_in_range = F.filter(
        "days", lambda entry: _in_requested_range(entry["transaction_date"])
    )
    row_limit = greatest(coalesce("max_rows", size("days")), lit(0))
    selected_days = F.slice(days_in_range, 1, least(row_limit, size("days")))
    return (
        join_lookup(
            distinct_requests_df, _collect_daily_series(totals_df), ["customer_id"]
        )
        .select(
            "request_id", "customer_id", posexplode(selected_days).alias("index", "day")
        )
        .select(
            "request_id", (col("index") + 1).alias("row_no"), "customer_id", "day.*"
        )
    )


def _with_validity_intervals(silver_df: DataFrame) -> DataFrame:
    """Return each finite total with the interval ``[since, until)`` in which it was current."""
    time_window = Window.partitionBy(*TOTALS_KEY).orderBy("since")
    is_first = lag("since").over(time_window).isNull()
    is_changed = ~lag("daily_total").over(time_window).eqNullSafe(col("daily_total"))
    return (
        silver_df.filter(has_customer() & col("transaction_date").isNotNull())
        .groupBy(*TOTALS_KEY, col("run_at").alias("since"))
        .agg(F.max(struct(*LATEST_TOTAL_ORDER)).alias("offered"))
        .withColumn("daily_total", F.max("offered").over(time_window)["daily_total"])
        .withColumn("takes_over", is_first | is_changed)
        .filter("takes_over")
        .select(
            *TOTALS_KEY,
            "daily_total",
            "since",
            lead("since").over(time_window).alias("until"),
        )
        .filter(is_finite("daily_total"))
    )


def spend_as_of(requests_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compute each request's day count and spend, both as of ``requested_at`` and as of now."""
    is_current = col("since").isNotNull() & col("until").isNull()
    requested_at = col("requested_at")
    is_valid_at_request = (col("since") <= requested_at) & (
        is_current | (requested_at < col("until"))
    )
    join_condition = _in_requested_range(col("transaction_date")) & (
        is_valid_at_request | is_current
    )

    distinct_requests_df = requests_df.drop("max_rows").distinct()
    joined_df = join_lookup(
        distinct_requests_df,
        _with_validity_intervals(silver_df),
        ["customer_id"],
        "left",
        join_condition,
    )
    aggregations = []
    for suffix, is_valid in {"then": is_valid_at_request, "now": is_current}.items():
        spend = money.sum_amounts(when(is_valid, col("daily_total")))
        aggregations.append(count_if(is_valid).alias(f"days_{suffix}"))
        aggregations.append(zeroifnull(spend).alias(f"spend_{suffix}"))
    return joined_df.groupBy("request_id").agg(*aggregations)
