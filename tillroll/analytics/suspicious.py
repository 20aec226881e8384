"""Suspicious activity detection: double charges, purchase bursts and shared transaction ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillroll.functions import money
from tillroll.functions.columns import floor_div
from tillroll.functions.dates import SECOND_MICROS, purchase_instant
from tillroll.functions.rules import has_corrupt_merchant, has_customer
from tillroll.operators.cleaning import clean
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordered import (
    seq_block,
    spend_fold,
    sum_fold,
    with_prefix_aggregates,
)
from tillroll.schemas import TRANSACTION_KEY
from tillroll.sources.scratch import materialize, release

_WINDOWS_PER_BUCKET = 6
_SKEW_THRESHOLD_ROWS = 1000
_CUSTOMER_BUCKET_KEY = ["customer_id", "slot"]


def _timestamped_purchases(raw: DataFrame, *extra_columns: str) -> DataFrame:
    micros = unix_micros(purchase_instant()).alias("micros")
    return (
        clean(raw, micros, *extra_columns)
        .dropna(subset="micros")
        .drop(*TRANSACTION_KEY)
    )


def _assign_overlapping_buckets(df: DataFrame, window_micros: int) -> DataFrame:
    """Assign rows to overlapping time buckets so that each lookback window fits in one bucket.

    Rows in the last ``window_micros`` of a bucket are replicated into the next one with
    ``at_home`` set to false. This spreads a skewed customer over one window partition per bucket.
    """
    width = max(window_micros, SECOND_MICROS) * _WINDOWS_PER_BUCKET
    own_bucket = floor_div("micros", width)
    last_bucket = floor_div(col("micros") + window_micros, width)
    bucketed = df.withColumn("slot", explode(sequence(own_bucket, last_bucket)))
    return bucketed.withColumn("at_home", col("slot") == own_bucket)


def detect_double_charges(raw: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Find cleaned rows that repeat a customer, merchant and amount within ``max_gap_seconds``.

    These have distinct transaction ids, so deduplication misses them. Time bucketing cannot
    spread a charge replayed millions of times at one timestamp, so identical charges are first
    linked within ``seq`` blocks. Only the first and last row of each block share a window
    partition with the rest of their time bucket.
    """
    max_gap_micros = max_gap_seconds * SECOND_MICROS
    charge_key = ["customer_id", "merchant", "amount"]
    charges = _timestamped_purchases(raw, "merchant").filter(
        col("merchant").isNotNull() & ~has_corrupt_merchant()
    )
    sort_key = struct("micros", "seq")
    block_window = Window.partitionBy(*charge_key, "micros", "block").orderBy("seq")
    is_interior = col("in_chain").isNotNull() & col("next_seq").isNotNull()
    linked_charges = (
        charges.withColumn("block", seq_block())
        .withColumns(
            {
                "in_chain": lag(sort_key).over(block_window),
                "next_seq": lead("seq").over(block_window),
            }
        )
        .withColumn("block", when(is_interior, col("block")))
    )
    bucket_window = Window.partitionBy(*charge_key, "slot", "block").orderBy(
        "micros", "seq"
    )
    gap_micros = col("micros") - col("previous.micros")
    return (
        _assign_overlapping_buckets(linked_charges, max_gap_micros)
        .withColumn("previous", coalesce("in_chain", lag(sort_key).over(bucket_window)))
        .filter(col("at_home") & (gap_micros <= max_gap_micros))
        .select(
            "seq",
            col("previous.seq").alias("previous_seq"),
            *charge_key,
            (gap_micros / SECOND_MICROS).alias("gap_seconds"),
        )
    )


def _sliding_window_totals(purchases: DataFrame, window_micros: int) -> DataFrame:
    """Compute ``window_count`` and ``window_amount`` per bucket at each timestamp they change.

    A purchase enters the window at its timestamp and expires after ``window_micros``, so the
    totals are running sums of these deltas. Skewed buckets are summed in one-second blocks.
    """
    delta = col("step")
    micros = when(delta > 0, col("micros")).otherwise(col("micros") + window_micros + 1)
    changes = materialize(
        purchases.withColumn("step", explode(lit([1, -1])))
        .withColumns({"micros": micros, "spend": money.exact(col("amount") * delta)})
        .groupBy(*_CUSTOMER_BUCKET_KEY, "is_crowded", "micros")
        .agg(F.sum(delta).alias("step"), money.add_up("spend").alias("spend"))
    )
    block = when(col("is_crowded"), floor_div("micros", SECOND_MICROS)).otherwise(0)
    prefix_sums = with_prefix_aggregates(
        changes,
        _CUSTOMER_BUCKET_KEY,
        ["micros"],
        block,
        steps=sum_fold(delta),
        spent=spend_fold("spend"),
    )
    return prefix_sums.select(
        *_CUSTOMER_BUCKET_KEY,
        "micros",
        (col("steps") + delta).alias("window_count"),
        money.to_cents(money.plus("spent", "spend")).alias("window_amount"),
    )


def detect_bursts(
    raw: DataFrame, window_seconds: int = 600, min_purchases: int = 5
) -> DataFrame:
    """Find cleaned rows whose customer made at least ``min_purchases`` in the trailing window.

    Most time buckets hold too few of a customer's purchases to qualify and are pruned first.
    """
    window_micros = window_seconds * SECOND_MICROS
    purchases = materialize(_timestamped_purchases(raw))
    bucketed = _assign_overlapping_buckets(purchases, window_micros)
    candidate_buckets = materialize(
        bucketed.groupBy(*_CUSTOMER_BUCKET_KEY)
        .count()
        .filter(col("count") >= min_purchases)
        .select(
            *_CUSTOMER_BUCKET_KEY,
            (col("count") > _SKEW_THRESHOLD_ROWS).alias("is_crowded"),
        )
    )
    candidates = materialize(
        join_lookup(bucketed, candidate_buckets, _CUSTOMER_BUCKET_KEY)
    )
    release(purchases, candidate_buckets)
    bursts = _sliding_window_totals(candidates, window_micros).filter(
        col("window_count") >= min_purchases
    )
    event_time = timestamp_micros("micros").alias("event_time")
    return join_lookup(
        candidates.filter("at_home"), bursts, [*_CUSTOMER_BUCKET_KEY, "micros"]
    ).select("seq", "customer_id", event_time, "window_count", "window_amount")


def group_linked_customers(raw: DataFrame) -> DataFrame:
    """Group customers into connected components by shared transaction ids.

    Customers that share a transaction id are linked only to its minimum customer id, which
    yields the same components as linking all pairs.
    """
    customer_rows = raw.filter(has_customer()).select("customer_id", *TRANSACTION_KEY)
    keyed_rows = customer_rows.dropna(subset=TRANSACTION_KEY)
    shared_ids = materialize(
        keyed_rows.groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter(col("least") != col("greatest"))
    )
    edges = join_lookup(keyed_rows, shared_ids, TRANSACTION_KEY).select(
        "customer_id", "least"
    )
    members = connected_components(edges.toDF("a", "b"))
    release(shared_ids)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    grouped = join_lookup(members, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customer_rows.select("customer_id")
        .distinct()
        .join(grouped, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
