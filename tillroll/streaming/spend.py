"""Streaming aggregations of cleaned purchases by customer and day, merchant and hour, and session.

Purchases can arrive arbitrarily late, so a watermark can never finalize the results. They are
stored in tables instead of streaming state, and each micro-batch upserts only the keys it changes.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money
from tillroll.functions.dates import (
    purchase_day,
    purchase_instant,
    time_bucket,
    utc_hour_start,
)
from tillroll.operators.cleaning import merge_partial_totals, to_partial_totals
from tillroll.operators.joins import (
    broadcast_if_small,
    join_lookup,
    with_known_merchant,
)
from tillroll.operators.ordered import (
    row_count,
    seq_block,
    spend_fold,
    with_prefix_aggregates,
)
from tillroll.plans.serving import TOTALS_LAYOUT
from tillroll.plans.silver import RUNNING_TOTALS_LAYOUT, add_to_totals
from tillroll.schemas import TOTALS_COLUMNS, TOTALS_KEY
from tillroll.sources.scratch import staged
from tillroll.sources.tables import Layout, Table
from tillroll.streaming.increments import (
    StreamConfig,
    MicroBatchId,
    for_each_clean_micro_batch,
)
from tillroll.streaming.periods import (
    FOUR_WEEKS,
    to_micros,
    period_sql,
    find_nearby_periods,
)

DAILY_LIMIT = 1000
SESSION_GAP = datetime.timedelta(minutes=30)
MAX_ARRIVAL_DELAY = datetime.timedelta(hours=48)
MAX_ARRIVAL_LEAD = datetime.timedelta(hours=1)

# Columns needed, in addition to those that cleaning keeps, to quarantine a complete row.
_OTHER_FIELDS = ["transaction_date", "merchant"]

HOURLY_LAYOUT = Layout(
    ["hour_start", "merchant"], split_by=period_sql("hour_start", FOUR_WEEKS)
)
# A session may span periods, so its partition value includes both its first and last period.
SESSIONS_LAYOUT = Layout(
    ["customer_id", "session_start", "session_end"],
    split_by=(
        f"concat({period_sql('session_start', FOUR_WEEKS)}, '_',"
        f" {period_sql('session_end', FOUR_WEEKS)})"
    ),
)


def get_running_totals_path(progress: StreamConfig) -> str:
    """Return the path where :func:`keep_daily_totals` stores its unrounded running totals."""
    return f"{progress.checkpoint}/running_totals"


def keep_daily_totals(
    raw: DataFrame, served: str, quarantine: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain the daily totals serving table.

    Late rows update their day's total; undated rows are quarantined. As in a batch run, a key's
    total over the whole stream overwrites the value in the serving table.
    """
    spark = raw.sparkSession
    serving_table = Table(spark, served, TOTALS_LAYOUT)
    quarantine_table = Table(spark, quarantine)
    running_totals_table = Table(
        spark, get_running_totals_path(progress), RUNNING_TOTALS_LAYOUT
    )

    def process_batch(purchases: DataFrame, batch_id: MicroBatchId) -> None:
        quarantine_table.append(
            purchases.filter(col("day").isNull()).drop("day"), batch_id.token
        )
        dated = purchases.dropna(subset="day").withColumn(
            "transaction_date", col("day")
        )
        updated_totals = add_to_totals(running_totals_table, dated, batch_id.token)
        serving_table.append(updated_totals.select(*TOTALS_COLUMNS), batch_id.token)

    extra_columns = [*_OTHER_FIELDS, purchase_day().alias("day")]
    return for_each_clean_micro_batch(raw, extra_columns, progress, process_batch)


def keep_hourly_spend(
    raw: DataFrame,
    known_merchants: DataFrame,
    hourly: str,
    untimely: str,
    progress: StreamConfig,
) -> StreamingQuery:
    """Maintain spend per merchant and UTC hour of purchase.

    Lateness is measured against each row's ``landed_at`` rather than a watermark, so the result
    does not depend on micro-batch boundaries. Rows that are late, early or missing a timestamp go
    to the ``untimely`` table.
    """
    spark = raw.sparkSession
    key_columns = HOURLY_LAYOUT.key
    hourly_table = Table(spark, hourly, HOURLY_LAYOUT)
    quarantine_table = Table(spark, untimely)
    delay_micros = unix_micros("landed_at") - unix_micros("instant")
    is_on_time = col("instant").isNotNull() & delay_micros.between(
        -to_micros(MAX_ARRIVAL_LEAD), to_micros(MAX_ARRIVAL_DELAY)
    )

    def process_batch(purchases: DataFrame, batch_id: MicroBatchId) -> None:
        quarantine_table.append(purchases.filter(~is_on_time), batch_id.token)
        on_time = purchases.filter(is_on_time).withColumn(
            "hour_start", utc_hour_start("instant")
        )
        partial_totals = to_partial_totals(
            with_known_merchant(on_time, known_merchants), *key_columns
        )
        if hourly_table.exists():
            partial_totals = partial_totals.unionByName(
                hourly_table.look_up(partial_totals)
            )
        hourly_table.append(
            merge_partial_totals(partial_totals, *key_columns), batch_id.token
        )

    extra_columns = [*_OTHER_FIELDS, "landed_at", purchase_instant().alias("instant")]
    return for_each_clean_micro_batch(raw, extra_columns, progress, process_batch)


def find_limit_crossings(purchases: DataFrame, limit: float) -> DataFrame:
    """Return the purchase that takes the running total above the limit for each customer and day.

    Each purchase must include its day's starting totals, ``earlier_count`` and ``earlier_spend``.
    """
    amount = money.exact("amount")
    running_totals = with_prefix_aggregates(
        purchases,
        TOTALS_KEY,
        ["seq"],
        seq_block(),
        ahead=row_count(),
        since=spend_fold(amount),
    )
    return (
        running_totals.withColumn("before", money.plus("earlier_spend", "since"))
        .withColumn("after", money.plus("before", amount))
        .filter(money.exceeds("after", limit) & ~money.exceeds("before", limit))
        .select(
            *TOTALS_KEY,
            col("seq").alias("trigger_seq"),
            (col("earlier_count") + col("ahead") + 1).alias("transactions"),
            money.to_cents("after").alias("running_total"),
        )
    )


def raise_limit_alerts(
    raw: DataFrame,
    alerts: str,
    running_totals: str,
    progress: StreamConfig,
    limit: float = DAILY_LIMIT,
) -> StreamingQuery:
    """Append one alert per customer and day, in the micro-batch where spend first exceeds the limit.

    The running totals identify the few keys that have just crossed the limit. Only their purchases
    are sorted to find the one that triggered the alert.
    """
    spark = raw.sparkSession
    alerts_table = Table(spark, alerts)
    totals_table = Table(spark, running_totals, RUNNING_TOTALS_LAYOUT)
    has_crossed_limit = money.exceeds("spend", limit) & ~money.exceeds(
        "earlier_spend", limit
    )
    earlier_count = (col("transactions") - col("added_rows")).alias("earlier_count")

    def process_batch(purchases: DataFrame, batch_id: MicroBatchId) -> None:
        dated = purchases.dropna(subset="transaction_date")
        updated_totals = add_to_totals(totals_table, dated, batch_id.token)
        newly_over_limit = updated_totals.filter(has_crossed_limit).select(
            *TOTALS_KEY, earlier_count, "earlier_spend"
        )
        with staged(spark, newly_over_limit) as alert_days:
            alerts_table.append(
                find_limit_crossings(join_lookup(dated, alert_days, TOTALS_KEY), limit),
                batch_id.token,
            )

    extra_columns = [purchase_day().alias("transaction_date")]
    return for_each_clean_micro_batch(raw, extra_columns, progress, process_batch)


def _aggregate_session_spans(
    sessions: DataFrame, group_key: str, *extra_aggregates: Column
) -> DataFrame:
    spans = sessions.groupBy("customer_id", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transactions").alias("transactions"),
        money.add_up("spend").alias("spend"),
        *extra_aggregates,
    )
    return spans.drop(group_key)


def build_session_fragments(purchases: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """Pre-aggregate each customer's purchases into time buckets of length ``gap``.

    Purchases in one bucket always share a session. This limits each customer to one row per
    bucket before any window function runs.
    """
    partial_totals = to_partial_totals(
        purchases,
        "customer_id",
        time_bucket("instant", to_micros(gap)).alias("slot"),
        col("instant").alias("session_start"),
        col("instant").alias("session_end"),
    )
    return _aggregate_session_spans(partial_totals, "slot")


def merge_sessions(
    existing_sessions: DataFrame, fragments: DataFrame, gap: datetime.timedelta
) -> DataFrame:
    """Merge each customer's existing sessions and new fragments that are at most ``gap`` apart.

    Returns only sessions that contain a new fragment. The ``absorbs`` column lists the spans of
    the existing sessions merged into each.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros("session_start") - unix_micros(
        max_previous_end
    ) > to_micros(gap)
    sessionized = (
        existing_sessions.withColumn("span", struct("session_start", "session_end"))
        .unionByName(fragments, allowMissingColumns=True)
        .withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(customer_window))
    )
    old_spans = collect_list("span")
    is_changed = count("span") < count("*")
    merged = _aggregate_session_spans(
        sessionized, "session", old_spans.alias("absorbs"), is_changed.alias("changed")
    )
    return merged.filter("changed").drop("changed")


def _get_superseded_sessions(sessions: DataFrame) -> DataFrame:
    superseded_spans = array_remove("absorbs", struct("session_start", "session_end"))
    return sessions.select("customer_id", inline(superseded_spans))


def _overlaps_any_period(partition: str, periods: list[int]) -> bool:
    first, last = map(int, partition.split("_"))
    return any(first <= period <= last for period in periods)


def keep_sessions(
    raw: DataFrame,
    sessions: str,
    progress: StreamConfig,
    gap: datetime.timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each customer's shopping sessions. Late rows may extend or merge existing sessions."""
    table = Table(raw.sparkSession, sessions, SESSIONS_LAYOUT)

    def process_batch(purchases: DataFrame, batch_id: MicroBatchId) -> None:
        timestamped = purchases.dropna(subset="instant")
        fragments = build_session_fragments(timestamped, gap)
        periods, row_count = find_nearby_periods(
            timestamped, "instant", gap, FOUR_WEEKS
        )
        partitions = table.create(fragments.schema).partitions()
        affected_partitions = [
            partition
            for partition in partitions
            if _overlaps_any_period(partition, periods)
        ]
        customers = broadcast_if_small(
            timestamped.select("customer_id").distinct(), row_count
        )
        merged = merge_sessions(
            table.read(affected_partitions, customers), fragments, gap
        )
        with staged(raw.sparkSession, merged) as updates:
            table.append(
                updates.drop("absorbs"),
                batch_id.token,
                removed=_get_superseded_sessions(updates),
            )

    return for_each_clean_micro_batch(
        raw, [purchase_instant().alias("instant")], progress, process_batch
    )
