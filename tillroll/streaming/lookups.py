"""Match a stream of lookup requests against the stream of incoming transactions.

A stream-stream join would pair every request for a hot id with every row of that id. Only the
earliest row within the tolerance is needed, so requests and arrivals are unioned into one
timeline per id instead.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import first_label, floor_div
from tillroll.functions.dates import MINUTE_MICROS, SECOND_MICROS
from tillroll.operators.joins import broadcast_if_small, join_lookup
from tillroll.operators.ordered import min_fold, with_prefix_aggregates
from tillroll.schemas import TRANSACTION_KEY
from tillroll.sources.scratch import staged
from tillroll.sources.tables import Layout, Table
from tillroll.streaming.increments import (
    StreamConfig,
    MicroBatchId,
    for_each_micro_batch,
)
from tillroll.streaming.periods import WEEK, to_micros, period_sql, find_nearby_periods

LOOKUP_TOLERANCE = datetime.timedelta(hours=24)

_REQUEST_COLUMNS = ["request_id", "requested_at", "transaction_id"]
_ARRIVAL_COLUMNS = ["seq", "landed_at", "transaction_id"]
_EVENT_KEY = ["transaction_id", "micros"]

OUTCOMES_LAYOUT = Layout(_REQUEST_COLUMNS, split_by=period_sql("requested_at", WEEK))
ARRIVALS_LAYOUT = Layout(split_by=period_sql("landed_at", WEEK))


def _opening(requests: DataFrame, reach: datetime.timedelta) -> DataFrame:
    """Add ``micros``, the start of each request's match window in epoch microseconds."""
    return requests.withColumn("micros", unix_micros("requested_at") - to_micros(reach))


def _build_timelines(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each requested id's window starts and arrival times, with the lowest ``seq`` at each."""
    requested_ids = requests.select(*TRANSACTION_KEY).distinct()
    arrival_events = join_lookup(
        arrivals, requested_ids, TRANSACTION_KEY, "left_semi"
    ).select(*TRANSACTION_KEY, unix_micros("landed_at").alias("micros"), "seq")
    return (
        arrival_events.unionByName(
            requests.select(*_EVENT_KEY), allowMissingColumns=True
        )
        .dropna(subset=TRANSACTION_KEY)
        .groupBy(*_EVENT_KEY)
        .agg(F.min("seq").alias("seq"))
    )


def _find_new_or_updated_requests(
    requests: DataFrame, timelines: DataFrame, reach: datetime.timedelta
) -> DataFrame:
    """Return requests that are new or have a match within ``reach`` that improves on their ``answer``."""
    arrival = when(col("seq").isNotNull(), struct("micros", "seq"))
    next_arrivals = with_prefix_aggregates(
        timelines,
        TRANSACTION_KEY,
        [desc("micros")],
        -floor_div("micros", MINUTE_MICROS),
        later=min_fold(arrival),
    ).select(*_EVENT_KEY, coalesce(arrival, "later").alias("found"))
    within_tolerance = next_arrivals.filter(
        col("found.micros") - col("micros") <= 2 * to_micros(reach)
    )
    matched = join_lookup(requests, within_tolerance, _EVENT_KEY, "left")
    earliest_match = least("answer", "found")
    is_changed = col("is_new") | ~earliest_match.eqNullSafe(col("answer"))
    return matched.filter(is_changed).withColumn("answer", earliest_match)


def _to_outcomes(requests: DataFrame) -> DataFrame:
    wait_micros = col("answer.micros") - unix_micros("requested_at")
    status = first_label(
        {"ready": wait_micros <= 0, "waited": wait_micros > 0}, otherwise="expired"
    )
    return requests.select(
        *_REQUEST_COLUMNS,
        "answer",
        status.alias("status"),
        "answer.seq",
        when(wait_micros <= 0, 0.0)
        .otherwise(wait_micros / SECOND_MICROS)
        .alias("wait_seconds"),
    )


def answer_lookups(
    requests: DataFrame,
    raw: DataFrame,
    outcomes: str,
    arrivals: str,
    progress: StreamConfig,
    reach: datetime.timedelta = LOOKUP_TOLERANCE,
) -> StreamingQuery:
    """Maintain one outcome per request: 'ready', 'waited' or, while unmatched, 'expired'.

    A request matches the earliest row with its id that landed within ``reach`` of the request
    time. The outcome is updated when a better match arrives, so either stream may run ahead of
    the other. ``arrivals`` is the path of the table of seen ids. Each micro-batch reads only its
    own ids from the weekly partitions within ``reach``, and upserts only the outcomes that change.
    """
    spark = raw.sparkSession
    outcomes_table = Table(spark, outcomes, OUTCOMES_LAYOUT)
    arrivals_table = Table(spark, arrivals, ARRIVALS_LAYOUT)
    null_answer = lit(None).cast("struct<micros bigint, seq bigint>").alias("answer")

    def process_batch(events: DataFrame, batch_id: MicroBatchId) -> None:
        arrivals_table.append(events.select(*_ARRIVAL_COLUMNS).dropna(), batch_id.token)
        event_times = events.select(
            coalesce("requested_at", "landed_at").alias("instant")
        )
        periods, row_count = find_nearby_periods(event_times, "instant", reach, WEEK)
        partitions = [str(week) for week in periods]
        ids = broadcast_if_small(events.select(*TRANSACTION_KEY).distinct(), row_count)
        incoming_requests = events.dropna(subset="request_id").select(
            *_REQUEST_COLUMNS, null_answer
        )
        existing_outcomes = outcomes_table.create(
            _to_outcomes(incoming_requests).schema
        ).read(partitions, ids)
        candidate_requests = (
            existing_outcomes.unionByName(incoming_requests, allowMissingColumns=True)
            .groupBy(*_REQUEST_COLUMNS)
            .agg(
                F.min("answer").alias("answer"), (count("status") == 0).alias("is_new")
            )
        )
        with (
            staged(spark, _opening(candidate_requests, reach)) as candidates,
            staged(
                spark,
                _build_timelines(candidates, arrivals_table.read(partitions, ids)),
            ) as timelines,
        ):
            outcomes_table.append(
                _to_outcomes(
                    _find_new_or_updated_requests(candidates, timelines, reach)
                ),
                batch_id.token,
            )

    events = requests.select(*_REQUEST_COLUMNS).unionByName(
        raw.select(*_ARRIVAL_COLUMNS), allowMissingColumns=True
    )
    return for_each_micro_batch(events, progress, process_batch)
