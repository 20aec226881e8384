"""Run the streaming jobs by replaying the tables in a data folder.

Each job is stopped after every micro-batch and resumed from its checkpoint. Its tables are written
to scratch space, and the result is read back from them.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money
from tillroll.operators.cleaning import CLEANING_COLUMNS
from tillroll.schemas import (
    PURCHASE_COLUMNS,
    TOTALS_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
)
from tillroll.session import small_file_settings
from tillroll.sources.datasets import load
from tillroll.sources.deliveries import restore_files
from tillroll.sources.landing import select_fields_with_position
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import Table
from tillroll.streaming import loading, lookups, monitor, spend
from tillroll.streaming.increments import StreamConfig
from tillroll.streaming.replay import (
    MICRO_BATCH_COUNT,
    ReplaySource,
    assign_micro_batch_number,
    replay,
)

_FULL_ROW_COLUMNS = ["seq", *TRANSACTION_COLUMNS]
_TIMED_ROW_COLUMNS = [*CLEANING_COLUMNS, "transaction_date"]


class _Workspace:
    """Fresh scratch paths for one job's result table, side table and checkpoint."""

    def __init__(self, spark: SparkSession):
        root = create_scratch_folder(spark, "stream")
        self._spark = spark
        self.result = f"{root}/result"
        self.side_table = f"{root}/side"
        self.progress = StreamConfig(f"{root}/checkpoint")

    def read(self) -> DataFrame:
        return Table(self._spark, self.result).read(with_notes=True)


def _replay_bronze(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    start: Callable[[DataFrame], StreamingQuery],
    numbers: Sequence[int] = range(MICRO_BATCH_COUNT),
) -> None:
    source = ReplaySource(
        load(spark, data_dir, "bronze_transactions").select(*columns), "seq"
    )
    replay(source.deliver, partial(start, source.stream), numbers)


def _round_totals_to_cents(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_amount", money.to_cents("spend")).drop("spend")


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after ingesting the landing files in several deliveries."""
    workspace = _Workspace(spark)
    landing_folder = create_scratch_folder(spark, "landing")
    lines = load(spark, data_dir, "landing_lines")
    batch_number_col = assign_micro_batch_number(lines, "file_id")
    with small_file_settings(spark):
        replay(
            lambda batch_number: restore_files(
                lines.filter(batch_number_col == batch_number), landing_folder
            ),
            partial(
                loading.load_landing_files,
                spark,
                landing_folder,
                workspace.result,
                workspace.progress,
            ),
        )
    return select_fields_with_position(loading.read_bronze(spark, workspace.result))


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows of the raw stream, deduplicated by transaction id."""
    workspace = _Workspace(spark)
    start = partial(
        loading.load_clean_rows, cleaned=workspace.result, progress=workspace.progress
    )
    _replay_bronze(spark, data_dir, _FULL_ROW_COLUMNS, start)
    return workspace.read()


def stream_serve_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions serving table after replaying bronze, newest micro-batch first."""
    workspace = _Workspace(spark)
    start = partial(
        loading.serve_rows,
        served=workspace.result,
        quarantine=workspace.side_table,
        progress=workspace.progress,
        initial_rows=load(spark, data_dir, "served_transactions"),
    )
    *earlier_batches, latest_batch = range(MICRO_BATCH_COUNT)
    _replay_bronze(
        spark,
        data_dir,
        _FULL_ROW_COLUMNS,
        start,
        numbers=[latest_batch, *earlier_batches],
    )
    return workspace.read()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals serving table after processing the whole raw stream."""
    workspace = _Workspace(spark)
    table_paths = {"served": workspace.result, "quarantine": workspace.side_table}
    start = partial(spend.keep_daily_totals, **table_paths, progress=workspace.progress)
    _replay_bronze(spark, data_dir, _FULL_ROW_COLUMNS, start)
    return workspace.read().select(*TOTALS_COLUMNS)


def stream_hourly_merchant_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per merchant and hour for the rows of the raw stream that arrived on time."""
    workspace = _Workspace(spark)
    start = partial(
        spend.keep_hourly_spend,
        known_merchants=load(spark, data_dir, "known_merchants"),
        hourly=workspace.result,
        untimely=workspace.side_table,
        progress=workspace.progress,
    )
    _replay_bronze(spark, data_dir, [*_FULL_ROW_COLUMNS, "landed_at"], start)
    return _round_totals_to_cents(workspace.read())


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defect rates of the raw stream over sliding three-day windows."""
    workspace = _Workspace(spark)
    start = partial(
        monitor.monitor_defects, windows=workspace.result, progress=workspace.progress
    )
    _replay_bronze(spark, data_dir, ["seq", "landed_at", *PURCHASE_COLUMNS], start)
    return workspace.read()


def stream_daily_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a customer's daily running total exceeded 1,000."""
    workspace = _Workspace(spark)
    table_paths = {"alerts": workspace.result, "running_totals": workspace.side_table}
    start = partial(
        spend.raise_limit_alerts, **table_paths, progress=workspace.progress
    )
    _replay_bronze(spark, data_dir, _TIMED_ROW_COLUMNS, start)
    return workspace.read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shopping sessions after processing the whole raw stream."""
    workspace = _Workspace(spark)
    start = partial(
        spend.keep_sessions, sessions=workspace.result, progress=workspace.progress
    )
    _replay_bronze(spark, data_dir, _TIMED_ROW_COLUMNS, start)
    return _round_totals_to_cents(workspace.read())


def stream_pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each lookup request, matched against transactions as they landed."""
    workspace = _Workspace(spark)
    raw = load(spark, data_dir, "bronze_transactions")
    request_source = ReplaySource(
        load(spark, data_dir, "lookup_requests"), "requested_at"
    )
    arrival_source = ReplaySource(
        raw.select("seq", "landed_at", *TRANSACTION_KEY), "landed_at"
    )

    def deliver_batch(batch_number: int) -> None:
        request_source.deliver(batch_number)
        arrival_source.deliver(batch_number)

    args = (
        request_source.stream,
        arrival_source.stream,
        workspace.result,
        workspace.side_table,
        workspace.progress,
    )
    replay(deliver_batch, partial(lookups.answer_lookups, *args))
    return workspace.read().select("request_id", "status", "seq", "wait_seconds")
