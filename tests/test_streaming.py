"""Tests for streaming crash recovery, micro-batch boundaries and chained streams."""

import contextlib
import datetime
import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, count_rows_on_disk, run_sql, tuples
from tillroll.functions import money
from tillroll.functions.duckdb_sql import (
    CLEAN,
    FIELDS,
    RECORDS,
    daily_totals,
    deduplicate_by_id,
)
from tillroll.operators.duckdb_sql import CLEAN_ROWS
from tillroll.plans.serving import set_up_serving
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import TOTALS_COLUMNS
from tillroll.session import settings
from tillroll.sources import files
from tillroll.sources.datasets import SCHEMAS, load
from tillroll.sources.deliveries import restore_files
from tillroll.sources.tables import Table
from tillroll.streaming import duckdb_sql, loading, lookups, monitor, spend
from tillroll.streaming.increments import StreamConfig
from tillroll.streaming.jobs import compact_stream_tables, start_stream
from tillroll.streaming.replay import ReplaySource, replay
from tillroll.streaming.seen import SeenIds

NOON = datetime.datetime(2024, 3, 5, 12, tzinfo=datetime.timezone.utc)


def make_purchase(
    seq: int, customer_id: str, event_time: str | None, amount: float = 600.0
) -> tuple:
    """Build a raw transaction row with a landing time of :data:`NOON`."""
    return seq, 1, 1, NOON, f"T{seq}", customer_id, amount, event_time, "SHOP"


class FileStreamSource:
    """A Parquet streaming source that exposes rows appended with ``send`` as ``stream``."""

    def __init__(self, frame, folder, table: str = "bronze_transactions"):
        self._make = lambda rows: frame(SCHEMAS[table], rows)
        self._folder = str(folder)
        folder.mkdir(parents=True)
        empty_df = self._make([])
        self.stream = empty_df.sparkSession.readStream.schema(empty_df.schema).parquet(
            self._folder
        )

    def send(self, *rows: tuple) -> None:
        self._make(list(rows)).coalesce(1).write.parquet(self._folder, mode="append")


@pytest.fixture
def raw(spark, awkward_dir):
    return load(spark, awkward_dir, "bronze_transactions")


@pytest.fixture
def progress(tmp_path) -> StreamConfig:
    return StreamConfig(f"{tmp_path}/checkpoint")


@pytest.fixture
def result(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/result")


@pytest.fixture
def side(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/side")


@contextlib.contextmanager
def crash_after_writing(table_name: str):
    """Inject a failure after the next write to the named table and assert that the stream fails."""
    target_cls, method_name = (
        (SeenIds, "add") if table_name == "seen_ids" else (Table, "append")
    )
    original_write = getattr(target_cls, method_name)

    def write_then_crash(table, df, *token, **options):
        write_result = original_write(table, df, *token, **options)
        if token and (target_cls is SeenIds or table.location.endswith(table_name)):
            raise OSError("power cut")
        return write_result

    with (
        mock.patch.object(target_cls, method_name, write_then_crash),
        pytest.raises(StreamingQueryException, match="power cut"),
    ):
        yield


def test_alerts_are_written_exactly_once_across_crashes(
    awkward_dir, raw, progress, result, side
):
    source = ReplaySource(raw, "seq")
    args = (source.stream, result.location, side.location, progress)
    for batch_index, table_name in enumerate(["side", "result", "seen_ids"]):
        source.deliver(batch_index)
        with crash_after_writing(table_name):
            spend.raise_limit_alerts(*args).awaitTermination()
        spend.raise_limit_alerts(*args).awaitTermination()
    assert_same_rows(result.read(), run_sql(awkward_dir, duckdb_sql.LIMIT_ALERTS))


def test_daily_totals_do_not_double_count_after_crash(
    awkward_dir, raw, progress, result, side
):
    source = ReplaySource(raw, "seq")
    args = (source.stream, result.location, side.location, progress)
    for batch_index, table_name in enumerate(["side", "running_totals", "result"]):
        source.deliver(batch_index)
        with crash_after_writing(table_name):
            spend.keep_daily_totals(*args).awaitTermination()
        spend.keep_daily_totals(*args).awaitTermination()
    expected_totals = run_sql(awkward_dir, duckdb_sql.DATED_DAILY_TOTALS)
    assert_same_rows(result.read().select(*TOTALS_COLUMNS), expected_totals)
    expected_undated = run_sql(
        awkward_dir, f"SELECT seq FROM {CLEAN} WHERE day IS NULL"
    )
    assert_same_rows(side.read().select("seq"), expected_undated)


def test_invalid_event_times_are_quarantined_once_across_crashes(
    frame, progress, result, side, tmp_path
):
    source = FileStreamSource(frame, tmp_path / "feed")
    merchants_df = frame(SCHEMAS["known_merchants"], [("SHOP", None)])
    args = (source.stream, merchants_df, result.location, side.location, progress)
    boundary_times = ["2024-03-03T12:00:00Z", "2024-03-05T13:00:00Z"]
    invalid_times = ["2024-03-03T11:59:59Z", "2024-03-05T13:00:01Z", "2024-03-05", None]
    for first_seq, table_name in ((0, "side"), (10, "result")):
        times = enumerate([*boundary_times, *invalid_times], first_seq)
        source.send(*[make_purchase(seq, "C1", time, 0.004) for seq, time in times])
        with crash_after_writing(table_name):
            spend.keep_hourly_spend(*args).awaitTermination()
    spend.keep_hourly_spend(*args).awaitTermination()
    hours = [NOON + datetime.timedelta(hours=offset) for offset in (-48, 1)]
    hourly_df = result.read().withColumn("spend", money.to_cents("spend"))
    assert tuples(hourly_df) == [(hour, "SHOP", 2, 0.01) for hour in hours]
    assert tuples(side.read().select("seq")) == [
        (seq,) for seq in (2, 3, 4, 5, 12, 13, 14, 15)
    ]


def test_late_row_merges_sessions_across_crash(frame, progress, result, tmp_path):
    source = FileStreamSource(frame, tmp_path / "feed")
    for first_seq, times in (
        (0, ["08:00", "09:00", "11:00"]),
        (10, ["08:30", "11:00"]),
    ):
        source.send(
            *[
                make_purchase(n, "C1", f"05/03/2024 {t}")
                for n, t in enumerate(times, first_seq)
            ]
        )
        with crash_after_writing("result"):
            spend.keep_sessions(
                source.stream, result.location, progress
            ).awaitTermination()
    result.compact()
    spend.keep_sessions(source.stream, result.location, progress).awaitTermination()
    sessions = [
        (start.hour, end.hour, count)
        for _, start, end, count, _ in tuples(result.read())
    ]
    assert sessions == [(8, 9, 3), (11, 11, 2)]


@pytest.mark.parametrize(
    ("job", "rows_written"),
    # Counts include result rows plus the seen ID, running total or superseded session row.
    [("served", 1), ("totals", 3), ("alerts", 3), ("sessions", 3), ("lookups", 2)],
)
def test_micro_batch_writes_only_changed_rows(frame, tmp_path, job, rows_written):
    purchases = FileStreamSource(frame, tmp_path / "raw")
    requests = FileStreamSource(frame, tmp_path / "asked", "lookup_requests")
    work_dir = tmp_path / "work"
    tables = (f"{work_dir}/result", f"{work_dir}/side")
    config = StreamConfig(f"{work_dir}/checkpoint")
    start_query = {
        "served": lambda: loading.serve_rows(purchases.stream, *tables, config),
        "totals": lambda: spend.keep_daily_totals(purchases.stream, *tables, config),
        "alerts": lambda: spend.raise_limit_alerts(purchases.stream, *tables, config),
        "sessions": lambda: spend.keep_sessions(purchases.stream, tables[0], config),
        "lookups": lambda: lookups.answer_lookups(
            requests.stream, purchases.stream, *tables, config
        ),
    }[job]
    purchases.send(
        *[make_purchase(seq, f"C{seq}", "2024-03-05T08:00:00Z") for seq in range(500)]
    )
    requests.send(*[(seq, NOON, f"T{seq}") for seq in range(501)])
    start_query().awaitTermination()
    initial_count = count_rows_on_disk(work_dir)
    purchases.send(make_purchase(500, "C7", "2024-03-05T08:10:00Z"))
    start_query().awaitTermination()
    assert count_rows_on_disk(work_dir) - initial_count == rows_written


def test_window_state_recovers_after_crash(awkward_dir, raw, progress, result):
    source = ReplaySource(raw, "seq", count=2)
    source.deliver(1)
    with crash_after_writing("result"):
        monitor.monitor_defects(
            source.stream, result.location, progress
        ).awaitTermination()
    source.deliver(0)
    monitor.monitor_defects(source.stream, result.location, progress).awaitTermination()
    assert_same_rows(result.read(), run_sql(awkward_dir, duckdb_sql.DEFECT_WINDOWS))


def test_large_and_small_micro_batches_are_deduplicated_against_history(
    awkward_dir, raw, progress, result
):
    source = ReplaySource(raw, "seq", count=40)
    for batch_indices in (range(20), range(20, 39), [39]):
        for batch_index in batch_indices:
            source.deliver(batch_index)
        loading.load_clean_rows(
            source.stream, result.location, progress
        ).awaitTermination()
    assert_same_rows(result.read(), run_sql(awkward_dir, CLEAN_ROWS))


def test_redelivered_rows_are_served_and_quarantined_once(
    spark, awkward_dir, raw, progress, result, side, tmp_path
):
    initial_df = load(spark, awkward_dir, "served_transactions")
    input_dir = f"{tmp_path}/watched"
    for batch_df in (raw, raw.filter("run_id < 0")):
        batch_df.write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(raw.schema).parquet(input_dir)
        query = loading.serve_rows(
            stream, result.location, side.location, progress, initial_df
        )
        query.awaitTermination()
    expected = run_sql(awkward_dir, duckdb_sql.TRANSACTIONS_WITH_SOURCE_SEQ)
    assert_same_rows(result.read(with_notes=True), expected)
    null_key_df = raw.filter("transaction_id IS NULL")
    assert tuples(side.read().select("source_seq")) == tuples(null_key_df.select("seq"))


@pytest.mark.parametrize("turns", [["asking", "landing"], ["landing", "asking"]])
def test_lookup_results_are_independent_of_stream_arrival_order(
    spark, awkward_dir, raw, progress, result, side, turns
):
    requests = ReplaySource(
        load(spark, awkward_dir, "lookup_requests"), "requested_at", count=1
    )
    sources = {"asking": requests, "landing": ReplaySource(raw, "landed_at", count=1)}
    streams = [source.stream for source in sources.values()]
    replay(
        lambda step: sources[turns[step]].deliver(0),
        lambda: lookups.answer_lookups(
            *streams, result.location, side.location, progress
        ),
        numbers=[0, 1],
    )
    expected = run_sql(awkward_dir, duckdb_sql.LOOKUP_OUTCOMES)
    assert_same_rows(result.read().select(*expected.column_names), expected)


def test_streamed_files_update_serving_tables(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(str(tmp_path), "streamed")
    landing_dir = f"{tmp_path}/landing"
    set_up_serving(spark, warehouse)
    lines_df = load(spark, awkward_dir, "landing_lines")
    # The second delivery contains only a header.
    for predicate in ("file_id < 0", "file_id = 0", "file_id > 0"):
        assert warehouse.served_totals in compact_stream_tables(spark, warehouse)
        restore_files(lines_df.filter(predicate), landing_dir)
        start_stream(spark, "bronze", landing_dir, warehouse).awaitTermination()
        start_stream(
            spark, "totals", warehouse.derived("bronze"), warehouse
        ).awaitTermination()
    assert files.list_names(
        spark, StreamConfig(warehouse.checkpoint("totals")).seen_ids
    ) == ["8.2"]
    start_stream(
        spark, "transactions", warehouse.derived("bronze"), warehouse
    ).awaitTermination()
    totals_sql = f"FROM {daily_totals(RECORDS)} WHERE transaction_date IS NOT NULL"
    assert_same_rows(
        spark.table("streamed.daily_customer_totals"), run_sql(awkward_dir, totals_sql)
    )
    rows_sql = f"SELECT {FIELDS} FROM {deduplicate_by_id(RECORDS, 'seq DESC')} WHERE transaction_id NOTNULL"
    assert_same_rows(
        spark.table("streamed.customer_transactions"), run_sql(awkward_dir, rows_sql)
    )


def test_file_is_loaded_once_when_micro_batch_is_retried(spark, progress, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "batch_1.csv").write_text("header\nT1\n")
    args = (spark, f"{tmp_path}/landing", f"{tmp_path}/bronze")
    with (
        mock.patch(
            "tillroll.sources.files.OwnFolder.remove", side_effect=OSError("power cut")
        ),
        pytest.raises(StreamingQueryException, match="power cut"),
    ):
        loading.load_landing_files(*args, progress).awaitTermination()
    assert loading.read_bronze(spark, args[-1]).count() == 1
    loading.load_landing_files(*args, progress).awaitTermination()
    assert tuples(Table(spark, args[-1]).read().select("transaction_id")) == [("T1",)]
    with pytest.raises(FileExistsError):
        loading.load_landing_files(
            *args, StreamConfig(f"{tmp_path}/another checkpoint")
        )


@pytest.mark.parametrize("moves_before_power_cut", [0, 1])
def test_seen_id_compaction_bounds_file_count_and_preserves_ids(
    spark, frame, tmp_path, moves_before_power_cut
):
    def make_ids_df(*ids: str | None):
        return frame("seq bigint, transaction_id string", list(enumerate(ids)))

    def move_or_fail(*args, move=files.move) -> None:
        if mock_move.call_count > moves_before_power_cut:
            raise OSError("power cut")
        move(*args)

    def get_unseen_on_retry() -> list[tuple]:
        return tuples(
            SeenIds(spark, str(tmp_path)).first_unseen(
                make_ids_df(*old_ids, "last", "new"), 2
            )
        )

    old_ids = [None, *[f"T{number}" for number in range(40)]]
    seen_ids = SeenIds(spark, str(tmp_path))
    for batch_id, ids in (
        (0, old_ids[:20]),
        (1, old_ids[20:]),
        (1, old_ids[20:]),
        (2, ["last"]),
    ):
        seen_ids.add(make_ids_df(*ids), batch_id)
    with mock.patch.object(files, "move", side_effect=move_or_fail) as mock_move:
        with pytest.raises(OSError, match="power cut"):
            seen_ids.compact()
    assert get_unseen_on_retry() == [(41, "last"), (42, "new")]

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert SeenIds(spark, str(tmp_path)).compact() == 42
    assert len(list(tmp_path.glob("[0-9]*/month=*/*.parquet"))) == 3
    assert get_unseen_on_retry() == [(41, "last"), (42, "new")]


def test_backlog_is_fully_loaded_in_bounded_micro_batches(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for batch_id in (1, 2, 3):
        (landing_dir / f"batch_{batch_id}.csv").write_text(f"header\nT{batch_id}\n")
        os.utime(
            landing_dir / f"batch_{batch_id}.csv", (0, NOON.timestamp() + batch_id)
        )
    start_stream(
        spark, "bronze", str(landing_dir), warehouse, max_files=2
    ).awaitTermination()
    bronze_df = loading.read_bronze(spark, warehouse.derived("bronze"))
    assert tuples(bronze_df.select("run_id", "transaction_id")) == [
        (1, "T1"),
        (1, "T2"),
        (2, "T3"),
    ]
    with pytest.raises(ValueError):
        start_stream(
            spark, "totals", warehouse.derived("bronze"), warehouse, max_files=2
        )
