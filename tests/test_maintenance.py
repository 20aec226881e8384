"""Tests for maintenance and lookups of stored totals: idempotency, recovery and file layout."""

import datetime
from operator import itemgetter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.brute_force import group_by
from tests.compare import (
    assert_same_rows,
    to_records,
    count_rows_on_disk,
    run_sql,
    tuples,
)
from tillroll.plans import duckdb_sql, lookups, maintenance, serving, silver
from tillroll.plans.queries import ARCHIVE_CUTOFF, BACKFILL_DAYS
from tillroll.schemas import TOTALS_COLUMNS
from tillroll.session import settings
from tillroll.sources.datasets import SCHEMAS, load, location
from tillroll.sources.tables import Table


@pytest.fixture
def served(spark, awkward_dir, tmp_path) -> Table:
    table = serving.get_or_create_totals_table(spark, f"{tmp_path}/served")
    table.append(load(spark, awkward_dir, "served_totals"))
    return table


def test_incremental_refresh_matches_full_recompute(spark, awkward_dir, tmp_path):
    raw_df = load(spark, awkward_dir, "bronze_transactions")
    bronze = Table(spark, f"{tmp_path}/bronze")
    totals = Table(spark, f"{tmp_path}/totals")
    for run_filter in ("run_id < 0", "run_id BETWEEN 0 AND 2", "run_id > 2"):
        bronze.append(raw_df.filter(run_filter))
        assert not silver.refresh_totals(
            spark, bronze.location, totals.location
        ).isEmpty()
    assert silver.refresh_totals(spark, bronze.location, totals.location).isEmpty()
    expected = run_sql(awkward_dir, duckdb_sql.DAILY_TOTALS)
    assert_same_rows(totals.read().select(*TOTALS_COLUMNS), expected)


def test_refresh_writes_only_changed_keys(spark, small_dir, tmp_path):
    raw_df = load(spark, small_dir, "bronze_transactions")
    bronze = Table(spark, f"{tmp_path}/bronze")
    is_latest_run = col("run_id") == raw_df.agg(F.max("run_id")).first()[0]
    change_counts = []
    for df in (raw_df.filter(~is_latest_run), raw_df.filter(is_latest_run)):
        bronze.append(df)
        change_counts.append(
            silver.refresh_totals(spark, bronze.location, f"{tmp_path}/totals").count()
        )
    assert 0 < change_counts[1] < change_counts[0]
    assert count_rows_on_disk(tmp_path / "totals") == sum(change_counts)


def test_backfill_writes_only_requested_date_range(spark, awkward_dir, served):
    bronze_path = location(awkward_dir, "bronze_transactions")
    maintenance.backfill_totals(spark, bronze_path, served.location, *BACKFILL_DAYS)
    written_df = spark.read.parquet(served.location).filter("increment > 1")
    min_date, max_date = written_df.agg(
        F.min("transaction_date"), F.max("transaction_date")
    ).first()
    assert BACKFILL_DAYS[0] <= min_date <= max_date <= BACKFILL_DAYS[1]


def test_backfill_is_idempotent_and_does_not_rewrite_other_months(
    spark, awkward_dir, served
):
    february_df = served.read(["2024-02-01"])
    bronze_path = location(awkward_dir, "bronze_transactions")
    for _ in range(2):
        result_df = maintenance.backfill_totals(
            spark, bronze_path, served.location, *BACKFILL_DAYS
        )
        assert_same_rows(result_df, run_sql(awkward_dir, duckdb_sql.BACKFILLED_TOTALS))
    assert served.read(["2024-02-01"]).inputFiles() == february_df.inputFiles()
    with pytest.raises(ValueError, match="reversed"):
        maintenance.backfill_totals(
            spark, bronze_path, served.location, *reversed(BACKFILL_DAYS)
        )


def test_archive_recovers_from_failure_between_writes(
    spark, awkward_dir, served, tmp_path
):
    args = (spark, served.location, f"{tmp_path}/archive", ARCHIVE_CUTOFF)
    with mock.patch.object(Table, "rewrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        maintenance.archive_totals(*args)
    assert Table(spark, f"{tmp_path}/archive").count() > 0
    expected = run_sql(awkward_dir, duckdb_sql.SERVED_AND_ARCHIVED_TOTALS)
    for _ in range(2):
        assert_same_rows(maintenance.archive_totals(*args), expected)


def test_month_can_be_archived_across_two_runs(spark, awkward_dir, served, tmp_path):
    for cutoff in (datetime.date(2024, 1, 15), ARCHIVE_CUTOFF):
        result_df = maintenance.archive_totals(
            spark, served.location, f"{tmp_path}/archive", cutoff
        )
    assert_same_rows(
        result_df, run_sql(awkward_dir, duckdb_sql.SERVED_AND_ARCHIVED_TOTALS)
    )


def test_serving_compacted_totals_matches_serving_silver(
    spark, awkward_dir, served, tmp_path
):
    compacted_path = f"{tmp_path}/compacted"
    maintenance.compact_totals(
        spark, location(awkward_dir, "silver_totals"), compacted_path
    )
    dates_df = (
        Table(spark, compacted_path)
        .read(["2024-04-01"])
        .select("transaction_date")
        .distinct()
    )
    assert tuples(dates_df) == [(datetime.date(2024, 4, 1),)]
    serving.serve_totals(
        spark, compacted_path, served.location, f"{tmp_path}/quarantine"
    )
    assert_same_rows(served.read(), run_sql(awkward_dir, duckdb_sql.UPSERTED_TOTALS))


def test_clustering_keeps_customer_contiguous_in_one_file_newest_first(
    spark, awkward_dir, tmp_path
):
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": 10,
    }
    with settings(spark, small_files_conf):
        source_path = location(awkward_dir, "served_totals")
        result_df = maintenance.cluster_totals(spark, source_path, str(tmp_path))
    assert_same_rows(
        result_df.select(*TOTALS_COLUMNS), load(spark, awkward_dir, "served_totals")
    )

    rows_by_file = {
        path.name: pq.read_table(path).to_pylist()
        for path in tmp_path.rglob("*.parquet")
    }
    assert len(rows_by_file) > 1
    for rows in group_by(to_records(result_df), itemgetter("customer_id")).values():
        rows.sort(key=itemgetter("transaction_date"), reverse=True)
        for offset, row in enumerate(rows):
            assert (row["row_no"], row["file_name"]) == (
                offset + 1,
                rows[0]["file_name"],
            )
            assert row["file_position"] == rows[0]["file_position"] + offset
            stored_row = rows_by_file[row["file_name"]][row["file_position"]]
            get_key = itemgetter("customer_id", "transaction_date")
            assert get_key(stored_row) == get_key(row)


def test_find_totals_returns_customer_history_newest_first(spark, served):
    history_df = lookups.find_totals(
        spark, served.location, "steady", datetime.date(2024, 1, 29)
    )
    assert [row["daily_total"] for row in history_df.collect()] == [16.0, 8.0, 4.0]


def test_find_transaction_prunes_to_one_month_partition(spark, frame, tmp_path):
    txn_ids = ["20240105080000000001123", "20240205080000000001123", "T1"]
    df = frame(
        SCHEMAS["served_transactions"],
        [(txn_id, "C1", 1.0, None, None) for txn_id in txn_ids],
    )
    serving.get_or_create_transactions_table(spark, str(tmp_path)).append(df)
    for txn_id in txn_ids:
        result_df = lookups.find_transaction(spark, str(tmp_path), txn_id)
        assert_same_rows(result_df, df.filter(col("transaction_id") == txn_id))
        assert len(result_df.inputFiles()) == 1
