"""Tests that compare the catalog queries with their reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tillroll.analytics import duckdb_sql as analytics_sql
from tillroll.catalog import QUERIES
from tillroll.operators import duckdb_sql as operators_sql
from tillroll.plans import duckdb_sql as plans_sql
from tillroll.quality import duckdb_sql as quality_sql
from tillroll.sources import duckdb_sql as sources_sql
from tillroll.streaming import duckdb_sql as streaming_sql
from tillroll.synthetic import duckdb_sql as synthetic_sql

SQL = {
    "create_serving_tables": plans_sql.SERVING_TABLE_COLUMNS,
    "ingest_landing_to_bronze": sources_sql.LANDING_RECORDS,
    "serve_raw_transactions": plans_sql.UPSERTED_TRANSACTIONS,
    "daily_customer_totals": plans_sql.DAILY_TOTALS,
    "serve_daily_totals": plans_sql.UPSERTED_TOTALS,
    "etl_end_to_end": plans_sql.TOTALS_SERVED_AFTER_RUN,
    "etl_rerun_with_new_files": plans_sql.SILVER_AFTER_TWO_RUNS,
    "etl_restart_after_failure": plans_sql.SILVER_AFTER_RESTART,
    "stage_row_counts": plans_sql.STAGE_ROW_COUNTS,
    "upsert_transactions": plans_sql.UPSERTED_TRANSACTIONS,
    "upsert_daily_totals": plans_sql.UPSERTED_TOTALS,
    "upsert_keep_known_fields": plans_sql.TRANSACTIONS_WITH_KNOWN_FIELDS,
    "incremental_bronze_append": plans_sql.NEW_TRANSACTIONS,
    "incremental_totals_refresh": plans_sql.REFRESHED_TOTALS,
    "transaction_lookup": plans_sql.LOOKED_UP_TRANSACTIONS,
    "customer_history": plans_sql.REQUESTED_HISTORY,
    "customer_spend_as_of": plans_sql.AS_OF_AND_CURRENT_SPEND,
    "compact_silver": plans_sql.COMPACTED_SILVER,
    "totals_version_history": plans_sql.TOTAL_VERSIONS,
    "backfill_totals_range": plans_sql.BACKFILLED_TOTALS,
    "archive_old_totals": plans_sql.SERVED_AND_ARCHIVED_TOTALS,
    "trace_purchase_to_totals": plans_sql.TRACED_PURCHASES,
    "retract_delivery": plans_sql.TOTALS_CHANGED_BY_RETRACTION,
    "erase_inactive_customers": plans_sql.ROWS_BEFORE_AND_AFTER_ERASURE,
    "csv_landing_scan": sources_sql.LANDING_RECORDS,
    "export_csv_batches": sources_sql.EXPORTED_RECORDS,
    "table_scan": sources_sql.ALL_RAW_ROWS,
    "bronze_overwrite": sources_sql.FIRST_ROW_PER_ID,
    "silver_append": plans_sql.SILVER_WITH_NEXT_RUN,
    "dedup_transactions": operators_sql.FIRST_ROW_PER_ID,
    "clean_transactions": operators_sql.CLEAN_ROWS,
    "filter_positive_amount": operators_sql.ROWS_WITH_POSITIVE_AMOUNT,
    "filter_known_customer": operators_sql.ROWS_WITH_CUSTOMER,
    "parse_transaction_dates": operators_sql.DAYS_IN_BOTH_FORMATS,
    "parse_iso_date": operators_sql.ISO_DAYS,
    "parse_day_first_date": operators_sql.DAY_FIRST_DAYS,
    "parse_mixed_date": operators_sql.PARSED_DAYS,
    "derive_date_column": operators_sql.ROWS_WITH_PARSED_DAY,
    "rename_columns": operators_sql.ROWS_WITH_RENAMED_DAY,
    "round_total": operators_sql.BATCH_CONTROL_TOTALS,
    "sum_by_customer_day": operators_sql.UNCLEANED_DAILY_TOTALS,
    "inject_duplicate_ids": synthetic_sql.ROWS_WITH_DUPLICATE_IDS,
    "inject_negative_amounts": synthetic_sql.ROWS_WITH_NEGATIVE_AMOUNTS,
    "inject_null_customers": synthetic_sql.ROWS_WITH_NULL_CUSTOMERS,
    "inject_day_first_dates": synthetic_sql.ROWS_WITH_DAY_FIRST_DATES,
    "inject_outliers": synthetic_sql.ROWS_WITH_OUTLIERS,
    "landing_quarantine": quality_sql.QUARANTINED_RECORDS,
    "landing_file_audit": quality_sql.FILE_AUDIT,
    "resent_file_detection": quality_sql.RESENT_FILES,
    "column_profile": quality_sql.COLUMN_PROFILE,
    "rejected_transactions": quality_sql.REJECTED_ROWS,
    "batch_quality_gate": quality_sql.BATCH_VERDICTS,
    "duplicate_id_conflicts": quality_sql.ID_CONFLICTS,
    "dedup_survivor_impact": quality_sql.DEDUP_STRATEGY_IMPACT,
    "late_arrival_report": quality_sql.LATE_ARRIVALS,
    "normalize_event_times": quality_sql.EVENT_TIMES,
    "amount_drift_by_run": quality_sql.AMOUNT_DRIFT,
    "amount_outliers": quality_sql.AMOUNT_OUTLIERS,
    "reconcile_served_transactions": quality_sql.TRANSACTION_DIFFERENCES,
    "reconcile_served_totals": quality_sql.TOTAL_DIFFERENCES,
    "run_control_totals": quality_sql.CONTROL_TOTALS,
    "recovered_landing_records": quality_sql.RECOVERED_RECORDS,
    "misdated_transactions": quality_sql.MISDATED_PURCHASES,
    "misspelt_customer_ids": quality_sql.MISSPELT_CUSTOMERS,
    "rolling_customer_spend": analytics_sql.ROLLING_SPEND,
    "gap_filled_daily_totals": analytics_sql.DENSE_DAILY_TOTALS,
    "monthly_customer_totals": analytics_sql.MONTHLY_STATEMENTS,
    "daily_total_spikes": analytics_sql.TOTAL_SPIKES,
    "spending_streaks": analytics_sql.STREAKS,
    "customer_spend_trend": analytics_sql.SPEND_TRENDS,
    "top_customers_per_day": analytics_sql.TOP_SPENDERS,
    "rolling_active_customers": analytics_sql.ACTIVE_CUSTOMERS,
    "weekly_cohort_retention": analytics_sql.COHORT_RETENTION,
    "spend_concentration": analytics_sql.SPEND_CONCENTRATION,
    "customer_rfm_scores": analytics_sql.RFM_SCORES,
    "merchant_spend_rollup": analytics_sql.MERCHANT_ROLLUP,
    "merchant_affinity": analytics_sql.MERCHANT_AFFINITY,
    "double_charge_detection": analytics_sql.DOUBLE_CHARGES,
    "velocity_alerts": analytics_sql.PURCHASE_BURSTS,
    "stream_landing_to_bronze": sources_sql.LANDING_RECORDS,
    "stream_dedup_transactions": operators_sql.CLEAN_ROWS,
    "stream_serve_transactions": streaming_sql.TRANSACTIONS_WITH_SOURCE_SEQ,
    "stream_daily_totals": streaming_sql.DATED_DAILY_TOTALS,
    "stream_hourly_merchant_spend": streaming_sql.HOURLY_MERCHANT_SPEND,
    "stream_quality_monitor": streaming_sql.DEFECT_WINDOWS,
    "stream_daily_limit_alerts": streaming_sql.LIMIT_ALERTS,
    "stream_customer_sessions": streaming_sql.CUSTOMER_SESSIONS,
    "stream_pending_lookups": streaming_sql.LOOKUP_OUTCOMES,
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected query and data directory. Jobs are small, so run concurrently."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [
        (case["name"], request.getfixturevalue(case["folder"])) for case in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(results[name, data_dir].result(), run_sql(data_dir, SQL[name]))


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, request, name, folder):
    expected_row_counts = {
        "create_serving_tables": 8,
        "stage_row_counts": 4,
        "column_profile": 5,
    }
    actual = results[name, request.getfixturevalue(folder)].result()
    assert actual.num_rows == expected_row_counts.get(name, 0)
