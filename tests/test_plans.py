"""Tests for the physical plan properties that scalability depends on."""

import datetime

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.compare import get_executed_plan, tuples
from tillroll.catalog import QUERIES
from tillroll.operators.cleaning import compute_daily_totals
from tillroll.operators.joins import join_lookup
from tillroll.session import settings
from tillroll.sources.datasets import SCHEMAS, load, location
from tillroll.streaming.seen import SeenIds

# These settings make Spark plan a few megabytes the way it plans terabytes by default.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": 64,
}


def test_daily_totals_use_two_shuffles_and_prune_columns(spark, small_dir):
    plan = get_executed_plan(
        compute_daily_totals(load(spark, small_dir, "bronze_transactions"))
    )
    assert plan.count("Exchange hashpartitioning") == 2
    before_first_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "row_number(), 1, Partial" in before_first_shuffle
    assert "merchant" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(300_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


def test_anti_join_handles_skew(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(300_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    with settings(spark, LARGE_DATA_CONF):
        unique_keys_df = df.groupBy("key").count().filter("count = 1")
        joined_df = join_lookup(df, unique_keys_df, ["key"], "left_anti")
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


def test_seen_ids_join_shuffles_only_the_increment(spark, frame, tmp_path):
    def make_df(*ids: str | None):
        return frame("seq bigint, transaction_id string", list(enumerate(ids)))

    SeenIds(spark, str(tmp_path)).add(
        make_df("20240105", "20240205", "x", None), increment=0
    )
    increment_df = make_df("20240105", "20240106", "20240106", None, "", "x.")
    unseen_df = SeenIds(spark, str(tmp_path)).first_unseen(increment_df, increment=1)
    assert tuples(unseen_df) == [(1, "20240106"), (4, ""), (5, "x.")]
    plan = get_executed_plan(unseen_df)
    increment_side, _, history_side = plan.partition("row_number(), 1, Partial")
    assert increment_side.count("Exchange") == 1
    assert "Bucketed: true" in history_side and "Exchange" not in history_side


def test_amount_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_executed_plan(QUERIES["filter_positive_amount"](spark, small_dir))
    assert "GreaterThan(amount,0.0)" in plan


def test_landing_records_are_numbered_without_a_shuffle(spark, small_dir):
    plan = get_executed_plan(QUERIES["csv_landing_scan"](spark, small_dir))
    records_side, _, file_list_side = plan.partition("BroadcastQueryStage")
    assert "content" in records_side and "Exchange" not in records_side
    assert "content" not in file_list_side


def test_generated_rows_join_both_serving_tables_on_transaction_id(
    spark, frame, tmp_path
):
    landed_at = datetime.datetime(2024, 3, 5, tzinfo=datetime.timezone.utc)
    files_df = frame(SCHEMAS["landing_files"], [(1, "batch_1.csv", landed_at, None)])
    files_df.write.parquet(location(str(tmp_path), "landing_files"))
    result_df = QUERIES["etl_generate_to_serving"](spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(result_df)
    assert "Exchange hashpartitioning(coalesce(transaction_id" in plan
    assert "Exchange hashpartitioning(seq" not in plan
    assert plan.count("Exchange hashpartitioning(transaction_id") == 2


@pytest.mark.parametrize(
    "name",
    [
        "rolling_customer_spend",
        "gap_filled_daily_totals",
        "monthly_customer_totals",
        "daily_total_spikes",
        "spending_streaks",
        "customer_spend_trend",
        "upsert_transactions",
        "dedup_transactions",
    ],
)
def test_query_uses_single_shuffle(spark, small_dir, name):
    assert get_executed_plan(QUERIES[name](spark, small_dir)).count("Exchange ") == 1
