"""Bounded-memory estimates of distinct customers, amount percentiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from tillroll.functions.dates import purchase_day
from tillroll.functions.rules import has_customer
from tillroll.operators.cleaning import clean
from tillroll.operators.joins import with_known_merchant

PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2^15 registers give a standard error of 0.6% in 32 KB.
_HLL_LOG_REGISTERS = 15
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
# Tracking this many items per expected heavy hitter keeps the count error under a sixth of the
# threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 16
# Per-task sketches are pre-merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 1024


def build_daily_customer_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customer IDs per ``day`` from uncleaned rows."""
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LOG_REGISTERS)
    grouped_by_day = raw_df.filter(has_customer()).groupBy(purchase_day().alias("day"))
    return grouped_by_day.agg(sketch.alias("sketch")).dropna(subset="day")


def estimate_customers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per day, week, month and overall."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches_df.select("sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def estimate_amount_percentiles(
    raw_df: DataFrame,
    known_merchants: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of cleaned amounts per merchant, grouping unknown ones under null."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("amount", probabilities, _RANK_ACCURACY)
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        with_known_merchant(clean(raw_df, "merchant"), known_merchants)
        .groupBy("merchant")
        .agg(count("*").alias("transactions"), estimates.alias("estimates"))
        .select(
            "*", explode(estimates_by_percentile).alias("percentile", "amount_estimate")
        )
        .select("merchant", "percentile", "transactions", "amount_estimate")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.0015
) -> DataFrame:
    """Find each string column's values whose estimated share of rows is at least ``min_support``.

    Each task builds one frequent-items sketch per column. Only the sketches are shuffled, and they
    are merged in two stages. Null counts as a value.
    """
    max_heavy_hitters = int(1 / min_support) + 1
    max_items_tracked = lit(_TRACKED_ITEMS_PER_HEAVY_HITTER * max_heavy_hitters)

    def build_sketch(column: str) -> Column:
        sketch = call_function("approx_top_k_accumulate", column, max_items_tracked)
        return struct(lit(column).alias("column_name"), sketch.alias("sketch"))

    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * max_heavy_hitters)
    )
    return (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            count("*").alias("rows"),
            array(*map(build_sketch, columns)).alias("sketches"),
        )
        .select("rows", inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("table_rows"), top_k.alias("heaviest"))
        .select("column_name", inline("heaviest"), "table_rows")
        .toDF("column_name", "key_value", "row_estimate", "table_rows")
        .filter(col("row_estimate") >= col("table_rows") * min_support)
    )
