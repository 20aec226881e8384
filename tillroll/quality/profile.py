"""Column statistics and audit samples of the raw table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    nanvl,
    row_number,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tillroll.functions.columns import floor_div
from tillroll.functions.draws import random_fraction
from tillroll.operators.joins import join_lookup
from tillroll.sources.scratch import materialize

_SAMPLING_BUCKETS = 2**20
_ROLLUP_AGGREGATES = {"nulls": F.sum, "least": F.min, "greatest": F.max}


def profile_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute each column's row count, null count, min and max, per value of ``by`` and overall.

    The overall rows have a null ``by`` and are rolled up from the groups, so the table is read
    once. Numeric columns populate ``min_number`` and ``max_number``, ignoring NaN; other columns
    are compared as strings.
    """
    is_numeric = {
        name: isinstance(df.schema[name].dataType, NumericType) for name in columns
    }

    def build_aggs(name: str) -> list[Column]:
        column = col(name)
        value = nanvl(column.cast("double"), lit(None)) if is_numeric[name] else column
        return [
            count_if(column.isNull()).alias(f"{name}_nulls"),
            F.min(value).alias(f"{name}_least"),
            F.max(value).alias(f"{name}_greatest"),
        ]

    def build_profile_struct(name: str) -> Column:
        min_max = [col(f"{name}_least"), col(f"{name}_greatest")]
        nulls = [lit(None), lit(None)]
        text_range, numeric_range = (
            (nulls, min_max) if is_numeric[name] else (min_max, nulls)
        )
        counts = [zeroifnull("row_count"), zeroifnull(f"{name}_nulls")]
        return struct(lit(name), *counts, *text_range, *numeric_range).cast(
            "struct<column_name string, row_count bigint, null_count bigint,"
            " min_text string, max_text string, min_number double, max_number double>"
        )

    group_stats_df = df.groupBy(by).agg(
        count("*").alias("row_count"),
        *[agg for name in columns for agg in build_aggs(name)],
    )
    overall_stats_df = group_stats_df.agg(
        F.sum("row_count").alias("row_count"),
        *[
            agg_func(f"{name}_{stat}").alias(f"{name}_{stat}")
            for name in columns
            for stat, agg_func in _ROLLUP_AGGREGATES.items()
        ],
    )
    stats_df = group_stats_df.unionByName(overall_stats_df, allowMissingColumns=True)
    return stats_df.select(by, inline(array(*map(build_profile_struct, columns))))


def sample_for_audit(raw_df: DataFrame, seed: int, one_in_n: int = 100) -> DataFrame:
    """Sample exactly one in ``one_in_n`` rows per run, rounded up, and add a sampling ``weight``.

    Each row gets a random key, and the rows with the lowest keys in each run are selected. A
    histogram of the keys identifies the candidate rows, so the rest are dropped without sorting.
    """
    random_key = random_fraction(seed, "audit", "seq")
    # Keys above twice the sampling rate share one bucket, which is only sampled in small runs.
    bucket = floor(least(random_key, lit(2 / one_in_n)) * _SAMPLING_BUCKETS)
    bucketed_df = raw_df.withColumns({"_lot": random_key, "_block": bucket})
    bucket_keys = ["run_id", "_block"]
    run_window = Window.partitionBy("run_id")
    run_rows = F.sum("rows").over(run_window)
    sample_size = floor_div(run_rows + one_in_n - 1, one_in_n)
    prior_rows = F.sum("rows").over(run_window.orderBy("_block")) - col("rows")
    candidate_buckets_df = materialize(
        bucketed_df.groupBy(*bucket_keys)
        .agg(count("*").alias("rows"))
        .select(
            *bucket_keys,
            (sample_size - prior_rows).alias("_places"),
            (run_rows / sample_size).alias("weight"),
        )
        .filter(col("_places") > 0)
    )
    return (
        join_lookup(bucketed_df, candidate_buckets_df, bucket_keys)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*bucket_keys).orderBy("_lot", "seq")),
        )
        .filter(col("_place") <= col("_places"))
        .select(*raw_df.columns, "weight")
    )
