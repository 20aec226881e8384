"""Reconcile serving tables with their sources to detect drift, e.g. after a silent failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from tillroll.functions.columns import any_of, first_label, concat_labels
from tillroll.operators.dedup import keep_last
from tillroll.plans.serving import LATEST_TOTAL_ORDER
from tillroll.schemas import (
    PURCHASE_COLUMNS,
    TOTALS_KEY,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
)


def reconcile_transactions(raw_df: DataFrame, served: DataFrame) -> DataFrame:
    """Return ids that are 'missing', 'extra' or 'different' compared with their latest raw row."""
    keyed_df = raw_df.dropna(subset=TRANSACTION_KEY).select("seq", *TRANSACTION_COLUMNS)
    expected_df = keep_last(keyed_df, TRANSACTION_KEY, ["seq"])
    actual_df = served.select(
        *TRANSACTION_KEY, struct(*PURCHASE_COLUMNS).alias("served")
    )
    mismatches = {
        name: ~col(name).eqNullSafe(col("served")[name]) for name in PURCHASE_COLUMNS
    }
    status = first_label(
        {
            "missing": col("served").isNull(),
            "extra": col("seq").isNull(),
            "different": any_of(mismatches.values()),
        }
    )
    return (
        expected_df.join(actual_df, TRANSACTION_KEY, "full")
        .filter(status.isNotNull())
        .select(
            *TRANSACTION_KEY,
            status.alias("status"),
            col("seq").alias("bronze_seq"),
            when(status == "different", concat_labels(mismatches)).alias(
                "differing_columns"
            ),
        )
    )


def reconcile_totals(silver_df: DataFrame, served: DataFrame) -> DataFrame:
    """Return keys that are 'missing', 'extra', 'stale' or 'different' versus the latest total.

    A stale total matches an older silver row, which indicates a missed load rather than an
    incorrect value.
    """
    is_served = col("run_id").isNull()
    distinct_totals_df = (
        silver_df.dropna(subset=TOTALS_KEY)
        .unionByName(served, allowMissingColumns=True)
        .groupBy(*TOTALS_KEY, "daily_total")
        .agg(F.max("run_id").alias("run_id"), bool_or(is_served).alias("is_served"))
    )
    in_silver = col("run_id").isNotNull()
    comparison_df = distinct_totals_df.groupBy(*TOTALS_KEY).agg(
        F.max(when(in_silver, struct(*LATEST_TOTAL_ORDER))).alias("silver"),
        F.max(when(col("is_served"), struct(*LATEST_TOTAL_ORDER))).alias("served"),
    )
    is_mismatch = ~col("silver.daily_total").eqNullSafe(col("served.daily_total"))
    status = first_label(
        {
            "missing": col("served").isNull(),
            "extra": col("silver").isNull(),
            "stale": is_mismatch & col("served.run_id").isNotNull(),
            "different": is_mismatch,
        }
    )
    return comparison_df.filter(status.isNotNull()).select(
        *TOTALS_KEY,
        status.alias("status"),
        col("silver.daily_total").alias("silver_total"),
        col("served.daily_total").alias("served_total"),
    )
