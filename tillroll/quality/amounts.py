"""Amount checks: distribution drift between runs, per-customer outliers and per-merchant limits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_multiply,
    when,
)

from tillroll.functions.rules import is_finite
from tillroll.operators.cleaning import clean
from tillroll.operators.joins import filter_known_merchants, join_lookup
from tillroll.operators.medians import with_medians
from tillroll.operators.ordered import (
    max_fold,
    magnitude_block,
    seq_block,
    sum_fold,
    with_prefix_aggregates,
)
from tillroll.sources.scratch import materialize, release

_COMPARISON_DECIMAL_TYPE = "decimal(35,6)"
# Prevents rounding error from clipping a value that lies exactly on a limit.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12


def _pair_consecutive_runs(counts_df: DataFrame) -> DataFrame:
    """Pair each run with the previous run and return the row counts of both."""
    runs_df = counts_df.groupBy("run_id").agg(F.sum("copies").alias("row_count"))
    previous = max_fold(struct("run_id", "row_count"))
    return with_prefix_aggregates(
        runs_df, [], ["run_id"], seq_block("run_id"), previous=previous
    ).select(
        "run_id",
        "row_count",
        col("previous.run_id").alias("previous_run_id"),
        col("previous.row_count").alias("previous_count"),
    )


def compute_drift_by_run(raw_df: DataFrame) -> DataFrame:
    """Compute each run's median amount and exact Kolmogorov-Smirnov distance to the previous run.

    Rows are pre-aggregated by amount and the empirical CDFs are computed block by block, so no task
    sorts a whole run.
    """
    finite_df = raw_df.filter(is_finite("amount"))
    counts_df = finite_df.groupBy("run_id", "amount").agg(count("*").alias("copies"))
    run_pairs_df = materialize(
        _pair_consecutive_runs(finite_df.withColumn("copies", lit(1)))
    )

    next_runs_df = run_pairs_df.select("previous_run_id", "run_id").toDF(
        "run_id", "next"
    )
    zero = lit(0).cast("bigint")
    contributions = array(
        struct("run_id", col("copies").alias("own"), zero.alias("other")),
        struct(
            col("next").alias("run_id"), zero.alias("own"), col("copies").alias("other")
        ),
    )
    paired_counts_df = (
        join_lookup(counts_df, next_runs_df, ["run_id"], "left")
        .select("amount", inline(contributions))
        .filter(col("run_id").isNotNull())
        .groupBy("run_id", "amount")
        .agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    )
    cumulative_df = with_prefix_aggregates(
        paired_counts_df,
        ["run_id"],
        ["amount"],
        magnitude_block("amount"),
        own_below=sum_fold("own"),
        other_below=sum_fold("other"),
    )
    cumsum = col("own_below") + col("own")
    prev_cumsum = col("other_below") + col("other")
    cdf_diff = F.abs(cumsum / col("row_count") - prev_cumsum / col("previous_count"))
    return (
        join_lookup(cumulative_df, run_pairs_df, ["run_id"])
        .groupBy("run_id", "row_count", "previous_run_id")
        .agg(
            F.min(when(cumsum * 2 >= col("row_count"), col("amount"))).alias(
                "median_amount"
            ),
            F.max(cdf_diff).alias("max_share_gap"),
        )
        .select(
            "run_id", "row_count", "median_amount", "previous_run_id", "max_share_gap"
        )
    )


def find_customer_outliers(
    raw_df: DataFrame, num_mads: int = 20, min_rows: int = 5
) -> DataFrame:
    """Return cleaned rows more than ``num_mads`` MADs above the customer's median amount.

    The median and the MAD (median absolute deviation) are exact. Amounts are compared as decimals,
    falling back to doubles on overflow. Customers with fewer than ``min_rows`` rows, or with a MAD
    of zero, have no outliers.
    """
    purchases_df = materialize(clean(raw_df).select("seq", "customer_id", "amount"))
    # Rounding preserves order, so the median can be computed before the cast to decimal.
    amount = col("amount")
    median = col("middle_amount")
    amount_dec = amount.try_cast(_COMPARISON_DECIMAL_TYPE)
    median_dec = median.try_cast(_COMPARISON_DECIMAL_TYPE)
    exact_deviation = F.abs(amount_dec - median_dec)
    approx_deviation = coalesce(exact_deviation.cast("double"), F.abs(amount - median))
    deviation = struct(approx_deviation.alias("rough"), exact_deviation.alias("exact"))
    exceeds_threshold = coalesce(
        exact_deviation > try_multiply("spread.exact", lit(num_mads)),
        approx_deviation > col("spread.rough") * num_mads,
    )
    outliers_df = materialize(
        with_medians(
            purchases_df,
            ["customer_id"],
            {"middle_amount": amount, "spread": deviation},
        )
        .filter((col("row_count") >= min_rows) & (amount > median))
        .filter((col("spread.rough") > 0) & exceeds_threshold)
        .select(
            "seq",
            "customer_id",
            "amount",
            coalesce(median_dec.cast("double"), median).alias("median_amount"),
            col("spread.rough").alias("median_deviation"),
        )
    )
    release(purchases_df)
    return outliers_df


def _compute_clipped_stats(
    values_df: DataFrame, limits_df: DataFrame, sigma: float
) -> DataFrame:
    """Run one sigma-clipping iteration and return each merchant's statistics and updated limits.

    Values are centred on the previous mean to avoid catastrophic cancellation in the variance.
    """
    value, frequency = col("value"), col("copies")
    offset = value - col("mean")
    within_limits = value.between(col("low"), col("high"))
    stats_df = (
        join_lookup(values_df, limits_df, ["merchant"], condition=within_limits)
        .groupBy("merchant", "transactions", "mean")
        .agg(
            F.sum(frequency).alias("kept"),
            (F.sum(frequency * offset) / F.sum(frequency)).alias("shift"),
            (F.sum(frequency * offset * offset) / F.sum(frequency)).alias("square"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    min_value = col("least")
    max_value = col("greatest")
    mean_shift = col("shift")
    variance = greatest(col("square") - mean_shift * mean_shift, lit(0.0))
    mean = when(min_value == max_value, min_value).otherwise(col("mean") + mean_shift)
    margin = when(min_value == max_value, 0.0).otherwise(sqrt(variance) * sigma)
    lower = mean - margin * _LIMIT_TOLERANCE_FACTOR
    upper = mean + margin * _LIMIT_TOLERANCE_FACTOR
    return stats_df.select(
        "merchant",
        "transactions",
        "kept",
        mean.alias("mean"),
        margin.alias("reach"),
        greatest(min_value, lower).alias("low"),
        least(max_value, upper).alias("high"),
        ((min_value >= lower) & (max_value <= upper)).alias("is_settled"),
    )


def compute_merchant_limits(
    raw_df: DataFrame, known_merchants: DataFrame, sigma: float = 3.0
) -> DataFrame:
    """Compute each known merchant's amount limits by iterative sigma clipping on a log scale.

    Values more than ``sigma`` standard deviations from the mean are dropped until convergence.
    The retained values always form an interval, so each iteration outputs one row per merchant and
    the amounts themselves are materialized only once.
    """
    purchases_df = filter_known_merchants(clean(raw_df, "merchant"), known_merchants)
    log_amounts_df = materialize(
        purchases_df.groupBy("merchant", log("amount").alias("value")).agg(
            count("*").alias("copies")
        )
    )
    pending_df = log_amounts_df.groupBy("merchant").agg(
        F.sum("copies").alias("transactions"),
        F.min("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    converged = []
    while not converged or not pending_df.isEmpty():
        stats_df = materialize(
            _compute_clipped_stats(log_amounts_df, pending_df, sigma)
        )
        converged.append(
            stats_df.filter("is_settled").withColumn("rounds", lit(len(converged)))
        )
        pending_df = stats_df.filter(~col("is_settled"))
    release(log_amounts_df)
    return reduce(DataFrame.unionByName, converged).select(
        "merchant",
        "transactions",
        "kept",
        "rounds",
        exp("mean").alias("typical_amount"),
        exp(col("mean") - col("reach")).alias("lower_limit"),
        exp(col("mean") + col("reach")).alias("upper_limit"),
    )
