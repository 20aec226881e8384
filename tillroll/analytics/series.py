"""Time series analytics on each customer's daily totals.

Inputs must have at most one row per customer and calendar day. The size of a customer's window
partition is therefore bounded by the date range, regardless of purchase volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    min_by,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.functions.columns import floor_div
from tillroll.functions.rules import is_finite, is_positive
from tillroll.schemas import TOTALS_COLUMNS, TOTALS_KEY


def filter_positive_totals(totals: DataFrame) -> DataFrame:
    """Keep rows whose daily total is finite and positive."""
    return totals.filter(is_positive("daily_total"))


def _customer_day_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("day_no")


def _with_day_number(totals: DataFrame) -> DataFrame:
    return totals.withColumn("day_no", unix_date("transaction_date"))


def rolling_spend(totals: DataFrame) -> DataFrame:
    """Compute spend to date and over the trailing 7 and 30 calendar days, per day with a total.

    A trailing sum is the difference of two running sums, so each row is added only once.
    """

    def cumulative_window(days_ago: int) -> WindowSpec:
        return _customer_day_window().rangeBetween(Window.unboundedPreceding, -days_ago)

    running_sums = {
        f"until_{days}": money.add_up("spend", cumulative_window(days))
        for days in (0, 7, 30)
    }
    active_days = count("*").over(cumulative_window(0)) - count("*").over(
        cumulative_window(30)
    )
    return (
        _with_day_number(totals.filter(is_finite("daily_total")))
        .withColumn("spend", money.exact("daily_total"))
        .withColumns(running_sums | {"active_days_30d": active_days})
        .select(
            *TOTALS_KEY,
            money.to_cents(money.subtract("until_0", "until_7")).alias("spend_7d"),
            money.to_cents(money.subtract("until_0", "until_30")).alias("spend_30d"),
            money.to_cents("until_0").alias("spend_to_date"),
            "active_days_30d",
        )
    )


def fill_gaps(totals: DataFrame) -> DataFrame:
    """Zero-fill missing days between each customer's first and last daily total."""
    gap_days = lead("day_no").over(_customer_day_window()) - col("day_no") - 1
    days_since = col("days_since_purchase")
    return (
        _with_day_number(totals.filter(is_finite("daily_total")))
        .withColumn("gap", zeroifnull(gap_days))
        .withColumn("days_since_purchase", explode(sequence(lit(0), "gap")))
        .select(
            "customer_id",
            date_add("transaction_date", days_since).alias("transaction_date"),
            when(days_since > 0, 0.0)
            .otherwise(col("daily_total"))
            .alias("daily_total"),
            (days_since > 0).alias("is_filled"),
            days_since,
        )
    )


def monthly_statements(totals: DataFrame) -> DataFrame:
    """Compute each customer's monthly total, peak day and month-over-month change."""
    month_start = trunc("transaction_date", "month").alias("month_start")
    peak = F.min(struct((-col("daily_total")).alias("rank"), "transaction_date"))
    month_window = Window.partitionBy("customer_id").orderBy("month_start")
    is_consecutive = add_months("previous_month", 1) == col("month_start")
    change = when(is_consecutive, money.change_in_cents("previous_spend", "spend"))
    return (
        totals.filter(is_finite("daily_total"))
        .repartition("customer_id")
        .groupBy("customer_id", month_start)
        .agg(
            count("*").alias("active_days"),
            money.add_up(money.exact("daily_total")).alias("spend"),
            peak["transaction_date"].alias("peak_day"),
            F.max("daily_total").alias("peak_total"),
        )
        .withColumn("previous_month", lag("month_start").over(month_window))
        .withColumn("previous_spend", lag("spend").over(month_window))
        .select(
            "customer_id",
            "month_start",
            "active_days",
            money.to_cents("spend").alias("monthly_total"),
            "peak_day",
            "peak_total",
            change.alias("change_from_previous"),
        )
    )


def detect_spikes(
    totals: DataFrame, factor: int = 20, lookback_days: int = 28, min_days: int = 5
) -> DataFrame:
    """Find totals above ``factor`` times the customer's median over the prior ``lookback_days``.

    Days without purchases are excluded from the baseline rather than counted as zero. The
    baseline must contain at least ``min_days`` totals.
    """
    total = col("daily_total")
    median = col("baseline_median")
    baseline = collect_list(total).over(
        _customer_day_window().rangeBetween(-lookback_days, -1)
    )
    median_index = floor_div(size("baseline") - 1, 2).cast("int")
    exceeds_exact_threshold = (
        money.exact(total)["units"] > money.exact(median)["units"] * factor
    )
    return (
        _with_day_number(filter_positive_totals(totals))
        .withColumn("baseline", baseline)
        .select(
            *TOTALS_COLUMNS,
            size("baseline").cast("bigint").alias("baseline_days"),
            get(sort_array("baseline"), median_index).alias("baseline_median"),
        )
        .filter(col("baseline_days") >= min_days)
        .filter(coalesce(exceeds_exact_threshold, total > median * factor))
    )


def find_streaks(totals: DataFrame) -> DataFrame:
    """Find each customer's streaks of consecutive purchase days and the idle days before each."""
    # Gaps and islands: day number minus row number is constant within a streak.
    streak_id = col("day_no") - row_number().over(_customer_day_window())
    idle_days = col("day_no") - lag("day_no").over(_customer_day_window()) - 1
    return (
        _with_day_number(filter_positive_totals(totals))
        .withColumns({"streak": streak_id, "idle_days": idle_days})
        .groupBy("customer_id", "streak")
        .agg(
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
            money.sum_amounts("daily_total").alias("streak_total"),
            min_by("idle_days", "day_no").alias("idle_days_before"),
        )
        .drop("streak")
    )


def fit_trends(totals: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares line per customer: log daily total against days since first purchase."""
    first_day = F.min("transaction_date").over(Window.partitionBy("customer_id"))
    regr_args = (log("daily_total"), datediff("transaction_date", "first_day"))
    residual_ss = regr_syy(*regr_args) - regr_slope(*regr_args) * regr_sxy(*regr_args)
    return (
        filter_positive_totals(totals)
        .withColumn("first_day", first_day)
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_days"),
            F.min("transaction_date").alias("first_day"),
            regr_intercept(*regr_args).alias("intercept"),
            regr_slope(*regr_args).alias("slope"),
            sqrt(greatest(residual_ss, lit(0.0)) / count("*")).alias("residual_rms"),
        )
        .filter(col("active_days") >= min_days)
    )
