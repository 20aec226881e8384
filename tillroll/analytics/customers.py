"""Customer analytics: activity, cohort retention, spend rankings and RFM scores.

All functions expect daily totals with at most one row per customer and day.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from tillroll.analytics.series import filter_positive_totals
from tillroll.functions import money
from tillroll.functions.columns import floor_div
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordered import (
    magnitude_block,
    row_count,
    spend_fold,
    sum_fold,
    with_prefix_aggregates,
    with_global_prefix_aggregates,
)
from tillroll.sources.scratch import materialize, materialize_counted

ACTIVITY_WINDOW_DAYS = (1, 7, 28)
TOP_SCORE = 5


def top_spenders(totals_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``top_n`` spenders per day, with their share of that day's total spend.

    Spark applies the rank limit within each task before the shuffle, so the window receives only
    a few rows per day from each task.
    """
    positive_df = filter_positive_totals(totals_df)
    rank_window = Window.partitionBy("transaction_date").orderBy(
        desc("daily_total"), "customer_id"
    )
    day_totals_df = positive_df.groupBy("transaction_date").agg(
        F.sum("daily_total").alias("day_total")
    )
    day_share = (col("daily_total") / col("day_total")).alias("day_share")
    return (
        positive_df.withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
        .join(day_totals_df, "transaction_date")
        .select(
            "transaction_date", "spend_rank", "customer_id", "daily_total", day_share
        )
    )


def active_customers(totals_df: DataFrame) -> DataFrame:
    """Return exact daily counts of new customers and trailing 1, 7 and 28-day active customers.

    Each customer is counted once per day, based on their latest purchase, so a purchase is valid
    until the next one. Purchases are pre-aggregated by date and validity period, and only those
    few aggregates are exploded over the following days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    days_until_next = datediff(
        lead("transaction_date").over(customer_window), "transaction_date"
    )
    age = col("age")
    active_counts = [
        F.sum(when(age < window_days, col("customers"))).alias(f"active_{window_days}d")
        for window_days in ACTIVITY_WINDOW_DAYS
    ]
    return (
        filter_positive_totals(totals_df)
        .withColumn(
            "stands_days", least(days_until_next, lit(max(ACTIVITY_WINDOW_DAYS)))
        )
        .withColumn("is_new", row_number().over(customer_window) == 1)
        .groupBy("transaction_date", "stands_days")
        .agg(count("*").alias("customers"), count_if("is_new").alias("new"))
        .withColumn("age", explode(sequence(lit(0), col("stands_days") - 1)))
        .groupBy(date_add("transaction_date", age).alias("transaction_date"))
        .agg(F.sum(when(age == 0, col("new"))).alias("new_customers"), *active_counts)
        .filter(col("new_customers").isNotNull())
    )


def cohort_retention(totals_df: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for cohorts defined by week of first purchase."""
    week = trunc("transaction_date", "week").alias("week")
    week_no = floor_div(datediff("week", "cohort_week"), 7).cast("int").alias("week_no")
    # Every customer in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        filter_positive_totals(totals_df)
        .repartition("customer_id")
        .groupBy("customer_id", week)
        .agg(money.add_up(money.exact("daily_total")).alias("spend"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("active_customers"), money.add_up("spend").alias("spend"))
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            money.to_cents("spend").alias("spend"),
        )
    )


def rank_customers_by_spend(totals_df: DataFrame) -> DataFrame:
    """Rank all customers by spend, with the cumulative share of total spend at each rank."""
    customers_df = materialize(
        filter_positive_totals(totals_df)
        .groupBy("customer_id")
        .agg(money.sum_amounts("daily_total").alias("spend"))
    )
    spend = money.exact("spend")
    ranked_df = with_global_prefix_aggregates(
        customers_df,
        [desc("spend"), "customer_id"],
        ahead=row_count(),
        above=spend_fold(spend),
    )
    cumulative_spend = money.to_cents(money.plus("above", spend))
    total_spend = customers_df.agg(money.sum_amounts("spend")).scalar()
    return ranked_df.select(
        "customer_id",
        "spend",
        (col("ahead") + 1).alias("spend_rank"),
        try_divide(cumulative_spend, total_spend).alias("cumulative_share"),
    )


def rfm_scores(totals_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties
    get the same score. Each score is computed once per distinct value and then joined back.
    """
    customers_df, customer_count = materialize_counted(
        filter_positive_totals(totals_df)
        .filter(col("transaction_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
            count("*").alias("active_days"),
            money.sum_amounts("daily_total").alias("spend"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("active_days"),
        "monetary_score": col("spend"),
    }
    join_keys = ["measure", "merit"]
    unpivoted_df = customers_df.select(
        "*", posexplode(array(*metrics.values())).alias(*join_keys)
    )
    value_counts_df = unpivoted_df.groupBy(*join_keys).agg(
        count("*").alias("customers")
    )
    score = floor_div(col("worse") * TOP_SCORE, max(customer_count, 1)) + 1
    scores_df = with_prefix_aggregates(
        value_counts_df,
        ["measure"],
        ["merit"],
        magnitude_block("merit"),
        worse=sum_fold("customers"),
    ).select(*join_keys, score.cast("int").alias("score"))
    return (
        join_lookup(unpivoted_df, scores_df, join_keys)
        .groupBy(*customers_df.columns)
        .agg(
            *[
                F.max(when(col("measure") == index, col("score"))).alias(name)
                for index, name in enumerate(metrics)
            ]
        )
    )
