"""Event-time derivation and metrics for late-arriving purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff

from tillroll.functions import money
from tillroll.functions.columns import first_label
from tillroll.functions.dates import parse_id_timestamp, purchase_instant, utc_date
from tillroll.operators.cleaning import clean_with_day, compute_partial_totals
from tillroll.schemas import TOTALS_KEY


def derive_event_times(raw_df: DataFrame) -> DataFrame:
    """Parse each row's UTC event time, falling back to the timestamp embedded in its ID."""
    time_source = first_label(
        {"text": col("written").isNotNull(), "id": col("event_time").isNotNull()},
        otherwise="none",
    )
    return (
        raw_df.withColumn("written", purchase_instant())
        .withColumn("event_time", coalesce("written", parse_id_timestamp()))
        .select(
            "seq",
            "event_time",
            time_source.alias("time_source"),
            utc_date("event_time").alias("utc_day"),
        )
    )


def summarize_late_arrivals(raw_df: DataFrame) -> DataFrame:
    """Aggregate cleaned purchases by run and lag in days, counting the totals they restate."""
    purchases_df = clean_with_day(
        raw_df, "run_id", utc_date("landed_at").alias("landed_on")
    )
    lag_days = datediff("landed_on", "transaction_date").alias("lag_days")
    first_run_id = F.min("run_id").over(Window.partitionBy(*TOTALS_KEY))
    return (
        compute_partial_totals(purchases_df, *TOTALS_KEY, "run_id", lag_days)
        .withColumn("is_restated", first_run_id < col("run_id"))
        .groupBy("run_id", "lag_days")
        .agg(
            F.sum("transactions").alias("transactions"),
            money.to_cents(money.add_up("spend")).alias("total_amount"),
            count("*").alias("customer_days"),
            count_if("is_restated").alias("restated_days"),
        )
    )
