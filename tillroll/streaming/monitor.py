"""Defect rates of incoming rows over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import any_of
from tillroll.functions.dates import purchase_day
from tillroll.functions.rules import has_corrupt_merchant, has_customer, is_positive
from tillroll.session import settings
from tillroll.sources.scratch import staged
from tillroll.sources.tables import Layout, Table
from tillroll.streaming.increments import (
    StreamConfig,
    MicroBatchId,
    for_each_micro_batch,
)

# State is one row per window regardless of input volume, so a few shuffle partitions are enough.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 4}


def count_defects_per_window(
    raw: DataFrame, duration: str = "72 hours", slide: str = "24 hours"
) -> DataFrame:
    """Count rows and defects per ``landed_at`` window. Windows are aligned to UTC midnight."""
    defects = {
        "null_customers": ~has_customer(),
        "bad_amounts": ~is_positive("amount"),
        "undated_rows": purchase_day().isNull(),
        "marked_merchants": has_corrupt_merchant(),
    }
    return (
        raw.withColumns(defects)
        .groupBy(window("landed_at", duration, slide)["start"].alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            *[count_if(name).alias(name) for name in defects],
            (count_if(any_of(map(col, defects))) / count("*")).alias("defect_share"),
        )
    )


def monitor_defects(
    raw: DataFrame, windows: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert the results of :func:`count_defects_per_window` into a table, including open windows.

    There is no watermark, so late rows are never dropped. The state grows by one row per day.
    """
    spark = raw.sparkSession
    table = Table(spark, windows, Layout(["window_start"]))

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        # Staging advances the stream's state even if the table already has this micro-batch.
        with staged(spark, batch_df) as updated_windows:
            table.append(updated_windows, batch_id.token)

    with settings(spark, _SMALL_STATE_SETTINGS):
        return for_each_micro_batch(
            count_defects_per_window(raw), progress, process_batch
        )
