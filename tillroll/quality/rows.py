"""Row-level data quality checks: rejected rows and the impact of duplicate IDs on totals."""

import logging
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.functions.columns import any_of, first_label, concat_labels
from tillroll.functions.dates import day_first_day, purchase_day
from tillroll.functions.rules import (
    has_corrupt_merchant,
    has_customer,
    is_finite,
    is_positive,
    is_purchase,
)
from tillroll.operators.joins import join_lookup
from tillroll.schemas import (
    PURCHASE_COLUMNS,
    TOTALS_KEY,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Table

logger = logging.getLogger(__name__)

OUTLIER_AMOUNT_THRESHOLD = 5000
MIN_USABLE_RATIO = Fraction(4, 5)


def _rejection_conditions() -> dict[str, Column]:
    """Return the conditions, other than a duplicate ID, that exclude a row from daily totals."""
    return {
        "null_customer": ~has_customer(),
        "bad_amount": ~is_positive("amount"),
        "no_day": purchase_day().isNull(),
    }


def _find_duplicate_ids(raw_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the few duplicated IDs with their ``first_seq``. Nulls are treated as one ID."""
    return materialize(
        raw_df.groupBy(*TRANSACTION_KEY)
        .agg(count("*").alias("copies"), F.min("seq").alias("first_seq"), *extra_aggs)
        .filter(col("copies") > 1)
        .drop("copies")
    )


def _with_first_seq(raw_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    joined_df = join_lookup(
        raw_df, _find_duplicate_ids(raw_df, *extra_aggs), TRANSACTION_KEY, "left"
    )
    return joined_df.withColumn("first_seq", coalesce("first_seq", "seq"))


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from daily totals, with the first matching ``reason``.

    ``lost_valid`` flags a valid row that was dropped as a duplicate of an invalid first row.
    """
    conditions = _rejection_conditions()
    is_valid = ~any_of(conditions.values())
    first_valid_seq = F.min(when(is_valid, col("seq"))).alias("first_sound_seq")
    is_duplicate = col("seq") > col("first_seq")
    lost_valid = is_duplicate & is_valid & (col("first_sound_seq") > col("first_seq"))
    return (
        _with_first_seq(raw_df, first_valid_seq)
        .filter(is_duplicate | ~is_valid)
        .select(
            "seq",
            *TRANSACTION_COLUMNS,
            first_label({"duplicate_id": is_duplicate} | conditions).alias("reason"),
            "first_seq",
            lost_valid.alias("lost_valid"),
        )
    )


def quarantine_rejected_rows(raw_df: DataFrame, quarantine: str) -> DataFrame:
    """Overwrite the quarantine table with :func:`get_rejected_rows` and return its contents."""
    table = Table(raw_df.sparkSession, quarantine)
    logger.info("%d raw rows were rejected", table.replace(get_rejected_rows(raw_df)))
    return table.read()


def compute_control_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by run and outcome ('counted' or a rejection reason).

    A run's outcomes sum to its row count and finite amounts, for reconciliation with the source.
    """
    reasons = {"duplicate_id": col("seq") > col("first_seq")} | _rejection_conditions()
    total_amount = money.sum_amounts(when(is_finite("amount"), col("amount")))
    return (
        _with_first_seq(raw_df)
        .groupBy("run_id", first_label(reasons, otherwise="counted").alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            zeroifnull(total_amount).alias("total_amount"),
        )
    )


def count_batch_defects(
    raw_df: DataFrame, min_usable_ratio: Fraction = MIN_USABLE_RATIO
) -> DataFrame:
    """Count known defects per batch, setting ``passed`` if it meets ``min_usable_ratio``."""
    conditions = _rejection_conditions()
    is_duplicate = col("seq") > col("first_seq")
    metrics = {
        "repeated_ids": is_duplicate,
        "null_customers": conditions["null_customer"],
        "bad_amounts": conditions["bad_amount"],
        "huge_amounts": is_finite("amount")
        & (F.abs("amount") >= OUTLIER_AMOUNT_THRESHOLD),
        "marked_merchants": has_corrupt_merchant(),
        "day_first_dates": day_first_day("transaction_date").isNotNull(),
        "undated_rows": conditions["no_day"],
        "usable_rows": ~any_of([is_duplicate, *conditions.values()]),
    }
    counts = [count_if(condition).alias(name) for name, condition in metrics.items()]
    scaled_threshold = col("row_count") * min_usable_ratio.numerator
    return (
        _with_first_seq(raw_df)
        .groupBy("batch_id")
        .agg(count("*").alias("row_count"), *counts)
        .withColumn(
            "passed",
            col("usable_rows") * min_usable_ratio.denominator >= scaled_threshold,
        )
    )


def apply_batch_quality_gate(
    raw_df: DataFrame,
    output_path: str,
    quarantine: str,
    min_usable_ratio: Fraction = MIN_USABLE_RATIO,
) -> DataFrame:
    """Publish passing batches, quarantine the rest, and return the per-batch check results."""
    spark = raw_df.sparkSession
    results_df = materialize(count_batch_defects(raw_df, min_usable_ratio))
    failed_batches_df = results_df.filter(~col("passed")).select("batch_id")
    published_count = Table(spark, output_path).replace(
        join_lookup(raw_df, failed_batches_df, ["batch_id"], "left_anti")
    )
    quarantined_count = Table(spark, quarantine).replace(
        join_lookup(raw_df, failed_batches_df, ["batch_id"], "left_semi")
    )
    logger.info(
        "quality gate: %d rows published, %d held back",
        published_count,
        quarantined_count,
    )
    return results_df


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that tests for multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def find_id_conflicts(raw_df: DataFrame) -> DataFrame:
    """Report whether each duplicated ID's rows are exact duplicates, or which columns differ."""
    non_null_df = raw_df.dropna(subset=TRANSACTION_KEY)
    duplicates_df = join_lookup(
        non_null_df, _find_duplicate_ids(non_null_df), TRANSACTION_KEY, "left_semi"
    )
    return duplicates_df.groupBy(*TRANSACTION_KEY).agg(
        count("*").alias("copies"),
        count_distinct(struct(*PURCHASE_COLUMNS)).alias("versions"),
        count_distinct("batch_id").alias("batches"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        concat_labels(
            {name: _has_multiple_values(name) for name in PURCHASE_COLUMNS}
        ).alias("differing_columns"),
    )


def compare_dedup_strategies(raw_df: DataFrame) -> DataFrame:
    """Return the daily totals that differ between keep-first and keep-last deduplication.

    Totals keep the first row per ID and the serving table keeps the last, so these totals cannot
    be recomputed from the served raw rows.
    """
    purchase = struct("customer_id", purchase_day().alias("transaction_date"), "amount")
    first_and_last_df = (
        raw_df.select("seq", *TRANSACTION_KEY, purchase.alias("purchase"))
        .groupBy(*TRANSACTION_KEY)
        .agg(array(min_by("purchase", "seq"), max_by("purchase", "seq")).alias("ends"))
        .select(posexplode("ends").alias("end", "purchase"))
        .select("end", "purchase.*")
        .filter(is_purchase())
    )
    first_total, last_total = (
        money.add_up(money.exact(when(col("end") == pos, col("amount"))))
        for pos in (0, 1)
    )
    return (
        first_and_last_df.groupBy(*TOTALS_KEY)
        .agg(first_total.alias("first"), last_total.alias("last"))
        .select(
            *TOTALS_KEY,
            money.to_cents("first").alias("first_total"),
            money.to_cents("last").alias("last_total"),
            money.change_in_cents("first", "last").alias("difference"),
        )
        .filter(~col("first_total").eqNullSafe(col("last_total")))
    )
