"""Six data quality defects found in real feeds, injected at fixed positions in each batch.

Every operator requires ``batch_id`` and ``row_index`` (zero-based within the batch, added by
:func:`number_rows`). Defects can overlap: row 0 gets all except the duplicate id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillroll.functions.columns import floor_div
from tillroll.functions.dates import format_day_first
from tillroll.functions.draws import random_fraction
from tillroll.operators.ordered import (
    max_fold,
    row_count,
    seq_block,
    with_prefix_aggregates,
)
from tillroll.schemas import CORRUPT_MERCHANT

ROW_KEY = ("batch_id", "row_index")

# Default defect intervals (in rows) and severity.
DUPLICATE_ID_EVERY = 50
NEGATIVE_AMOUNT_EVERY = 75
NULL_CUSTOMER_EVERY = 30
CORRUPTION_STEP_EVERY = 40
DAY_FIRST_EVERY = 60
OUTLIER_EVERY = 90
OUTLIER_FACTOR = 1000
VALID_MERCHANT_ODDS = 5


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_index`` and ``previous_id`` (the preceding row's id), ordered by ``seq`` per batch."""
    numbered = with_prefix_aggregates(
        rows,
        ["batch_id"],
        ["seq"],
        seq_block(),
        row_index=row_count(),
        previous_id=max_fold(struct("seq", "transaction_id")),
    )
    return numbered.withColumn("previous_id", col("previous_id.transaction_id"))


def _inject_defect(
    rows: DataFrame, every: int, column_name: str, value: Column
) -> DataFrame:
    should_inject = col("row_index") % every == 0
    return rows.withColumn(
        column_name, when(should_inject, value).otherwise(col(column_name))
    )


def inject_duplicate_ids(rows: DataFrame, every: int = DUPLICATE_ID_EVERY) -> DataFrame:
    """Replace every nth row's id with its ``previous_id``, if any. Other columns are unchanged."""
    return _inject_defect(
        rows, every, "transaction_id", coalesce("previous_id", "transaction_id")
    )


def inject_negative_amounts(
    rows: DataFrame, every: int = NEGATIVE_AMOUNT_EVERY
) -> DataFrame:
    """Negate the amount in every nth row."""
    return _inject_defect(rows, every, "amount", -col("amount"))


def inject_null_customers(
    rows: DataFrame, every: int = NULL_CUSTOMER_EVERY
) -> DataFrame:
    """Set ``customer_id`` to null in every nth row."""
    return _inject_defect(rows, every, "customer_id", lit(None))


def inject_day_first_dates(rows: DataFrame, every: int = DAY_FIRST_EVERY) -> DataFrame:
    """Reformat every nth row's ISO timestamp as ``dd/MM/yyyy HH:mm``, which drops the seconds."""
    return _inject_defect(
        rows, every, "transaction_date", format_day_first("transaction_date")
    )


def inject_outliers(
    rows: DataFrame, every: int = OUTLIER_EVERY, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Multiply every nth row's amount by ``factor``, without rounding the result."""
    return _inject_defect(rows, every, "amount", col("amount") * factor)


def inject_invalid_merchants(
    rows: DataFrame, seed: int, every: int = CORRUPTION_STEP_EVERY
) -> DataFrame:
    """Corrupt merchants at random, with a probability that increases with the row index.

    The odds start at 1 to 5 and rise by one after every ``every`` rows.
    """
    odds = floor_div("row_index", every) + 1
    should_inject = random_fraction(seed, "corrupt", *ROW_KEY) < odds / (
        odds + VALID_MERCHANT_ODDS
    )
    merchant = when(should_inject, CORRUPT_MERCHANT).otherwise(col("merchant"))
    return rows.withColumn("merchant", merchant)


def inject_all(rows: DataFrame, seed: int) -> DataFrame:
    """Inject all six defects into numbered rows, using the default settings."""
    return (
        rows.transform(inject_duplicate_ids)
        .transform(inject_negative_amounts)
        .transform(inject_outliers)
        .transform(inject_null_customers)
        .transform(inject_day_first_dates)
        .transform(inject_invalid_merchants, seed)
    )
