"""Clean raw transactions into valid purchases and aggregate them into daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillroll.functions import money
from tillroll.functions.columns import ColumnLike
from tillroll.functions.dates import purchase_day
from tillroll.functions.rules import is_purchase
from tillroll.operators.dedup import keep_first
from tillroll.schemas import TOTALS_KEY, TRANSACTION_KEY

CLEANING_COLUMNS = ["seq", "transaction_id", "customer_id", "amount"]


def clean(raw: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Keep each transaction id's first row by ``seq``, if it has a customer and a positive amount.

    Deduplication deliberately runs before validation, so a later duplicate never replaces an
    invalid first row. Null ids are treated as a single id. Rows with corrupt merchants, very large
    amounts or unparseable dates are retained.

    The result contains :data:`CLEANING_COLUMNS` and ``extra_cols``. These are projected before the
    shuffle, so unused columns are pruned and parsed dates are shuffled instead of raw strings.
    """
    projected = raw.select(*CLEANING_COLUMNS, *extra_cols)
    return keep_first(projected, TRANSACTION_KEY, ["seq"]).filter(is_purchase())


def clean_with_day(raw: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Apply :func:`clean` and include the parsed date (or null) as ``transaction_date``."""
    return clean(raw, purchase_day().alias("transaction_date"), *extra_cols)


def sum_by_customer_day(purchases: DataFrame) -> DataFrame:
    """Compute ``daily_total`` per customer and date. Null dates form their own group."""
    return purchases.groupBy(*TOTALS_KEY).agg(
        money.sum_amounts("amount").alias("daily_total")
    )


def compute_daily_totals(raw: DataFrame) -> DataFrame:
    """Clean raw transactions and compute each customer's daily spend."""
    return sum_by_customer_day(clean_with_day(raw))


def compute_partial_totals(purchases: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Aggregate ``transactions`` and ``spend`` per key, unrounded so that results merge exactly."""
    return purchases.groupBy(*keys).agg(
        count("*").alias("transactions"),
        money.add_up(money.exact("amount")).alias("spend"),
    )


def to_partial_totals(purchases: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Convert each purchase to a partial total, to merge with stored totals in a single shuffle."""
    unit_count = lit(1).cast("bigint").alias("transactions")
    return purchases.select(*keys, unit_count, money.exact("amount").alias("spend"))


def merge_partial_totals(partial_totals: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Merge the results of :func:`compute_partial_totals` by key."""
    return partial_totals.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        money.add_up("spend").alias("spend"),
    )
