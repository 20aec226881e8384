"""Validation predicates for values and rows. Each returns true or false, never null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillroll.functions.columns import ColumnLike, as_column
from tillroll.schemas import CORRUPT_MERCHANT


def is_finite(number: ColumnLike) -> Column:
    """Check that a number is not null, infinite or NaN. Spark orders NaN above infinity."""
    number = as_column(number)
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def is_positive(number: ColumnLike) -> Column:
    """Check that a number is finite and greater than zero. There is no upper bound."""
    number = as_column(number)
    return number.isNotNull() & (number > 0) & (number < math.inf)


def has_customer() -> Column:
    """Check that ``customer_id`` is not null. Ids are neither trimmed nor validated."""
    return col("customer_id").isNotNull()


def is_purchase() -> Column:
    """Check that the row has a customer and a positive amount, so it can count towards spend."""
    return has_customer() & is_positive("amount")


def has_corrupt_merchant() -> Column:
    """Check whether the merchant exactly matches the corruption marker."""
    return col("merchant").eqNullSafe(CORRUPT_MERCHANT)
