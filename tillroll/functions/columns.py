"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, concat_ws, lit, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def concat_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def add_present(left: Column, right: Column) -> Column:
    """Add two numbers, ignoring nulls as ``sum`` does. The result is null only if both are."""
    return coalesce(left + right, left, right)
