"""Exact arithmetic on amounts that are stored as doubles.

Floating-point sums depend on the order of addition, and therefore on Spark's partitioning. To
avoid this, amounts are rounded to six places, summed as decimals and rounded to cents at the end.

Cleaning sets no upper bound, so an *exact amount* is a struct of three fields that are summed
separately. ``units`` is a decimal with scale 6. An amount that would overflow it stores its whole
``trillions`` in a second decimal. Magnitudes of 1e38 and above exceed Spark's decimal range and
fall back to a double, ``excess``, instead of failing the job or being dropped from the sum.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, struct, try_add, when

from tillroll.functions.columns import ColumnLike, add_present, as_column

_PARTS = ("units", "trillions", "excess")
_DECIMAL = "decimal(28,6)"
_DECIMAL_LIMIT, _WHOLE_LIMIT = 1e22, 1e38
_TRILLION = 10**12


def _pack_parts(*parts: Column) -> Column:
    return struct(*[part.alias(name) for part, name in zip(parts, _PARTS)])


def _unpack_parts(value: ColumnLike) -> list[Column]:
    return [as_column(value)[name] for name in _PARTS]


def exact(amount: ColumnLike) -> Column:
    """Convert a double to an exact amount."""
    amount = as_column(amount)
    large_amount = when(
        F.abs(amount) >= _DECIMAL_LIMIT, amount.try_cast("decimal(38,0)")
    )
    remainder = large_amount % _TRILLION
    return _pack_parts(
        coalesce(amount.try_cast(_DECIMAL), remainder.cast(_DECIMAL)),
        ((large_amount - remainder) / _TRILLION).cast("decimal(28,0)"),
        when(F.abs(amount) >= _WHOLE_LIMIT, amount),
    )


def add_up(value: ColumnLike, over: WindowSpec | None = None) -> Column:
    """Sum exact amounts without rounding, per group or over a window."""
    sums = [F.sum(part) for part in _unpack_parts(value)]
    return _pack_parts(*(sums if over is None else [part.over(over) for part in sums]))


def plus(left: ColumnLike, right: ColumnLike) -> Column:
    """Add two exact amounts, treating a null operand as zero."""
    return _pack_parts(*map(add_present, _unpack_parts(left), _unpack_parts(right)))


def subtract(left: ColumnLike, right: ColumnLike) -> Column:
    """Subtract one exact amount from another, treating a null operand as zero."""
    return plus(left, _pack_parts(*[-part for part in _unpack_parts(right)]))


def exceeds(value: ColumnLike, limit: float) -> Column:
    """Check whether a sum of positive amounts exceeds ``limit``; return false for a null sum."""
    units, trillions, excess = _unpack_parts(value)
    return coalesce(
        excess > 0, trillions > 0, units > lit(limit).cast(_DECIMAL), lit(False)
    )


def round_exact(value: ColumnLike) -> Column:
    """Round an exact amount half up to cents, keeping the exact representation."""
    units, *overflow_parts = _unpack_parts(value)
    return _pack_parts(F.round(units, 2), *overflow_parts)


def to_cents(value: ColumnLike) -> Column:
    """Round an exact amount half up to cents and return it as a double."""
    units, trillions, excess = _unpack_parts(value)
    rounded_units = F.round(units, 2)
    trillions_str = concat(trillions.cast("string"), lit("e12"))
    subtotal = coalesce(
        try_add(trillions_str.try_cast("decimal(38,2)"), rounded_units).cast("double"),
        trillions_str.cast("double"),
        rounded_units.cast("double"),
    )
    return add_present(excess, subtotal)


def change_in_cents(previous: ColumnLike, current: ColumnLike) -> Column:
    """Return ``current`` minus ``previous`` as a double, rounding each to cents first."""
    return to_cents(subtract(round_exact(current), round_exact(previous)))


def sum_amounts(amount: ColumnLike, over: WindowSpec | None = None) -> Column:
    """Sum doubles exactly and round half up to cents; return null if there are no values."""
    return to_cents(add_up(exact(amount), over))
