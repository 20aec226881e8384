"""Fixed-length time periods, numbered from the epoch, used to partition streaming tables."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

WEEK = datetime.timedelta(weeks=1)
FOUR_WEEKS = datetime.timedelta(weeks=4)


def to_micros(duration: datetime.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // datetime.timedelta(microseconds=1)


def period_sql(
    timestamp_col: str, period_length: datetime.timedelta, offset_micros: int = 0
) -> str:
    """Return a SQL expression for the period number of a timestamp shifted by ``offset_micros``."""
    return f"(unix_micros({timestamp_col}) + {offset_micros}) div {to_micros(period_length)}"


def find_nearby_periods(
    df: DataFrame,
    timestamp_col: str,
    tolerance: datetime.timedelta,
    period_length: datetime.timedelta,
) -> tuple[list[int], int]:
    """Return the period numbers within ``tolerance`` of any row's timestamp, and the row count."""
    first, last = (
        expr(period_sql(timestamp_col, period_length, sign * to_micros(tolerance)))
        for sign in (-1, 1)
    )
    period_ranges = df.groupBy(first, last).count().collect()
    periods = {
        period for start, end, _ in period_ranges for period in range(start, end + 1)
    }
    return sorted(periods), sum(count for *_, count in period_ranges)
