"""Parsing and formatting for the mixed date and timestamp formats in source data.

Strings are matched against a pattern before casting, so malformed input cannot fail a job.
Nothing here depends on the session's time zone, ANSI mode or parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from tillroll.functions.columns import ColumnLike, all_of, as_column, floor_div

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# The patterns validate the format. The subsequent cast rejects out-of-range values.
_YEAR = r"(?!0000)\d{4}"
_ISO_DATETIME = rf"{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d{1,6})?"

_ISO_DATE = rf"^\s*({_YEAR}-\d\d?-\d\d?)(?!\d)"
_SLASH_DATE = rf"(?s)^\s*(\d\d?)/(\d\d?)/({_YEAR})(?!\d).*"
_ZONED_TIMESTAMP = rf"^ *{_ISO_DATETIME}{_FRACTION}(?:Z|[+-]\d\d:\d\d) *\z"
_NAIVE_TIMESTAMP = rf"^ *{_ISO_DATETIME}{_FRACTION} *\z"
_DAY_FIRST_TIMESTAMP = rf"^ *(\d\d?)/(\d\d?)/({_YEAR}) (\d\d?:\d\d) *\z"
_ID_TIMESTAMP = rf"^({_YEAR})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{{6}})\d{{3}}\z"
_ISO_UTC_TIMESTAMP = r"^(\d{4})-(\d\d)-(\d\d)T(\d\d:\d\d):\d\dZ\z"


def _replace_or_null(text: Column, pattern: str, replacement: str) -> Column:
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def iso_day(text: ColumnLike) -> Column:
    """Parse a leading year-month-day date, ignoring trailing text. Return null if invalid."""
    # Fast path: nearly all values look like 2024-03-05T08:00:00Z and need no regex.
    expected_chars = {1: "2", 5: "-", 8: "-", 11: "T"}
    is_common_format = all_of(
        substring(text, pos, 1) == char for pos, char in expected_chars.items()
    )
    prefix = when(is_common_format, substring(text, 1, 10))
    return coalesce(
        prefix.try_cast("date"), regexp_extract(text, _ISO_DATE, 1).try_cast("date")
    )


def day_first_day(text: ColumnLike) -> Column:
    """Parse a leading day/month/year date (``05/03/2024`` is 5 March). Return null if invalid."""
    text = as_column(text)
    return when(
        text.contains("/"), _replace_or_null(text, _SLASH_DATE, "$3-$2-$1")
    ).try_cast("date")


def parse_month_first_date(text: ColumnLike) -> Column:
    """Parse a leading month/day/year date, or return null. Totals never use this format."""
    text = as_column(text)
    return when(
        text.contains("/"), _replace_or_null(text, _SLASH_DATE, "$3-$1-$2")
    ).try_cast("date")


def purchase_day(text: ColumnLike = "transaction_date") -> Column:
    """Parse the ISO or day-first date as recorded at the point of sale, ignoring any UTC offset."""
    return coalesce(iso_day(text), day_first_day(text))


def purchase_instant(text: ColumnLike = "transaction_date") -> Column:
    """Parse the entire string as a timestamp, or return null. The time zone defaults to UTC.

    Supported formats are ``d/M/yyyy H:mm`` and ``yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm]``.
    """
    text = as_column(text)
    normalized = (
        when(text.rlike(_ZONED_TIMESTAMP), text)
        .when(text.rlike(_NAIVE_TIMESTAMP), concat(rtrim(text), lit("Z")))
        .otherwise(_replace_or_null(text, _DAY_FIRST_TIMESTAMP, "$3-$2-$1T$4:00Z"))
    )
    return normalized.try_cast(TimestampType())


def parse_id_timestamp(transaction_id: ColumnLike = "transaction_id") -> Column:
    """Parse the first 20 digits of a 23-digit transaction id as a UTC timestamp, or return null."""
    iso_string = _replace_or_null(
        as_column(transaction_id), _ID_TIMESTAMP, "$1-$2-$3T$4:$5:$6.$7Z"
    )
    return iso_string.try_cast(TimestampType())


def time_bucket(timestamp: ColumnLike, bucket_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor_div(unix_micros(timestamp), bucket_micros)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY_MICROS).cast("int"))


def utc_hour(timestamp: ColumnLike) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR_MICROS), lit(24)).cast("int")


def utc_hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, HOUR_MICROS) * HOUR_MICROS)


def _format_utc(timestamp: ColumnLike) -> Column:
    """Format in UTC as ``2024-03-05 08:00:00``. ``date_format`` would use the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", time_bucket(timestamp, SECOND_MICROS), epoch).cast(
        "string"
    )


def format_iso_timestamp(timestamp: ColumnLike) -> Column:
    """An instant as UTC text to the second, like ``2024-03-05T08:00:00Z``."""
    return concat(replace(_format_utc(timestamp), lit(" "), lit("T")), lit("Z"))


def format_id_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as the 20-digit UTC prefix of a transaction id."""
    fraction = pmod(unix_micros(timestamp), lit(SECOND_MICROS)).cast("string")
    return concat(translate(_format_utc(timestamp), "- :", ""), lpad(fraction, 6, "0"))


def format_day_first(text: ColumnLike) -> Column:
    """Reformat ``2024-03-05T08:00:59Z`` as ``05/03/2024 08:00``; leave other formats unchanged."""
    return regexp_replace(text, _ISO_UTC_TIMESTAMP, "$3/$2/$1 $4")
