"""Parsing and escaping for individual CSV lines in landing files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from tillroll.functions.columns import ColumnLike, any_of, as_column
from tillroll.schemas import TRANSACTION_COLUMNS

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_STRING_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
_NUMBER = r"^ *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity) *\z"
_QUOTED_FIELD = r'(?<![^,])(?:"[^"]*+")++(?![^,])'
_WITH_EXTRA_FIELDS = (
    rf'(?s)^((?:(?:"[^"]*+")*+[^,]*+,){{{len(TRANSACTION_COLUMNS)}}}).*'
)
# Spark's CSV parser fails the job on a line with more fields than this.
_MAX_FIELDS = 20_000

# Embedded newlines are escaped with the data link escape (DLE) character to keep a record on one line.
_ESCAPE = "\x10"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", "\n": f"{_ESCAPE}n", "\r": f"{_ESCAPE}r"}


def needs_escaping(text: ColumnLike) -> Column:
    """Check whether :func:`escape_newlines` would change the string."""
    return any_of(
        as_column(text).contains(character) for character in _ESCAPE_SEQUENCES
    )


def escape_newlines(text: ColumnLike) -> Column:
    """Escape newlines and the escape character itself; :func:`cast_fields` reverses this."""
    text = as_column(text)
    for character, escaped in _ESCAPE_SEQUENCES.items():
        text = replace(text, lit(character), lit(escaped))
    return text


def _unescape_newlines(text: Column) -> Column:
    unescaped = text
    for character, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        unescaped = replace(unescaped, lit(escaped), lit(character))
    return when(text.contains(_ESCAPE), unescaped).otherwise(text)


def is_blank(line: ColumnLike) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return ~as_column(line).rlike(r"\S")


def is_record(line_no: ColumnLike = "line_no", line: ColumnLike = "line") -> Column:
    """Check for a non-blank line after the header. Neither the header nor the line is validated."""
    return (as_column(line_no) > 1) & ~is_blank(line)


def split_fields(line: ColumnLike) -> Column:
    """Parse a CSV line into a struct of five string fields, mapped by position.

    Empty and missing fields are null, and extra fields are dropped.
    """
    line = as_column(line)
    truncated = regexp_replace(line, _WITH_EXTRA_FIELDS, "$1")
    parsable = when(octet_length(line) >= _MAX_FIELDS, truncated).otherwise(line)
    return from_csv(parsable, _STRING_SCHEMA, CSV_OPTIONS)


def field_count(line: ColumnLike) -> Column:
    """Count the fields in a line, including empty ones. Quoted commas are not delimiters."""
    line = as_column(line)
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def parse_amount(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or an infinity as a double; return null otherwise.

    A plain cast would also accept Java literals such as ``7d`` and ``0x1p3`` as amounts.
    """
    return when(text.rlike(_NUMBER), text).cast("double")


def cast_fields(fields: ColumnLike) -> list[Column]:
    """Convert the result of :func:`split_fields` to the five typed transaction columns."""
    return [
        (parse_amount if name == "amount" else _unescape_newlines)(
            as_column(fields)[name]
        ).alias(name)
        for name in TRANSACTION_COLUMNS
    ]
