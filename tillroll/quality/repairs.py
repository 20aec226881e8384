"""Proposed corrections for purchases that a load drops or assigns to the wrong date or customer.

These functions do not modify any table; they report records to resubmit or raise with the sender.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    transform,
    translate,
    trim,
    when,
    year,
)

from tillroll.functions import money
from tillroll.functions.columns import first_label, concat_labels
from tillroll.functions.csv_text import is_blank, parse_amount, split_fields
from tillroll.functions.dates import parse_month_first_date, purchase_day, utc_date
from tillroll.operators.cleaning import clean, compute_partial_totals
from tillroll.operators.joins import join_lookup
from tillroll.schemas import LANDING_HEADER, TRANSACTION_COLUMNS
from tillroll.sources.scratch import materialize

MAX_LAG_DAYS = 45

# Match only one or two digits after the comma: with three, it may be a thousands separator.
_DECIMAL_COMMA = r"^( *-?\d+),(\d\d? *)\z"
_CURRENCY_SIGN = r"^ *\$"


def _with_fields(lines_df: DataFrame) -> DataFrame:
    fields = array(*[col("fields")[name] for name in TRANSACTION_COLUMNS])
    return lines_df.withColumn("fields", split_fields("line")).withColumn(
        "fields", fields
    )


def _find_reordered_files(lines_df: DataFrame) -> DataFrame:
    """Return files whose header reorders the five columns, with the positions in ``places``."""
    headers = transform("fields", lambda header: lower(trim(header)))
    positions = [
        greatest(array_position(headers, header), array_position(headers, name)).cast(
            "int"
        )
        - 1
        for header, name in zip(LANDING_HEADER, TRANSACTION_COLUMNS)
    ]
    return (
        materialize(_with_fields(lines_df.filter(col("line_no") == 1)))
        .select("file_id", array(*positions).alias("places"))
        .filter((array_min("places") >= 0) & (col("places") != sort_array("places")))
    )


def recover_records(lines_df: DataFrame) -> DataFrame:
    """Return corrected versions of the landing records that a positional load misparses or skips.

    ``repairs`` lists the fixes applied: 'column_order' maps fields by the file's header,
    'missing_header' keeps a first line that is a record with a valid date, and 'amount_format'
    parses amounts such as ``$7.50`` and ``7,50``.
    """
    mapped_columns = {
        name: col("fields")[coalesce(col("places")[index], lit(index))]
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    amount_without_currency = regexp_replace("amount", _CURRENCY_SIGN, "")
    normalized_amount = regexp_replace(amount_without_currency, _DECIMAL_COMMA, "$1.$2")
    is_first_line = col("line_no") == 1
    repairs = concat_labels(
        {
            "column_order": col("places").isNotNull(),
            "missing_header": is_first_line,
            "amount_format": (normalized_amount != col("amount"))
            & parse_amount(normalized_amount).isNotNull(),
        }
    )
    # This cheap pre-filter lets nearly all lines skip field splitting.
    is_candidate = is_first_line | col("places").isNotNull() | col("line").rlike('[$"]')
    non_blank_df = lines_df.filter((col("line_no") > 0) & ~is_blank("line"))
    with_positions_df = join_lookup(
        non_blank_df, _find_reordered_files(lines_df), ["file_id"], "left"
    )
    return (
        materialize(_with_fields(with_positions_df.filter(is_candidate)).drop("line"))
        .withColumns(mapped_columns)
        .filter(~is_first_line | purchase_day().isNotNull())
        .withColumns({"repairs": repairs, "amount": parse_amount(normalized_amount)})
        .filter(col("repairs") != "")
        .select("file_id", "line_no", *TRANSACTION_COLUMNS, "repairs")
    )


def find_misdated_purchases(
    raw_df: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Return cleaned rows whose date is implausible for their landing date, with a ``likely_day``.

    A plausible date is at most ``max_lag_days`` before landing or, to allow for time zones ahead of
    UTC, one day after. The ``cause`` is 'month_first' or 'wrong_year' if that correction yields a
    plausible date, and otherwise 'unreadable' or 'unexplained'.
    """
    max_date = date_add("landed_on", 1)

    def null_if_implausible(date: Column) -> Column:
        return when(date.between(date_sub("landed_on", max_lag_days), max_date), date)

    year_diff = year(max_date) - year("booked_day")
    shifted_dates = [
        add_months("booked_day", 12 * (year_diff - offset)) for offset in (0, 1)
    ]
    candidate_dates = {
        "month_first": null_if_implausible(parse_month_first_date("transaction_date")),
        "wrong_year": coalesce(*map(null_if_implausible, shifted_dates)),
    }
    causes = {cause: date.isNotNull() for cause, date in candidate_dates.items()}
    causes["unreadable"] = col("booked_day").isNull()
    date_columns = [
        purchase_day().alias("booked_day"),
        utc_date("landed_at").alias("landed_on"),
    ]
    return (
        clean(raw_df, "transaction_date", *date_columns)
        .filter(null_if_implausible(col("booked_day")).isNull())
        .select(
            "*",
            first_label(causes, otherwise="unexplained").alias("cause"),
            coalesce(*candidate_dates.values()).alias("likely_day"),
        )
    )


def find_malformed_customer_ids(raw_df: DataFrame) -> DataFrame:
    """Find customer ids with lowercase letters or padding, whose spend is aggregated separately.

    Each row includes the normalized id as ``proper_id`` (null if blank) and that id's totals.
    """
    normalized_id = translate(
        trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    totals_df = materialize(
        compute_partial_totals(clean(raw_df), "customer_id").withColumn(
            "spend", money.to_cents("spend")
        )
    )
    malformed_df = totals_df.filter(normalized_id != col("customer_id")).withColumn(
        "proper_id", nullif(normalized_id, lit(""))
    )
    lookup_df = totals_df.toDF("proper_id", "proper_transactions", "proper_spend")
    return join_lookup(malformed_df, lookup_df, ["proper_id"], "left")
