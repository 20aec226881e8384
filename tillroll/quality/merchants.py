"""Fuzzy matching of misspelt and reformatted merchant names against the known merchants."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    max_by,
    min_by,
    struct,
    translate,
    trim,
    when,
)

from tillroll.functions.columns import first_label
from tillroll.functions.rules import has_corrupt_merchant
from tillroll.operators.fuzzy import find_fuzzy_matches


def normalize_name(column: str) -> Column:
    """Trim spaces, uppercase ASCII letters and replace the remaining spaces with underscores."""
    return translate(
        trim(column), string.ascii_lowercase + " ", string.ascii_uppercase + "_"
    )


def repair_names(
    raw_df: DataFrame, known_merchants: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each distinct merchant value with its ``status`` and matching known name, if any.

    A value is 'repaired' only if its closest match is unique. Branches of the same chain differ by
    one character, so ties are reported as 'ambiguous' rather than broken arbitrarily.
    """
    merchant = col("merchant")
    counts_df = (
        raw_df.dropna(subset="merchant")
        .groupBy(merchant)
        .agg(count("*").alias("row_count"))
    )
    matches_df = find_fuzzy_matches(
        counts_df.select(
            merchant.alias("text"), normalize_name("merchant").alias("text_form")
        ),
        known_merchants.select(
            merchant.alias("name"), normalize_name("merchant").alias("name_form")
        ),
        max_edits,
    )
    # The first and last names at the minimum edit distance differ if and only if there is a tie.
    best_matches_df = matches_df.groupBy(col("text").alias("merchant")).agg(
        F.min("distance").alias("distance"),
        min_by("name", struct("distance", "name")).alias("first_name"),
        max_by("name", struct(-col("distance"), "name")).alias("last_name"),
        bool_or(col("name") == col("text")).alias("is_known"),
    )
    status = first_label(
        {
            "marker": has_corrupt_merchant(),
            "known": col("is_known"),
            "unmatched": col("distance").isNull(),
            "ambiguous": col("first_name") != col("last_name"),
        },
        otherwise="repaired",
    )
    matched = when(status == "known", merchant).when(
        status == "repaired", col("first_name")
    )
    return counts_df.join(best_matches_df, "merchant", "left").select(
        merchant,
        "row_count",
        status.alias("status"),
        matched.alias("matched_merchant"),
        when(status != "marker", col("distance")).alias("edit_distance"),
    )
