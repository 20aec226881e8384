"""Pre-load validation of landing files.

The checks take rows of ``file_id``, ``line_no`` and ``line``, as returned by
:func:`tillroll.sources.landing.read_lines`.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    nullif,
    sha2,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillroll.functions.columns import first_label
from tillroll.functions.csv_text import (
    field_count,
    is_record,
    parse_amount,
    split_fields,
    cast_fields,
)
from tillroll.functions.dates import purchase_day
from tillroll.functions.rules import is_finite
from tillroll.operators.joins import join_lookup
from tillroll.schemas import LANDING_HEADER, TRANSACTION_COLUMNS
from tillroll.sources.scratch import materialize, release, staged
from tillroll.sources.tables import Table

logger = logging.getLogger(__name__)

_DIGEST_HEX_DIGITS = 15


def validate_records(lines_df: DataFrame) -> DataFrame:
    """Parse records into typed fields and set ``reason`` to the first failed check, or null."""
    fields = col("fields")
    amount = fields["amount"]
    reason = first_label(
        {
            "repeated_header": fields["transaction_id"] == LANDING_HEADER[0],
            "field_count": col("field_count") != len(LANDING_HEADER),
            "missing_id": fields["transaction_id"].isNull(),
            "bad_amount": amount.isNotNull() & ~is_finite(parse_amount(amount)),
            "bad_date": purchase_day(fields["transaction_date"]).isNull(),
        }
    ).alias("reason")
    return (
        lines_df.filter(is_record())
        .withColumns(
            {"fields": split_fields("line"), "field_count": field_count("line")}
        )
        .select(
            "file_id", "line_no", "line", "field_count", reason, *cast_fields(fields)
        )
    )


def load_with_quarantine(
    lines_df: DataFrame, output_path: str, quarantine: str
) -> tuple[int, int]:
    """Write valid records as typed rows and quarantine the rest with their raw line and reason.

    Returns the loaded and quarantined counts. Null customers, negative amounts and duplicate ids
    pass this validation; the cleaning step handles them.
    """
    spark = lines_df.sparkSession
    is_invalid = col("reason").isNotNull()
    validated_df = validate_records(lines_df).withColumn(
        "line", when(is_invalid, col("line"))
    )
    with staged(spark, validated_df) as records_df:
        valid_df = records_df.filter(~is_invalid).select(
            "file_id", "line_no", *TRANSACTION_COLUMNS
        )
        invalid_df = records_df.filter(is_invalid).drop(*TRANSACTION_COLUMNS)
        counts = Table(spark, output_path).replace(valid_df), Table(
            spark, quarantine
        ).replace(invalid_df)
    logger.info("landing: %d records loaded, %d quarantined", *counts)
    return counts


def audit_files(lines_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Reconcile received files with the sender's manifest, giving files in either a ``status``."""
    received_df = lines_df.groupBy("file_id").agg(
        count_if(is_record()).alias("records")
    )
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_id", col("line").alias("header")
    )
    status = first_label(
        {
            "missing": col("records").isNull(),
            "unlisted": col("file_name").isNull(),
            "bad_header": ~col("header").eqNullSafe(",".join(LANDING_HEADER)),
            "count_mismatch": col("declared_rows") != col("records"),
        },
        otherwise="ok",
    )
    return (
        received_df.join(headers_df, "file_id", "left")
        .join(manifest_df, "file_id", "full")
        .select(
            "file_id",
            "file_name",
            "declared_rows",
            zeroifnull("records").alias("record_count"),
            col("header").alias("header_line"),
            status.alias("status"),
        )
    )


def _contents_digest() -> Column:
    """Build an order-independent digest: the record count and two sums of 60-bit SHA-256 slices."""
    hash_sums = []
    for start in (1, 1 + _DIGEST_HEX_DIGITS):
        hash_slice = conv(
            substring(sha2("line", 256), start, _DIGEST_HEX_DIGITS), 16, 10
        )
        hash_sums.append(F.sum(hash_slice.cast("bigint").cast("decimal(19,0)")))
    return struct(count("*"), *hash_sums)


def find_resent_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's records seen in earlier files and find the earliest file it duplicates."""
    records_df = lines_df.filter(is_record())
    shared_lines_df = materialize(
        records_df.groupBy("line")
        .agg(F.min("file_id").alias("first_file"), F.max("file_id").alias("last_file"))
        .filter(col("first_file") < col("last_file"))
    )
    file_stats_df = materialize(
        join_lookup(records_df, shared_lines_df, ["line"], "left")
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count_if(col("first_file") < col("file_id")).alias("seen_before"),
            _contents_digest().alias("digest"),
        )
    )
    release(shared_lines_df)
    originals_df = file_stats_df.groupBy("digest").agg(
        F.min("file_id").alias("original")
    )
    copy_of = nullif("original", "file_id").alias("copy_of")
    return join_lookup(file_stats_df, originals_df, ["digest"]).select(
        "file_id", "record_count", "seen_before", copy_of
    )
