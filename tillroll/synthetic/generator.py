"""Generate batches of synthetic transactions.

Only the list of batches is shuffled. Each row is computed from the seed, its batch and its index,
so the job scales with the number of executors and the output is deterministic for a given seed.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillroll.functions.dates import (
    DAY_MICROS,
    SECOND_MICROS,
    format_id_timestamp,
    format_iso_timestamp,
    time_bucket,
)
from tillroll.functions.draws import random_below
from tillroll.operators.ordered import row_count, seq_block, with_prefix_aggregates
from tillroll.session import get_shuffle_partitions
from tillroll.sources import deliveries
from tillroll.synthetic.defects import ROW_KEY, inject_all

# Default batch parameters. Ranges are inclusive.
BATCH_SIZE = 400
CUSTOMERS_PER_BATCH = 50
CUSTOMER_NUMBERS = (10_000, 99_999)
AMOUNT_CENTS = (500, 50_000)
ID_SUFFIXES = (100, 999)
MERCHANTS = ("STORE_23", "ONLINE_SHOP", "GAS_STATION", "TECH_MART", "COFFEE_HOUSE")


def _random_between(
    bounds: tuple[int, int], seed: int, salt: str, *key_columns: Column | str
) -> Column:
    low, high = bounds
    return low + random_below(high - low + 1, seed, salt, *key_columns)


def _transaction_id(seed: int, row_index: Column) -> Column:
    issued_at = timestamp_micros(col("first_issue_micros") + row_index)
    suffix = _random_between(ID_SUFFIXES, seed, "suffix", "batch_id", row_index)
    return concat(format_id_timestamp(issued_at), suffix.cast("string"))


def _customer_id(seed: int) -> Column:
    pool_index = random_below(CUSTOMERS_PER_BATCH, seed, "pool place", *ROW_KEY)
    customer_number = _random_between(
        CUSTOMER_NUMBERS, seed, "customer", "batch_id", pool_index
    )
    return concat(lit("C"), customer_number.cast("string"))


def _purchase_time(seed: int) -> Column:
    seconds_ago = random_below(DAY_MICROS // SECOND_MICROS, seed, "time", *ROW_KEY)
    max_purchase_micros = unix_micros("landed_at") - 1
    return format_iso_timestamp(
        timestamp_micros(max_purchase_micros - seconds_ago * SECOND_MICROS)
    )


def _merchant(seed: int, merchants: Sequence[str]) -> Column:
    index = random_below(len(merchants), seed, "merchant", *ROW_KEY)
    return lit(list(merchants))[index]


def create_batches(
    spark: SparkSession, num_batches: int, landed_at: datetime.datetime
) -> DataFrame:
    """Return one row per batch landing at ``landed_at``. Ids follow those of earlier landing times."""
    landed_at_col = lit(landed_at)
    file_id = unix_micros(landed_at_col) + col("id")
    return spark.range(num_batches).select(
        file_id.alias("file_id"), landed_at_col.alias("landed_at")
    )


def generate_valid_transactions(
    batches: DataFrame,
    seed: int,
    batch_size: int = BATCH_SIZE,
    merchants: Sequence[str] = MERCHANTS,
) -> DataFrame:
    """Generate ``batch_size`` valid, numbered rows for each ``file_id`` and its ``landed_at``.

    Each batch derives its ids from its own range of microseconds before it lands, so ids are
    unique even when batches land at the same time.
    """
    if batch_size < 1 or not merchants:
        raise ValueError("a batch needs at least one row and one merchant")
    landing_second = time_bucket("landed_at", SECOND_MICROS).alias("second")
    batch_metadata = batches.select(
        col("file_id").alias("batch_id"), "landed_at", landing_second
    )
    latest_first = struct(-col("second"), -seq_block("batch_id"))
    first_issue_micros = (
        col("second") * SECOND_MICROS - (col("later_batches") + 1) * batch_size
    )
    row_index = col("row_index")
    return (
        with_prefix_aggregates(
            batch_metadata,
            [],
            [desc("batch_id")],
            latest_first,
            later_batches=row_count(),
        )
        .withColumn("first_issue_micros", first_issue_micros)
        .repartition(get_shuffle_partitions(batches.sparkSession), "batch_id")
        .withColumn("row_index", explode(sequence(lit(0), lit(batch_size - 1))))
        .select(
            *ROW_KEY,
            when(row_index > 0, _transaction_id(seed, row_index - 1)).alias(
                "previous_id"
            ),
            _transaction_id(seed, row_index).alias("transaction_id"),
            _customer_id(seed).alias("customer_id"),
            (_random_between(AMOUNT_CENTS, seed, "amount", *ROW_KEY) / 100).alias(
                "amount"
            ),
            _purchase_time(seed).alias("transaction_date"),
            _merchant(seed, merchants).alias("merchant"),
        )
    )


def land_batches(
    batches: DataFrame,
    landing_folder: str,
    seed: int,
    batch_size: int = BATCH_SIZE,
    merchants: Sequence[str] = MERCHANTS,
    name: str | None = None,
) -> str:
    """Write one CSV file of dirty transactions per batch to a landing folder, in a single pass.

    Returns the path of the new subfolder; pass it to :func:`count_records_per_file` for a report.
    """
    transactions = inject_all(
        generate_valid_transactions(batches, seed, batch_size, merchants), seed
    )
    transactions = transactions.withColumnRenamed("batch_id", "file_id")
    return deliveries.write_batches(
        transactions, landing_folder, ["row_index"], name, is_gathered=True
    )


def count_records_per_file(spark: SparkSession, delivery_path: str) -> DataFrame:
    """Read a delivery back and count the ``records`` actually written to each file."""
    by_file = deliveries.read_batches(spark, delivery_path).groupBy("file_id")
    return by_file.agg(count("*").alias("records"))
