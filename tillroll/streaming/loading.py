"""Streaming ingestion from landing files to bronze, and on to the clean and serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.upsert import upsert_if_newer
from tillroll.plans.serving import TRANSACTIONS_LAYOUT, check_keys
from tillroll.schemas import BRONZE_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_KEY
from tillroll.sources import files, landing
from tillroll.sources.scratch import staged
from tillroll.sources.tables import Table
from tillroll.streaming.increments import (
    StreamConfig,
    MicroBatchId,
    for_each_clean_micro_batch,
    for_each_micro_batch,
)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the raw rows that :func:`load_landing_files` has written so far."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze, recursiveFileLookup=True)


def stream_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the bronze table as a stream in ``seq`` order, for the downstream streaming jobs."""
    return spark.readStream.schema(BRONZE_SCHEMA).parquet(
        bronze, recursiveFileLookup=True
    )


def _write_micro_batch(lines_df: DataFrame, bronze: str, batch_number: int) -> None:
    """Parse the lines and commit the records atomically as a subfolder, unless it already exists."""
    spark = lines_df.sparkSession
    name = f"increment={batch_number:010d}"
    committed_names = files.list_names(spark, bronze)
    if name in committed_names:
        return
    latest_df = (
        read_bronze(spark, f"{bronze}/{committed_names[-1]}")
        if committed_names
        else None
    )
    load = landing.Load() if latest_df is None else landing.Load.after(latest_df)
    staging = files.OwnFolder(spark, bronze, "_draft")
    try:
        landing.parse_micro_batch_lines(lines_df, load).write.parquet(
            f"{staging.path}/{name}"
        )
        # The next load continues run_id and seq from the latest folder, so it must not be empty.
        if not read_bronze(spark, f"{staging.path}/{name}").isEmpty():
            files.move(spark, f"{staging.path}/{name}", f"{bronze}/{name}")
    finally:
        staging.remove()


def load_landing_files(
    spark: SparkSession,
    landing_folder: str,
    bronze: str,
    progress: StreamConfig,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the records of each CSV file to the raw table as it arrives, exactly once.

    Each micro-batch is a separate run, with ``seq`` values above all earlier ones. The table is
    plain Parquet, so that it can also be a streaming source, and is tied to this checkpoint.
    For many small files, configure the session with :func:`tillroll.session.small_file_settings`.

    ``max_files`` processes a backlog in micro-batches of that many files, oldest first, so that a
    failure replays only one batch. File numbers then determine the order only within each batch.
    """

    def append_batch(lines_df: DataFrame, batch_id: MicroBatchId) -> None:
        with staged(spark, landing.with_read_order(lines_df)) as ordered_lines_df:
            _write_micro_batch(ordered_lines_df, bronze, batch_id.number)

    if files.list_names(spark, bronze) and not files.list_names(
        spark, progress.checkpoint
    ):
        raise FileExistsError(
            f"{bronze} holds rows that {progress.checkpoint} has no record of"
        )
    files.make_folder(spark, bronze)
    lines_df = landing.stream_lines(spark, landing_folder, max_files)
    return for_each_micro_batch(lines_df, progress, append_batch)


def load_clean_rows(
    raw: DataFrame, cleaned: str, progress: StreamConfig
) -> StreamingQuery:
    """Append each id's first row if it is a valid purchase. Drop duplicates, no matter how late."""
    table = Table(raw.sparkSession, cleaned)

    def append_batch(purchases_df: DataFrame, batch_id: MicroBatchId) -> None:
        table.append(purchases_df, batch_id.token)

    return for_each_clean_micro_batch(
        raw, ["transaction_date", "merchant"], progress, append_batch
    )


def serve_rows(
    raw: DataFrame,
    served: str,
    quarantine: str,
    progress: StreamConfig,
    initial_rows: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert raw rows into the serving table, tolerating out-of-order and replayed micro-batches.

    Each row stores its ``source_seq`` and is replaced only by a row with a higher one. A streamed
    row always replaces one written by a batch job or taken from ``initial_rows``, which seeds the
    table if it does not exist.
    """
    table = Table(raw.sparkSession, served, TRANSACTIONS_LAYOUT)
    updates_df = raw.select(*TRANSACTION_COLUMNS, col("seq").alias("source_seq"))
    if initial_rows is not None and not table.exists():
        table.append(initial_rows)
    table.create(updates_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        changes = check_keys(batch_df, table.layout, quarantine, batch_id.token)
        keys_df = broadcast_if_small(
            changes.rows.select(*TRANSACTION_KEY).distinct(), changes.sent
        )
        existing_df = table.read(changes.partitions, keys_df, with_notes=True)
        latest_df = upsert_if_newer(
            existing_df, changes.rows, TRANSACTION_KEY, ["source_seq"]
        )
        table.append(latest_df, batch_id.token)

    return for_each_micro_batch(updates_df, progress, upsert_batch)
