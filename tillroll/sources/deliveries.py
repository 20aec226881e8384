"""Write CSV files to a landing folder.

Each call creates one *delivery*: a new subfolder that is staged under a hidden name and renamed
once all its files are complete. Files are named ``batch_<number>.csv`` on a local file system and
written to ``file_id=<number>`` partition directories elsewhere. Existing files are never modified.
"""

import logging
import os
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    repeat,
    struct,
    to_csv,
)

from tillroll.functions.columns import any_of
from tillroll.functions.csv_text import CSV_OPTIONS, needs_escaping, escape_newlines
from tillroll.schemas import LANDING_HEADER, TRANSACTION_COLUMNS
from tillroll.session import get_shuffle_partitions, small_file_settings
from tillroll.sources import files, landing

logger = logging.getLogger(__name__)

# When a local disk is accessed through ViewFs, Hadoop would otherwise write a checksum file next to
# every file, and then fail to load any file that was edited manually.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_delivery_folder(folder: str, name: str | None = None) -> str:
    """Return the path of a delivery, generating a random name if none is given."""
    return f"{folder.rstrip('/')}/delivery-{name or uuid.uuid4().hex[:12]}"


def _write_local_files(lines: DataFrame, staging_path: str, header: str) -> list[str]:
    """Write newline-terminated ``line`` bytes to one file per ``file_id``; return the subfolders.

    Each task attempt writes to its own subfolder, so output from failed attempts is excluded.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = None
        for batch in batches:
            if not folder:
                folder = f"part-{uuid.uuid4().hex[:16]}"
                os.mkdir(f"{staging_path}/{folder}")
            runs = pc.run_end_encode(batch["file_id"])
            lines_by_file = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            contents = pc.binary_join(lines_by_file, pa.scalar(b"", batch["line"].type))
            for file_id, content in zip(runs.values.to_pylist(), contents):
                with open(f"{staging_path}/{folder}/batch_{file_id}.csv", "ab") as file:
                    if not file.tell():
                        file.write(header.encode())
                    file.write(content.as_buffer())
        if folder:
            yield pa.record_batch({"folder": [folder]})

    return [
        folder
        for (folder,) in lines.mapInArrow(write_partition, "folder string").collect()
    ]


def _write_delivery(
    df: DataFrame, delivery: str, header_line: str, line: Column, **options: object
) -> str:
    """Write a delivery from rows partitioned by ``file_id`` and sorted by file and line order.

    ``header_line`` and ``line`` must match what Spark's writer produces with ``options``. That
    writer is bypassed on local file systems: without its native library, Hadoop spawns a ``chmod``
    process for every file and folder, which takes far longer than writing a batch.
    """
    spark = df.sparkSession
    staging_dir = files.OwnFolder(spark, delivery.rpartition("/")[0], "_draft")
    staged_output = f"{staging_dir.path}/files"
    try:
        if local_path := files.get_local_path(spark, staging_dir.path):
            line_bytes = concat(coalesce(line, lit("")), lit("\n")).cast("binary")
            lines = df.select("file_id", line_bytes.alias("line"))
            files.make_folder(spark, staged_output)
            for folder in _write_local_files(lines, local_path, header_line):
                files.move(
                    spark, f"{staging_dir.path}/{folder}", f"{staged_output}/{folder}"
                )
        else:
            writer = df.write.partitionBy("file_id").option("maxRecordsPerFile", 0)
            writer.save(staged_output, **_NO_CHECKSUM_FILES, **options)
        files.move(spark, staged_output, delivery)
    finally:
        staging_dir.remove()
    return delivery


def write_batches(
    transactions: DataFrame,
    folder: str,
    order: Sequence[str],
    name: str | None = None,
    is_gathered: bool = False,
) -> str:
    """Write one CSV file per ``file_id`` and return the delivery path.

    Files include the landing header and encode null as an empty field. Each record takes one line:
    embedded newlines are escaped (the loader unescapes them) and the affected count is logged.
    Set ``is_gathered`` to skip the repartition when each file's rows are already in one partition.
    """
    if not is_gathered:
        transactions = transactions.repartition(
            get_shuffle_partitions(transactions.sparkSession), "file_id"
        )
    string_columns = [column for column in TRANSACTION_COLUMNS if column != "amount"]
    fields = [
        (escape_newlines(column) if column in string_columns else col(column)).alias(
            header_name
        )
        for column, header_name in zip(TRANSACTION_COLUMNS, LANDING_HEADER)
    ]
    metrics = Observation()
    escaped_count = count_if(any_of(map(needs_escaping, string_columns))).alias(
        "escaped"
    )
    records_df = (
        transactions.observe(metrics, count("*").alias("records"), escaped_count)
        .sortWithinPartitions("file_id", *order)
        .select("file_id", *fields)
    )
    delivery = get_delivery_folder(folder, name)
    header_line = ",".join(LANDING_HEADER) + "\n"
    line = to_csv(struct(*LANDING_HEADER), CSV_OPTIONS)
    _write_delivery(
        records_df,
        delivery,
        header_line,
        line,
        format="csv",
        header=True,
        **CSV_OPTIONS,
    )
    logger.info("delivered %d records in %s", metrics.get["records"], delivery)
    if metrics.get["escaped"]:
        logger.warning(
            "%d records of %s have escaped line breaks",
            metrics.get["escaped"],
            delivery,
        )
    return delivery


def read_batches(spark: SparkSession, delivery: str) -> DataFrame:
    """Read the output of :func:`write_batches`, with ``file_id`` and ``record_no`` columns."""
    with small_file_settings(spark):
        return landing.select_fields_with_position(
            landing.read_records(spark, delivery, with_arrival=False)
        )


def restore_files(lines: DataFrame, folder: str) -> str:
    """Rebuild the original files from archived lines and return the delivery path.

    Lines missing from the archive are written as blank lines to preserve line numbers.
    """
    prev_line_no = lag("line_no", default=0).over(
        Window.partitionBy("file_id").orderBy("line_no")
    )
    padded_line = concat(repeat(lit("\n"), col("line_no") - prev_line_no - 1), "line")
    text_df = (
        lines.filter(col("line_no") > 0)
        .repartition(get_shuffle_partitions(lines.sparkSession), "file_id")
        .withColumn("text", padded_line)
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "text")
    )
    return _write_delivery(
        text_df, get_delivery_folder(folder), "", col("text"), format="text"
    )
