"""Read CSV files with a single header line recursively from the landing folder.

A file named ``batch_<number>.csv``, or located in a ``file_id=<number>`` folder, uses that number
as its id, and the numbers define the arrival order. Unnumbered files sort first, oldest first, and
use a hash of their path as the id.

Files are read as text lines and then parsed with the fixed five-field schema, because Spark's CSV
source does not expose line positions and deduplication uses them to choose which row to keep.
Small files are read whole, so numbering their lines needs no shuffle. Large files are split across
tasks. LF, CRLF and a lone CR are all treated as line terminators.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.columns import ColumnLike
from tillroll.functions.csv_text import is_blank, is_record, split_fields, cast_fields
from tillroll.functions.dates import MINUTE_MICROS, time_bucket
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordered import (
    min_fold,
    row_count,
    seq_block,
    sum_fold,
    with_prefix_aggregates,
)
from tillroll.schemas import TRANSACTION_COLUMNS
from tillroll.session import estimate_small_file_tasks
from tillroll.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 8 * 2**20

# For a task that reads only a few files up to this size, startup overhead exceeds the run time.
TINY_FILE_BYTES = 256 * 2**10

# File listings up to this length are sorted in one task and broadcast. Longer ones are shuffled.
SHORT_LIST_FILES = 500_000

# By default, a file stream ignores files modified more than a week before the newest file.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
_FILE_NUMBER_PATTERN = r"(?:/batch_|^file_id=)(-?\d+)(?:\.csv[.\w]*|/part-[^/]+)$"
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_LINE_END_PATTERN = r"\r\n?|\n"
_LINE_END_AND_BLANK_LINES_PATTERN = r"[\r\n](?:\s*[\r\n])?"


class Load(NamedTuple):
    """A load into a raw table: its run id and the highest ``seq`` used by previous loads."""

    run_id: int = 1
    after_seq: int = 0

    @classmethod
    def after(cls, raw_df: DataFrame) -> "Load":
        """Return the next load, continuing from the highest ``run_id`` and ``seq`` in ``raw_df``."""
        max_exprs = [zeroifnull(F.max(name)) for name in ("run_id", "seq")]
        last_run_id, last_seq = raw_df.agg(*max_exprs).first()
        return cls(last_run_id + 1, last_seq)


def extract_file_number(path: ColumnLike = "file_path") -> Column:
    """Extract the number from the file name or parent folder name, or null if there is none."""
    digits = regexp_extract(substring_index(path, "/", -2), _FILE_NUMBER_PATTERN, 1)
    return nullif(digits, lit("")).try_cast("bigint")


def _file_id() -> Column:
    return coalesce(extract_file_number(), xxhash64("file_path"))


def _file_columns() -> list[Column]:
    landed_at = col("_metadata.file_modification_time").alias("landed_at")
    return [col("_metadata.file_path"), landed_at]


def _with_file_splits(text: DataFrame) -> DataFrame:
    """Select each line with its file metadata and the offset of its file split (``piece``)."""
    line = make_valid_utf8("value")
    split_offset = col("_metadata.file_block_start")
    return text.select(
        *_file_columns(), split_offset.alias("piece"), line.alias("line")
    )


def with_read_order(df: DataFrame) -> DataFrame:
    """Add ``read_order``, which increases monotonically within each file split."""
    return df.withColumn("read_order", monotonically_increasing_id())


def _number_split_lines(split_lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``record_no`` to the lines of files that may span multiple splits."""
    non_blank_flag = (~is_blank("line")).cast("int")
    counted_df = with_prefix_aggregates(
        split_lines_df,
        ["file_path"],
        ["read_order"],
        col("piece"),
        lines=row_count(),
        filled_lines=sum_fold(non_blank_flag),
        header=min_fold(struct("piece", "read_order", non_blank_flag.alias("filled"))),
    )
    record_no = col("filled_lines") - col("header.filled") + 1
    return counted_df.withColumns({"line_no": col("lines") + 1, "record_no": record_no})


def _split_whole_files(files_df: DataFrame, separator: str) -> DataFrame:
    """Split ``content`` on ``separator`` into one row per ``line``, with a 0-based ``place``."""
    text = make_valid_utf8(col("content").cast("string"))
    terminated_text = concat(text, when(text.endswith("\n"), "").otherwise("\n"))
    lines = F.slice("content", 1, size("content") - 1)
    split_df = files_df.withColumn("content", split(terminated_text, separator))
    # Every file has a line. The outer explode avoids a non-empty check that would repeat the split.
    return split_df.select("*", posexplode_outer(lines).alias("place", "line")).drop(
        "content"
    )


def _scan_landing_folder(
    spark: SparkSession, folder: str, whole_bytes: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the small files, the lines of all other files (or None), and the total file count."""
    is_uncompressed = ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    file_size = col("_metadata.file_size")
    is_small = (file_size <= whole_bytes) & is_uncompressed
    is_tiny = is_small & (file_size <= TINY_FILE_BYTES)
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    file_count, large_count, tiny_count, max_tiny_bytes = files_df.agg(
        count("*"),
        count_if(~is_small),
        count_if(is_tiny),
        F.max(when(is_tiny, file_size)),
    ).first()

    # Spark sorts files by size, so coalescing all of them would put the largest in a single task.
    columns = [*_file_columns(), "length", "content"]
    num_tasks = estimate_small_file_tasks(spark, tiny_count, max_tiny_bytes or 0)
    small_files_df = files_df.filter(is_tiny).select(*columns).coalesce(num_tasks)
    if tiny_count + large_count < file_count:
        small_files_df = (
            files_df.filter(is_small & ~is_tiny).select(*columns).union(small_files_df)
        )
    if not large_count:
        return small_files_df, None, file_count
    large_df = spark.read.text(folder, recursiveFileLookup=True).filter(~is_small)
    # Line numbering reads its input twice, and a second scan might use different split boundaries.
    return (
        small_files_df,
        materialize(with_read_order(_with_file_splits(large_df))),
        file_count,
    )


def _count_lines_per_file(split_lines_df: DataFrame) -> DataFrame:
    return split_lines_df.groupBy("file_path", "landed_at").agg(
        count("*").alias("length")
    )


def _extract_records(split_lines_df: DataFrame) -> DataFrame:
    return (
        _number_split_lines(split_lines_df)
        .filter(is_record())
        .select("file_path", "record_no", "line")
    )


def _with_seq_ranges(files_df: DataFrame, file_count: int) -> DataFrame:
    """Assign each file a ``seq`` range of size ``length``, in arrival order.

    Only the file listing is sorted, never the records.
    """
    files_df = files_df.withColumns(
        {"file_no": extract_file_number(), "batch_id": _file_id()}
    )
    arrival_order = ["file_no", "landed_at", "file_path"]
    if file_count <= SHORT_LIST_FILES:
        range_start = F.sum("length").over(Window.orderBy(*arrival_order)) - col(
            "length"
        )
        return broadcast(files_df.withColumn("stretch_start", range_start))
    minute_bucket = when(
        col("file_no").isNull(), time_bucket("landed_at", MINUTE_MICROS)
    )
    block = struct(seq_block("file_no"), minute_bucket)
    return with_prefix_aggregates(
        files_df, [], arrival_order, block, stretch_start=sum_fold("length")
    )


def _to_raw_rows(records: DataFrame, load: Load) -> DataFrame:
    return records.withColumn("fields", split_fields("line")).select(
        (col("stretch_start") + col("record_no") + load.after_seq).alias("seq"),
        "batch_id",
        lit(load.run_id).cast("bigint").alias("run_id"),
        "landed_at",
        col("record_no").cast("bigint"),
        *cast_fields("fields"),
    )


def read_lines(
    spark: SparkSession, folder: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read every raw ``line`` in a landing folder with its ``file_id`` and ``line_no``, for audits."""
    small_files_df, split_lines_df, _ = _scan_landing_folder(spark, folder, whole_bytes)
    columns = [_file_id().alias("file_id"), col("line_no").cast("bigint"), "line"]
    lines = _split_whole_files(small_files_df, _LINE_END_PATTERN).withColumn(
        "line_no", col("place") + 1
    )
    lines = lines.select(*columns)
    return (
        lines
        if split_lines_df is None
        else lines.union(_number_split_lines(split_lines_df).select(*columns))
    )


def read_records(
    spark: SparkSession,
    folder: str,
    load: Load = Load(),
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    with_arrival: bool = True,
) -> DataFrame:
    """Read all records in a landing folder as unfiltered raw rows, mapping fields by position.

    In addition to the five fields, each row has its file id (``batch_id``), a 1-based ``record_no``
    within that file, ``run_id``, ``landed_at`` and a unique ``seq`` that increases in arrival order.
    If ``with_arrival`` is false, the last two are omitted, avoiding a join with the file listing.
    """
    small_files_df, split_lines_df, file_count = _scan_landing_folder(
        spark, folder, whole_bytes
    )
    files_df = small_files_df.drop("content")
    if split_lines_df is not None:
        files_df = files_df.unionByName(_count_lines_per_file(split_lines_df))
    files_df = _with_seq_ranges(files_df, file_count)

    def with_file_metadata(df: DataFrame) -> DataFrame:
        if with_arrival:
            return join_lookup(df, files_df, ["file_path"])
        null_columns = dict.fromkeys(["stretch_start", "landed_at"], lit(None))
        return df.withColumns({"batch_id": _file_id(), **null_columns})

    contents_df = with_file_metadata(small_files_df.select("file_path", "content"))
    lines = _split_whole_files(contents_df, _LINE_END_AND_BLANK_LINES_PATTERN)
    records = lines.filter(col("place") > 0).withColumnRenamed("place", "record_no")
    if split_lines_df is not None:
        records = records.unionByName(
            with_file_metadata(_extract_records(split_lines_df))
        )
    raw_df = _to_raw_rows(records, load)
    return raw_df if with_arrival else raw_df.drop("seq", "landed_at")


def parse_archived_lines(lines: DataFrame, load: Load) -> DataFrame:
    """Parse a table of ``file_id``, ``line_no`` and ``line`` into raw rows without ``record_no``."""
    lines = lines.select(col("file_id").alias("batch_id"), "line_no", "line")
    lengths_df = (
        lines.groupBy("batch_id")
        .agg(F.max("line_no").alias("length"))
        .filter("length > 0")
    )
    files_df = with_prefix_aggregates(
        lengths_df,
        [],
        ["batch_id"],
        seq_block("batch_id"),
        stretch_start=sum_fold("length"),
    )
    records = join_lookup(
        lines.filter(is_record()), materialize(files_df), ["batch_id"]
    )
    metadata_columns = {"record_no": col("line_no"), "landed_at": current_timestamp()}
    return _to_raw_rows(records.withColumns(metadata_columns), load).drop("record_no")


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of landing files as they arrive; see :func:`parse_micro_batch_lines`.

    Each micro-batch reads all pending files, or the oldest ``max_files`` of them.
    """
    rate_limit_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    reader = spark.readStream.options(**_NO_FILE_AGE_LIMIT, **rate_limit_options)
    return _with_file_splits(reader.text(folder, recursiveFileLookup=True))


def parse_micro_batch_lines(lines: DataFrame, load: Load) -> DataFrame:
    """Parse streamed lines into the same raw rows as :func:`read_records`.

    The lines must have been materialized after applying :func:`with_read_order`.
    """
    files_df = _count_lines_per_file(lines)
    files_df = _with_seq_ranges(files_df, files_df.count())
    return _to_raw_rows(
        join_lookup(_extract_records(lines), files_df, ["file_path"]), load
    )


def select_fields_with_position(raw_df: DataFrame) -> DataFrame:
    """Select the five transaction fields with each row's source file id and record number."""
    return raw_df.select(
        col("batch_id").alias("file_id"), "record_no", *TRANSACTION_COLUMNS
    )
