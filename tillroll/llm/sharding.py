"""Size-balanced sharding using sample-based range partitioning.

Rows are ordered by a key and partitioned into ranges at the quantiles of a size-weighted key
sample. Oversized ranges are resampled and split again. Each range is then sorted by one task.
Ranges are assigned to shards in order, and a range that overflows its shard is split at the row
where the shard is full. The result therefore does not depend on the samples.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.columns import ColumnLike, as_column
from tillroll.functions.draws import random_fraction
from tillroll.llm.frames import pack_input, unpack_input
from tillroll.sources.scratch import materialize

# The serial number allows range boundaries to fall between otherwise identical rows.
_SORT_COLUMNS = ("key", "tie", "serial")
_SAMPLES_PER_RANGE = 32
_MAX_SKEW_FACTOR = 2


def text_size(text: ColumnLike = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for the newline; null text has size 1."""
    return coalesce(octet_length(as_column(text)), lit(0)).cast("long") + 1


def _bigint_array_literal(values: Iterable[int]) -> Column:
    # One literal is far cheaper to plan than thousands, and is constant-folded to an array once.
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_index(boundaries: Sequence[tuple]) -> Column:
    """Count the sorted boundaries at or before each row's sort key, using binary search."""
    if not boundaries:
        return lit(0)
    boundary_arrays = [_bigint_array_literal(values) for values in zip(*boundaries)]
    sort_key = struct(*_SORT_COLUMNS)
    steps = lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        boundary = [
            get(array, index + step - 1).alias(name)
            for array, name in zip(boundary_arrays, _SORT_COLUMNS)
        ]
        can_advance = (index + step <= len(boundaries)) & (
            struct(*boundary) <= sort_key
        )
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _collect_range_stats(df: DataFrame, boundaries: Sequence[tuple]) -> list[Row]:
    stats_df = df.groupBy(_range_index(boundaries).alias("range")).agg(
        count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    return sorted(stats_df.collect())


def _sample_range_boundaries(
    ranged_df: DataFrame, load: Column, target: float, attempt: int
) -> list[tuple]:
    """Sample boundaries that split each range into subranges with a load near ``target``."""
    stride = target / _SAMPLES_PER_RANGE
    sample_df = ranged_df.filter(
        random_fraction(attempt, "splitter", *_SORT_COLUMNS) * stride < load
    )
    # Weight each sampled row by its load divided by its sampling probability.
    weight = greatest(load, lit(stride))
    running_weight = F.sum(weight).over(
        Window.partitionBy("range").orderBy(*_SORT_COLUMNS)
    )
    crosses_quantile = floor(running_weight / target) > floor(
        (running_weight - weight) / target
    )
    boundaries_df = sample_df.select(
        *_SORT_COLUMNS, crosses_quantile.alias("chosen")
    ).filter("chosen")
    return [tuple(boundary) for boundary in boundaries_df.drop("chosen").collect()]


def _balance_ranges(df: DataFrame, num_ranges: int) -> tuple[list[tuple], list[Row]]:
    """Split ranges until none is oversized, and return the boundaries and per-range statistics."""
    boundaries: list[tuple] = []
    range_stats = _collect_range_stats(df, boundaries)
    if not range_stats:
        return boundaries, range_stats
    # Adding the mean size as a per-row overhead also bounds the row count in ranges of tiny rows.
    row_overhead = max(range_stats[0].size / range_stats[0].rows, 1)
    target_load = (
        range_stats[0].size + row_overhead * range_stats[0].rows
    ) / num_ranges
    attempt = 0
    while oversized_ids := [
        stats.range
        for stats in range_stats
        if stats.size - stats.largest + row_overhead * (stats.rows - 1)
        > _MAX_SKEW_FACTOR * target_load
    ]:
        ranged_df = df.withColumn("range", _range_index(boundaries))
        oversized_df = ranged_df.filter(col("range").isin(oversized_ids))
        new_boundaries = _sample_range_boundaries(
            oversized_df, col("size") + row_overhead, target_load, attempt
        )
        boundaries = sorted({*boundaries, *new_boundaries})
        range_stats = _collect_range_stats(df, boundaries)
        attempt += 1
    return boundaries, range_stats


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: ColumnLike = "text",
    size: ColumnLike | None = None,
    tie: ColumnLike = "doc_id",
    ranges: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    A shard's total ``size`` (default: :func:`text_size`) is within one row's size of the mean.
    Rows are ordered by the hash of ``key``, then of the tiebreaker ``tie``, so equal keys are
    adjacent and are split only at shard boundaries. ``ranges`` is the number of independently
    sorted ranges, four per shuffle partition by default; it bounds the sample size and the number
    of boundaries collected to the driver.

    A null key or tiebreaker is treated as a regular value, and a null or negative size counts as
    0. Duplicate rows each get a slot. Small inputs may leave some shards empty, and empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    row_size = text_size() if size is None else as_column(size)
    keyed_df = materialize(
        pack_input(
            df,
            key=xxhash64(key),
            tie=xxhash64(tie),
            serial=monotonically_increasing_id(),
            size=greatest(row_size.cast("long"), lit(0)),
        )
    )
    num_ranges = ranges or 4 * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundaries, range_stats = _balance_ranges(keyed_df, num_ranges)

    def range_offset(metric: str) -> Column:
        totals_by_range = {row.range: row[metric] for row in range_stats}
        prefix_sums = accumulate(
            (totals_by_range.get(i, 0) for i in range(len(boundaries))), initial=0
        )
        return get(_bigint_array_literal(prefix_sums), col("range"))

    range_window = Window.partitionBy("range").orderBy(*_SORT_COLUMNS)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = (range_offset("size") + F.sum("size").over(running_window)).cast(
        "decimal(20,0)"
    )
    total_size = max(sum(row.size for row in range_stats), 1)
    midpoint_shard = call_function(
        "div", (2 * end_offset - col("size")) * num_shards, lit(2 * total_size)
    )
    assigned_df = keyed_df.withColumn("range", _range_index(boundaries)).select(
        "row",
        least(midpoint_shard, lit(num_shards - 1)).cast("int").alias("shard"),
        (range_offset("rows") + row_number().over(range_window)).alias("rank"),
    )
    shard_starts_df = assigned_df.groupBy("shard").agg(
        F.min("rank").alias("first_rank")
    )
    joined_df = assigned_df.join(broadcast(shard_starts_df), "shard")
    return unpack_input(
        joined_df, shard=col("shard"), slot=col("rank") - col("first_rank")
    )


def write_shards(
    sharded_df: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Write sharded rows to a new directory, partitioned as ``shard=N`` and sorted by slot.

    Multiple tasks can write one shard, so it may be any size; its file names sort in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").format(
        file_format
    ).save(folder)
