"""Ranks, running sums and lagged values for groups of any size.

A plain window processes an entire group in one task. To avoid this, each group is split into
*blocks*, contiguous ranges of its sort order. Windows run within each block, and a second window
over one summary row per block aggregates the preceding blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.functions.columns import ColumnLike, as_column, floor_div
from tillroll.sources.scratch import materialize

SEQ_BLOCK_SIZE = 2**16
_BLOCKS_PER_LOG_UNIT = 128


class Fold(NamedTuple):
    """An associative aggregate: an input expression, a reducer and a partial-result combiner."""

    value: Column
    reduce: Callable[[Column, WindowSpec | None], Column]
    combine: Callable[[Column, Column], Column]


def _make_reducer(aggregate: Callable[[Column], Column]) -> Callable:
    return lambda value, window: (
        aggregate(value) if window is None else aggregate(value).over(window)
    )


def sum_fold(value: ColumnLike) -> Fold:
    """Return a fold that sums a numeric column, yielding 0 for empty input."""
    return Fold(
        as_column(value),
        _make_reducer(F.sum),
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def row_count() -> Fold:
    """Return a fold that counts rows."""
    return sum_fold(lit(1))


def min_fold(value: ColumnLike) -> Fold:
    """Return a fold for the minimum non-null value."""
    return Fold(as_column(value), _make_reducer(F.min), least)


def max_fold(value: ColumnLike) -> Fold:
    """Return a fold for the maximum non-null value.

    Acts like ``lag`` when applied to a struct whose first field is the ordering column.
    """
    return Fold(as_column(value), _make_reducer(F.max), greatest)


def spend_fold(exact_amount: ColumnLike) -> Fold:
    """Return a fold that sums exact amounts without rounding."""
    return Fold(as_column(exact_amount), money.add_up, money.plus)


def seq_block(value: ColumnLike = "seq") -> Column:
    """Bucket a unique integer column into blocks of at most :data:`SEQ_BLOCK_SIZE` rows."""
    return floor_div(value, SEQ_BLOCK_SIZE)


def magnitude_block(value: ColumnLike) -> Column:
    """Bucket finite numbers of any sign and magnitude into log-scale blocks under 1% wide."""
    value = as_column(value).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    block: Column,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregated over the strictly preceding rows with the same key.

    ``order`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    The keys and the block must be non-null. ``df`` is evaluated twice.
    """
    block_keys = [*keys, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*block_keys).orderBy(*order).rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    prefix_cols = {name: f"_carried_{name}" for name in folds}

    bucketed = df.withColumn("_block", block)
    block_summaries = bucketed.groupBy(*block_keys).agg(
        *[fold.reduce(fold.value, None).alias(name) for name, fold in folds.items()]
    )
    block_prefixes = block_summaries.withColumns(
        {
            prefix_cols[name]: fold.reduce(col(name), block_window)
            for name, fold in folds.items()
        }
    ).drop(*folds)
    within_block = bucketed.withColumns(
        {name: fold.reduce(fold.value, row_window) for name, fold in folds.items()}
    )
    combined = {
        name: fold.combine(col(prefix_cols[name]), col(name))
        for name, fold in folds.items()
    }
    return (
        within_block.join(block_prefixes, block_keys)
        .withColumns(combined)
        .select(*df.columns, *folds)
    )


def with_global_prefix_aggregates(
    df: DataFrame, order: Sequence[ColumnLike], **folds: Fold
) -> DataFrame:
    """Apply :func:`with_prefix_aggregates` globally, using balanced range partitions as blocks.

    Range boundaries are sampled, so the rows are materialized once to keep the blocks stable.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    return with_prefix_aggregates(
        materialize(partitioned), [], order, col("_range"), **folds
    ).drop("_range")


def with_rank(df: DataFrame, order: Sequence[ColumnLike], output_col: str) -> DataFrame:
    """Add a 1-based global rank using one distributed sort. ``order`` must have no ties."""
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_cols))
    # One row per sort partition regardless of input size, so the unpartitioned window stays small.
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_position").alias("last_position")
    )
    last_rank = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_rank - col("last_position")).alias("_shift")
    )
    rank = (col("_position") + col("_shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets), "_range").select(*df.columns, rank)
