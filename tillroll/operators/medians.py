"""Exact medians for groups of any size.

The median of n values is the value at rank ceil(n/2) in ascending order. Small groups are sorted
directly. For large groups, a histogram locates the narrow bin containing the median, and only the
distinct values in that bin are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when
from pyspark.sql.types import StructType

from tillroll.functions.columns import floor_div
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordered import magnitude_block
from tillroll.sources.scratch import materialize, materialize_counted

SMALL_GROUP_ROWS = 50_000


def find_median_bins(df: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    """Return each key's ``row_count``, median ``bin`` and the median's rank in it (``place``)."""
    group_window = Window.partitionBy(*keys)
    row_count = F.sum("in_bin").over(group_window)
    preceding_count = F.sum("in_bin").over(group_window.orderBy("bin")) - col("in_bin")
    return (
        df.groupBy(*keys, bin_expr.alias("bin"))
        .agg(count("*").alias("in_bin"))
        .withColumns(
            {
                "row_count": row_count,
                "place": floor_div(row_count + 1, 2) - preceding_count,
            }
        )
        .filter(col("place").between(1, col("in_bin")))
        .drop("in_bin")
    )


def _median_by_histogram(
    df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Return one row per key with its median, sorting only the bin that contains it."""
    data_type = df.select(value).schema[0].dataType
    bin_expr = magnitude_block(
        value[data_type.names[0]] if isinstance(data_type, StructType) else value
    )
    median_bins = materialize(find_median_bins(df, keys, bin_expr))
    binned = df.select(*keys, value.alias(output_col), bin_expr.alias("bin"))
    preceding_count = F.sum("copies").over(
        Window.partitionBy(*keys).orderBy(output_col)
    ) - col("copies")
    return (
        join_lookup(binned, median_bins, [*keys, "bin"])
        .groupBy(*keys, "place", output_col)
        .agg(count("*").alias("copies"))
        .withColumn("place", col("place") - preceding_count)
        .filter(col("place").between(1, col("copies")))
        .select(*keys, output_col)
    )


def _median_by_sorting(
    df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the group's ``row_count`` and median to every row by sorting the whole group."""
    ordered_window = Window.partitionBy(*keys).orderBy(output_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "row_count": count("*").over(group_window),
        "_place": row_number().over(ordered_window),
    }
    is_median = col("_place") == floor_div(col("row_count") + 1, 2)
    return (
        df.withColumn(output_col, value)
        .withColumns(window_cols)
        .withColumn(
            output_col, F.max(when(is_median, col(output_col))).over(group_window)
        )
        .drop("_place")
    )


def with_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add the group's ``row_count`` and the median of each expression in ``values``.

    Each expression must be a finite, non-null number, or a struct whose first field is one, and
    may reference medians defined earlier in ``values``. ``df`` is evaluated several times.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("row_count"))
    large_groups, num_large_groups = materialize_counted(
        group_sizes.filter(col("row_count") > small_group_rows)
    )

    small_df = join_lookup(df, large_groups, keys, "left_anti")
    for output_col, value in values.items():
        small_df = _median_by_sorting(small_df, keys, output_col, value)
    if not num_large_groups:
        return small_df

    large_df = materialize(join_lookup(df, large_groups, keys, "left_semi"))
    for output_col, value in values.items():
        medians = _median_by_histogram(
            join_lookup(large_df, large_groups, keys), keys, output_col, value
        )
        large_groups = materialize(join_lookup(medians, large_groups, keys))
    return small_df.unionByName(join_lookup(large_df, large_groups, keys))
