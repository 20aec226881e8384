"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, struct, xxhash64

from tillroll.operators.joins import join_lookup


def pack_input(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input into a ``row`` struct to avoid name collisions, and add working columns."""
    working_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_input(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the :func:`pack_input` struct and add result columns, replacing same-named ones."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    result_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(*[col("row")[name].alias(name) for name in names], *result_cols)


def with_sample_keys(df: DataFrame) -> DataFrame:
    """Select ``(label, value)`` with a hash-based sample key, ``lot``, shared by duplicate rows."""
    return df.select("label", "value", xxhash64("label", "value").alias("lot"))


def sample_distinct(df: DataFrame, per_label: int, max_rows: int) -> DataFrame:
    """Return a deterministic sample of distinct ``(label, value)`` rows with their ``lot`` keys.

    Labels are sampled round-robin until each has ``per_label`` rows or the total is ``max_rows``.
    Sampling runs on hashes, so only the selected values are shuffled.
    """
    keyed_df = with_sample_keys(df)
    sample_keys = keyed_df.select("label", "lot").distinct()
    with_counts = join_lookup(
        sample_keys, sample_keys.groupBy("label").count(), ["label"]
    )
    # Keys are uniformly distributed, so only the lowest few per label need to be ranked.
    expected_rank = (col("lot") / 2.0**64 + 0.5) * col("count")
    rank = row_number().over(Window.partitionBy("label").orderBy("lot"))
    candidates = with_counts.filter(expected_rank <= 2 * per_label + 50).withColumn(
        "turn", rank
    )
    selected = (
        candidates.filter(col("turn") <= per_label)
        .orderBy("turn", "lot")
        .limit(max_rows)
    )
    sampled_df = keyed_df.join(broadcast(selected.select("lot")), "lot", "left_semi")
    return sampled_df.dropDuplicates(["lot"])
