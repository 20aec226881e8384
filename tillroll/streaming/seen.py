"""Seen ids for stream deduplication, bucketed so that a join shuffles only the micro-batch."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    zeroifnull,
)

from tillroll.operators.dedup import keep_first
from tillroll.plans.serving import TRANSACTIONS_LAYOUT
from tillroll.session import get_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.catalog import quote_sql_string


def _id_key() -> Column:
    """Encode the id as a non-null join key, because a null-safe join cannot use the buckets."""
    return coalesce(concat("transaction_id", lit(".")), lit("")).alias("id_key")


def _issue_month() -> Column:
    return zeroifnull(expr(TRANSACTIONS_LAYOUT.split_by)).alias("month")


def _get_table_name(spark: SparkSession, folder: str) -> str:
    return f"seen_ids_{hashlib.sha256(files.qualify_path(spark, folder).encode()).hexdigest()[:16]}"


def _register_bucketed_table(spark: SparkSession, folder: str, num_buckets: int) -> str:
    """Register a folder in the catalog as a bucketed table and return the table name."""
    table_name = _get_table_name(spark, folder)
    files.make_folder(spark, folder)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} (id_key string, increment bigint, month int)
        USING parquet OPTIONS (`parquet.enable.dictionary#id_key` false) PARTITIONED BY (month)
        CLUSTERED BY (id_key) SORTED BY (id_key) INTO {num_buckets} BUCKETS
        LOCATION {quote_sql_string(files.qualify_path(spark, folder))}"""
    )
    spark.catalog.recoverPartitions(table_name)
    return table_name


class SeenIds:
    """An external table of seen ids, partitioned by the month in which each id was issued.

    It starts with one bucket per shuffle partition and keeps that bucket count until compaction.
    Each compaction writes a subfolder, ``<buckets>.<generation>``; only the latest is active.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._open_latest()

    def _open_latest(self) -> None:
        subfolders = files.list_names(self._spark, self._folder) or [
            str(get_shuffle_partitions(self._spark))
        ]
        self._generation, latest = max(
            (int(name.partition(".")[2] or 0), name) for name in subfolders
        )
        self._buckets = int(latest.partition(".")[0])
        self._name = _register_bucketed_table(
            self._spark, f"{self._folder}/{latest}", self._buckets
        )

    def first_unseen(self, df: DataFrame, increment: int) -> DataFrame:
        """Return the first row by ``seq`` of each id not seen in an earlier micro-batch.

        All null ids are treated as a single id.
        """
        months = df.agg(collect_set(_issue_month())).first()[0]
        is_relevant = col("month").isin(months) & (col("increment") < increment)
        seen_ids = self._spark.table(self._name).filter(is_relevant).select("id_key")
        deduplicated = keep_first(df.select("*", _id_key()), ["id_key"], ["seq"])
        return deduplicated.join(seen_ids.hint("merge"), "id_key", "left_anti").select(
            *df.columns
        )

    def add(self, df: DataFrame, increment: int) -> None:
        """Record the ids as seen. A micro-batch ignores its own entries, so it is safe to retry."""
        ids = df.select(_id_key(), lit(increment).cast("bigint"), _issue_month())
        ids.repartition(self._buckets, "id_key").write.insertInto(self._name)

    def compact(self) -> int:
        """Compact the per-micro-batch files into one per bucket and month, and return the id count.

        The bucket count is reset to this session's number of shuffle partitions, so a table that
        has outgrown its buckets can be rebucketed. The stream must be stopped during compaction.
        """
        spark = self._spark
        folder = self._folder
        num_buckets = get_shuffle_partitions(self._spark)
        old_generations = files.list_names(spark, folder)
        by_id = (
            spark.table(self._name)
            .repartition(num_buckets, "id_key")
            .groupBy("id_key", "month")
        )
        ids = by_id.agg(F.min("increment").alias("first")).select(
            "id_key", "first", "month"
        )
        staging_folder = files.OwnFolder(spark, folder, "_draft")
        staging_path = f"{staging_folder.path}/ids"
        try:
            ids.write.insertInto(
                _register_bucketed_table(spark, staging_path, num_buckets)
            )
            files.move(
                spark, staging_path, f"{folder}/{num_buckets}.{self._generation + 1}"
            )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {_get_table_name(spark, staging_path)}")
            staging_folder.remove()
        for name in old_generations:
            old_path = f"{folder}/{name}"
            spark.sql(f"DROP TABLE IF EXISTS {_get_table_name(spark, old_path)}")
            files.move(spark, old_path, f"{folder}/_replaced/{name}")
        self._open_latest()
        return spark.table(self._name).count()
