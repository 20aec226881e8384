"""SparkSession creation and utilities for caller-managed sessions."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

_DEFAULTS = {
    "spark.app.name": "tillroll",
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to split skewed keys across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Estimated cost of opening a small file, in bytes scanned. Spark's default is 4 MB.
_OPEN_COST_BYTES = 32 * 2**10


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, taking master and sizing from ``spark-submit`` or ``overrides``."""
    return SparkSession.builder.config(
        map={**_DEFAULTS, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it to ``repartition`` stops Spark from coalescing small but expensive partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark to read many small files with fewer tasks.

    Settings that the caller has set explicitly are not overridden.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return settings(spark, unset)


def estimate_small_file_tasks(
    spark: SparkSession, file_count: int, file_bytes: int
) -> int:
    """Estimate the task count for reading equally sized files under :func:`small_file_settings`.

    Spark packs files into partitions at execution time, so those settings have no effect on a
    DataFrame evaluated after the context exits.
    """
    with small_file_settings(spark):
        conf = spark._jsparkSession.sessionState().conf()
        cost_bytes = file_count * (file_bytes + conf.filesOpenCostInBytes())
    task_count = math.ceil(cost_bytes / conf.filesMaxPartitionBytes())
    return max(task_count, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently to make use of idle cores.

    Jobs inherit the caller's job group and are cancelled with it. Waits for all jobs to finish,
    then returns their results or raises the first failure in submission order.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
