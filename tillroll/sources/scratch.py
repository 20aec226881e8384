"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there rather than kept on executors, so that losing an executor
costs a re-read and never the job.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillroll.sources.files import OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Dictionary encoding is not worth its write cost for files that are read only once or twice.
SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_SCRATCH_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = OwnFolder(spark, shared_folder(spark), f"tillroll-{purpose}")
    folder.remove_at_exit()
    return folder.path


def _write_and_reopen(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**SCRATCH_WRITE_OPTIONS).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The files are kept until the result is passed to :func:`release` or the application exits.
    """
    spark = rows.sparkSession
    folder = OwnFolder(spark, shared_folder(spark), "tillroll-step")
    folder.remove_at_exit()
    materialized_df = _write_and_reopen(spark, rows, folder.path)
    _SCRATCH_FOLDER_BY_DF[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again."""
    for df in dfs:
        _SCRATCH_FOLDER_BY_DF.pop(df).remove()


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the number of rows written."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a ``with`` block, reading them back through ``spark``."""
    folder = OwnFolder(spark, shared_folder(spark), "tillroll-staged")
    try:
        yield _write_and_reopen(spark, rows, folder.path)
    finally:
        folder.remove()
