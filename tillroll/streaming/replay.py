"""Replay a stored table as a stream, to rebuild a streaming table or to test a job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import files
from tillroll.sources.scratch import SCRATCH_WRITE_OPTIONS, create_scratch_folder

MICRO_BATCH_COUNT = 3


def assign_micro_batch_number(
    df: DataFrame, order: str, count: int = MICRO_BATCH_COUNT
) -> Column:
    """Assign zero-based micro-batch numbers by approximate quantile of a numeric or timestamp column."""
    sort_key = col(order).cast("double")
    probabilities = [i / count for i in range(1, count)]
    boundaries = (
        df.agg(percentile_approx(sort_key, probabilities, 100)).first()[0]
        if probabilities
        else None
    )
    return sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )


class ReplaySource:
    """A table split into micro-batches by ``order``; ``stream`` reads those delivered so far."""

    def __init__(self, df: DataFrame, order: str, count: int = MICRO_BATCH_COUNT):
        self._spark = spark = df.sparkSession
        self._waiting = f"{create_scratch_folder(spark, 'waiting')}/rows"
        self._watched = create_scratch_folder(spark, "inbox")
        numbered = df.withColumn(
            "increment", assign_micro_batch_number(df, order, count)
        )
        numbered.write.options(**SCRATCH_WRITE_OPTIONS).parquet(
            self._waiting, partitionBy="increment"
        )
        self._no_rows = df.limit(0)
        reader = spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._watched, recursiveFileLookup=True)

    def deliver(self, batch_number: int) -> None:
        """Move a micro-batch into the watched folder so the stream sees all its files at once."""
        batch_path = f"{self._waiting}/increment={batch_number}"
        if not files.exists(self._spark, batch_path):
            self._no_rows.write.parquet(batch_path)
        files.move(self._spark, batch_path, f"{self._watched}/{batch_number}")


def replay(
    deliver_batch: Callable[[int], object],
    start_query: Callable[[], StreamingQuery],
    numbers: Sequence[int] = range(MICRO_BATCH_COUNT),
) -> None:
    """Deliver each micro-batch in ``numbers``, then run the query until it has caught up.

    The query stops between micro-batches, so every run after the first resumes from the checkpoint.
    """
    for batch_number in numbers:
        deliver_batch(batch_number)
        start_query().awaitTermination()
