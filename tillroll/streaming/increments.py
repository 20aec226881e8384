"""Shared helpers for streaming jobs: stream cleaning and exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import ColumnLike
from tillroll.functions.rules import is_purchase
from tillroll.operators.cleaning import CLEANING_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import staged
from tillroll.streaming.seen import SeenIds


class MicroBatchId(NamedTuple):
    """A micro-batch identifier that is stable across retries: the query id and batch number."""

    stream: str
    number: int

    @property
    def token(self) -> str:
        """The idempotency token for this micro-batch's table writes."""
        return f"{self.stream}.{self.number}"


MicroBatchHandler = Callable[[DataFrame, MicroBatchId], object]


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a stream.

    If ``every`` is set (such as ``"5 minutes"``), the stream runs until stopped. Otherwise it
    processes the available data and stops; a restart resumes from the checkpoint. A new checkpoint
    reprocesses the source from the beginning, so it also needs new output tables.
    """

    checkpoint: str
    every: str | None = None

    @property
    def seen_ids(self) -> str:
        """The path where a deduplicating stream stores the ids it has seen."""
        return f"{self.checkpoint}/seen_ids"


def for_each_micro_batch(
    stream_df: DataFrame, progress: StreamConfig, handler: MicroBatchHandler
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``handler``.

    After a crash, Spark replays the last micro-batch with the same :class:`MicroBatchId`. A handler
    that passes the batch's token to all its writes therefore has exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id in the checkpoint metadata stays the same even if the checkpoint is moved.
        metadata = files.read_json(
            stream_df.sparkSession, f"{progress.checkpoint}/metadata"
        )
        handler(batch_df, MicroBatchId(metadata["id"], batch_number))

    trigger = (
        {"processingTime": progress.every} if progress.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", progress.checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def for_each_clean_micro_batch(
    raw_df: DataFrame,
    extra_columns: Sequence[ColumnLike],
    progress: StreamConfig,
    handler: MicroBatchHandler,
) -> StreamingQuery:
    """Pass each micro-batch's deduplicated, valid purchases to ``handler``.

    The raw stream must arrive in ``seq`` order. The union of the cleaned batches equals
    :func:`tillroll.operators.cleaning.clean` applied to the whole stream.

    Seen ids never expire, so they are stored in a table alongside the checkpoint rather than in the
    state store, which would have to fit on the executors. ``dropDuplicates`` would also keep an
    arbitrary row within a micro-batch, and send all duplicates of a hot key to one task.
    """
    spark = raw_df.sparkSession
    seen_ids = SeenIds(spark, progress.seen_ids)

    def clean_and_process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        df = batch_df.select(*CLEANING_COLUMNS, *extra_columns)
        with staged(spark, seen_ids.first_unseen(df, batch_id.number)) as deduped_df:
            save_seen_ids = partial(seen_ids.add, deduped_df, batch_id.number)
            run_concurrently(
                spark,
                partial(handler, deduped_df.filter(is_purchase()), batch_id),
                save_seen_ids,
            )

    return for_each_micro_batch(raw_df, progress, clean_and_process_batch)
