"""Streaming sinks that write each micro-batch exactly once."""

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierfold.functions.time import format_duration
from tierfold.sources.files import Folder
from tierfold.sources.store import Transaction, TableStore

EVERY_SECOND = timedelta(seconds=1)
NO_TRIGGER_DELAY = timedelta(0)


def start_appending(
    stream: DataFrame, location: str, every: timedelta = EVERY_SECOND
) -> StreamingQuery:
    """Append ``stream`` to the Parquet table at ``location``."""
    return (
        _build_stream_writer(stream, location, every).format("parquet").start(location)
    )


def start_committing(
    stream: DataFrame,
    store: TableStore,
    stage_batch: Callable[[DataFrame], Transaction],
    every: timedelta = EVERY_SECOND,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit the transaction returned by ``stage_batch`` for each micro-batch, together with its batch ID.

    Spark may replay the last batch after a failure; the stored batch ID makes the write idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch", -1):
            stage_batch(batch).commit(batch=batch_id)
        else:
            _drain_batch(batch)

    return (
        _build_stream_writer(stream, store.folder.location, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def start_committing_per_poll(
    arrivals: DataFrame,
    store: TableStore,
    stage_poll: Callable[[DataFrame, int], Transaction],
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Like ``start_committing``, but commit once per ``poll``, in ascending order.

    A job that catches up on several polls in one micro-batch therefore ends in the same state as one
    that never fell behind. The batch is read once and cached because staging scans it several times.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            for poll in sorted(
                row.poll for row in batch.persist().select("poll").distinct().collect()
            ):
                if [batch_id, poll] > store.progress.get("position", []):
                    stage_poll(batch.filter(f"poll = {poll}"), poll).commit(
                        position=[batch_id, poll]
                    )
        finally:
            batch.unpersist()

    return (
        _build_stream_writer(arrivals, store.folder.location, every)
        .foreachBatch(process_batch)
        .start()
    )


def start_relaying(
    stream: DataFrame,
    feed_folder: str,
    select_rows: Callable[[DataFrame, DataFrame], DataFrame],
    every: timedelta = EVERY_SECOND,
) -> StreamingQuery:
    """Atomically write rows from each micro-batch to ``feed_folder``, for another job to consume with ``read_feed``.

    ``select_rows`` takes the batch and all previously written rows, and returns the rows to write.
    """
    feed = Folder(stream.sparkSession, feed_folder)
    feed.make()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if feed.exists(str(batch_id)):
            _drain_batch(batch)
        else:
            existing_df = stream.sparkSession.read.schema(stream.schema).parquet(
                feed_folder, recursiveFileLookup=True
            )
            # Readers skip names that begin with an underscore.
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            select_rows(batch, existing_df).write.parquet(feed.path(staging_dir))
            feed.move(staging_dir, str(batch_id))

    return (
        _build_stream_writer(stream, feed_folder, every)
        .foreachBatch(process_batch)
        .start()
    )


def _drain_batch(batch: DataFrame) -> None:
    """Write an already committed batch to the no-op sink so that stateful operators still save their state."""
    batch.write.save(format="noop", mode="append")


def _build_stream_writer(
    stream: DataFrame, location: str, every: timedelta
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{location}/_progress")
    return writer.trigger(processingTime=format_duration(every))
