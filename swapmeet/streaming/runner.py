"""Helpers for starting, triggering and awaiting streaming queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swapmeet.workspace import materialize_counted, scratch_scope

log = logging.getLogger(__name__)

# Spark local property that holds the current micro-batch's query ID.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class RunSettings:
    """Settings common to all services.

    ``checkpoint`` is the service's checkpoint location. It must stay paired with the service's
    outputs, which detect replays by batch ID. Batches run back to back unless a ``trigger_interval``
    such as ``"10 seconds"`` is set. ``drain`` uses the ``availableNow`` trigger, so the service stops
    after processing the input available at startup. Input deleted before it is read is skipped
    unless ``fail_on_data_loss`` is set.
    """

    checkpoint: str
    trigger_interval: str | None = None
    drain: bool = False
    fail_on_data_loss: bool = False

    def __post_init__(self) -> None:
        if self.drain and self.trigger_interval:
            raise ValueError("a service either drains its input or runs at an interval")

    @classmethod
    def draining(cls, output: str) -> "RunSettings":
        """Return settings for a single ``availableNow`` run, checkpointed under ``output``."""
        return cls(f"{output}/checkpoint", drain=True)

    def for_service(self, name: str) -> "RunSettings":
        """Return a copy of these settings with a separate checkpoint location for the named service."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class Batch:
    """One micro-batch. ``rows`` is materialized, so it can be reused without recomputation.

    ``query_id`` is stable for the lifetime of the checkpoint. A batch replayed after a
    failure has the same ``query_id`` and ``id``.
    """

    rows: DataFrame
    size: int
    query_id: str
    id: int


def start_writer(
    writer: DataStreamWriter, settings: RunSettings, output_mode: str = "append"
) -> StreamingQuery:
    """Start a streaming query with the trigger and checkpoint location from ``settings``."""
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    elif settings.trigger_interval:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    return (
        writer.outputMode(output_mode)
        .option("checkpointLocation", settings.checkpoint)
        .start()
    )


def start_batches(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Batch], None],
    settings: RunSettings,
) -> StreamingQuery:
    """Call ``process_batch`` for every micro-batch and log its row count under ``name``.

    Each batch is read from its source once and materialized in the caller's session, where adaptive query
    execution is enabled even for stateful streams. Its intermediate tables are removed afterwards.
    """
    spark = stream.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            df, row_count = materialize_counted(batch_df, spark)
            log.info("%s: batch %d has %d rows", name, batch_id, row_count)
            process_batch(
                Batch(
                    df,
                    row_count,
                    spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                    batch_id,
                )
            )

    return start_writer(stream.writeStream.foreachBatch(run_batch), settings)


def start_console(
    stream: DataFrame,
    settings: RunSettings,
    num_rows: int = 20,
    output_mode: str = "append",
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each micro-batch without truncating values."""
    writer = stream.writeStream.format("console").options(
        truncate=False, numRows=num_rows
    )
    return start_writer(writer, settings, output_mode)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others and raise."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
