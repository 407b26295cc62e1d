"""Base class for streaming services that maintain tables."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swapmeet.sources.files import Location
from swapmeet.streaming.runner import Batch, RunSettings, await_queries, start_batches


class ForeignOutputError(RuntimeError):
    """A service's folder was written under another checkpoint."""


class Service(ABC):
    """A streaming query that applies each micro-batch to tables in ``folder``.

    Spark may replay the last batch after a failure, so ``_process`` must use the batch ID for idempotent writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def start(self, *sources: Any, settings: RunSettings) -> StreamingQuery:
        """Start consuming the sources, resuming from the checkpoint."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. The service need not be running."""

    @abstractmethod
    def _process(self, batch: Batch) -> None:
        """Process one micro-batch."""

    def drain(self, *sources: Any) -> DataFrame:
        """Process all available input, checkpointing in the service's folder, and return the result."""
        await_queries(self.start(*sources, settings=RunSettings.draining(self.folder)))
        return self.read()

    def _follow(self, stream: DataFrame, settings: RunSettings) -> StreamingQuery:
        def process_batch(batch: Batch) -> None:
            self._claim_folder(batch.query_id)
            self._process(batch)

        return start_batches(type(self).__name__, stream, process_batch, settings)

    def _claim_folder(self, query_id: str) -> None:
        """Mark the folder as owned by this query, or raise if it belongs to another checkpoint.

        A new checkpoint restarts batch IDs at 0, so existing tables would skip its batches as replays.
        """
        marker_dir = f"{self.folder}/_checkpoint_of/{type(self).__name__}"
        if set(Location(self.spark, marker_dir).children()) - {query_id}:
            raise ForeignOutputError(
                f"{self.folder} belongs to another checkpoint; use that one or a new folder"
            )
        Location(self.spark, f"{marker_dir}/{query_id}").make_folder()
