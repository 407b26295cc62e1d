"""A matcher that reads from a replica of the store and refreshes it by polling."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swapmeet.functions.times import timestamp_literal, parse_time
from swapmeet.operators.records import decode_records
from swapmeet.schemas import MATCH, OFFER
from swapmeet.sources.outputs import AppendTable
from swapmeet.sources.topics import Topic
from swapmeet.streaming.matcher import Matcher, split_by_time
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.tables.store_copy import ChangeLogStore, StoreReplica


class CachedMatcher(Matcher):
    """Matches each record against the last month's offers, then writes the results to ``matches`` and publishes them.

    ``polls`` lists ISO timestamps that must not change between runs. Each record uses the snapshot of the latest poll
    at or before its ``ts``, falling back to the first poll. Without ``polls``, the store is polled before every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ChangeLogStore,
        polls: Sequence[str] = (),
        sink: Topic | None = None,
    ):
        super().__init__(spark, folder, store.data.store(), sink)
        self._polls = sorted(polls, key=parse_time)
        self._copy = StoreReplica(spark, f"{folder}/copy", store)
        metadata_schema = StructType.fromDDL(
            "msg_partition long, msg_offset long, polled_at timestamp"
        )
        self._matches = AppendTable(
            spark, f"{folder}/matches", StructType([*metadata_schema, *MATCH])
        )

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        return self._follow(
            decode_records(
                source.stream(self.spark, settings.fail_on_data_loss), OFFER
            ),
            settings,
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _process(self, batch: Batch) -> None:
        if self._polls:
            sub_batches = split_by_time(batch, self._polls[1:])
            due_polls = dict(enumerate(self._polls[: max(sub_batches, default=-1) + 1]))
        else:
            sub_batches = {batch.id: batch}
            due_polls = {batch.id: datetime.now(UTC).isoformat()}
        for poll_id, poll_time in due_polls.items():
            self._copy.poll(poll_id, poll_time)
        for poll_id, sub_batch in sub_batches.items():
            self._match(sub_batch, self._copy.as_of(poll_id))

    def _publish(self, batch: Batch, matches: DataFrame) -> None:
        poll_id = batch.id % len(self._polls) if self._polls else batch.id
        self._matches.append(
            matches.withColumn(
                "polled_at", timestamp_literal(self._copy.time_of(poll_id))
            ),
            batch.id,
        )
        super()._publish(batch, self._matches.read_batch(batch.id))
