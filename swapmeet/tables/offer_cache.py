"""Cache of the last month's offers, refreshed incrementally by polling the store."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swapmeet.functions.times import timestamp_literal, month_before, parse_time
from swapmeet.operators.records import latest
from swapmeet.schemas import STORED_OFFER, extend_schema
from swapmeet.sources.outputs import AppendTable, MergeTable
from swapmeet.sources.store import Scan

_CACHED_OFFER_SCHEMA = extend_schema(STORED_OFFER, fetched_at="timestamp")


class OfferCache:
    """Caches offers updated in the month before the last poll. Each poll fetches only updates since the previous one.

    Evicted rows are immediately filtered out on read, and physically removed at the next compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_offers: Scan):
        self.spark = spark
        self.folder = folder
        self.stored_offers = stored_offers
        self._polls = AppendTable(spark, f"{folder}/polls", "time string")
        poll_count = self._polls.next_batch_id()
        self.last_poll: str | None = (
            self._polls.read_batch(poll_count - 1).first()["time"]
            if poll_count
            else None
        )

    def poll(self, poll_time: str) -> None:
        """Fetch, merge and evict as of an ISO timestamp. No-op unless ``poll_time`` is after the last poll."""
        if self.last_poll and parse_time(poll_time) <= parse_time(self.last_poll):
            return
        now = timestamp_literal(poll_time)
        updated_at = col("updated_at")
        since = (
            timestamp_literal(self.last_poll) if self.last_poll else month_before(now)
        )
        fetched = self.stored_offers(self.spark).filter(
            (updated_at >= since) & (updated_at < now)
        )
        self._copy_as_of(now).merge(fetched.withColumn("fetched_at", now))
        # Commit the poll time last, so an interrupted poll is fetched and merged again.
        self._polls.append(
            self.spark.range(0, 1, numPartitions=1).select(lit(poll_time).alias("time"))
        )
        self.last_poll = poll_time

    def read(self) -> DataFrame:
        """Return the cached offers as of the last poll, each with the time of the poll that fetched it."""
        now = (
            timestamp_literal(self.last_poll)
            if self.last_poll
            else lit(None).cast("timestamp")
        )
        return self._copy_as_of(now).read(narrow=partial(_evict, now=now))

    def _copy_as_of(self, now: Column) -> MergeTable:
        def keep_latest_unexpired(rows: DataFrame) -> DataFrame:
            return latest(_evict(rows, now), ["doc_id"], ["fetched_at"])

        return MergeTable(
            self.spark,
            f"{self.folder}/offers",
            _CACHED_OFFER_SCHEMA,
            keep_latest_unexpired,
        )


def _evict(rows: DataFrame, now: Column) -> DataFrame:
    return rows.filter(col("updated_at") >= month_before(now))
