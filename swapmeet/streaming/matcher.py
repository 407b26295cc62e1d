"""Services that match incoming offers with mutually compatible stored offers and publish the matches."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.codec import encode_json
from swapmeet.functions.times import timestamp_literal
from swapmeet.operators.contacts import with_both_contacts
from swapmeet.operators.matching import (
    OfferIndex,
    MatchRule,
    is_small_batch,
    match_batch,
    match_indexed,
)
from swapmeet.operators.offers import OFFER_FIELDS, match_fields
from swapmeet.operators.pattern_join import extract_give_ngrams
from swapmeet.operators.records import decode_rows
from swapmeet.schemas import MATCH, OFFER, PLAIN_MATCH, RECORD_KEY
from swapmeet.sources.store import Store, snapshot_documents
from swapmeet.sources.topics import FolderTopic, Topic
from swapmeet.streaming.rejects import RejectedOffers
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service
from swapmeet.workspace import materialize_on_demand, run_concurrently


class Matcher(Service):
    """Publishes one JSON message per match between an incoming offer and a stored offer.

    The store is re-read for every batch. If it has users, matches are enriched with both sides' contacts.
    Without a ``sink``, the messages go to ``match_topic`` in the matcher's folder.

    Offers whose pattern is invalid, blocked or unsafe are written to the ``rejects`` table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: Store, sink: Topic | None = None
    ):
        super().__init__(spark, folder)
        self.store = store
        self.sink = sink or FolderTopic(f"{folder}/match_topic").create(spark)
        self.schema = MATCH if store.users else PLAIN_MATCH
        self.rejects = RejectedOffers(spark, folder)
        self._store_size = 0

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        return self._follow(
            decode_rows(source.stream(self.spark, settings.fail_on_data_loss), OFFER),
            settings,
        )

    def read(self) -> DataFrame:
        """Return the decoded messages from the match topic."""
        return decode_rows(self.sink.read(self.spark), self.schema).select(
            *self.schema.names
        )

    def _process(self, batch: Batch) -> None:
        self._match(batch, self.store)

    def _match(self, batch: Batch, store: Store) -> None:
        stored = snapshot_documents(store.offers(self.spark))
        blocked = self._blocked(store)
        undecided = []
        incoming = _exclude_blocked_offers(
            batch.rows.select(*RECORD_KEY, *OFFER.names), blocked
        )
        candidates = _exclude_blocked_offers(stored.select(*OFFER_FIELDS), blocked)
        pairs = self._pairs(
            incoming, batch.size, candidates, MatchRule(on_undecided=undecided.append)
        )
        matches = pairs.select(*[f"a.{name}" for name in RECORD_KEY], *match_fields())
        if store.users:
            matches = with_both_contacts(
                matches, snapshot_documents(store.users(self.spark))
            )
        run_concurrently(
            self.spark,
            lambda: self._publish(batch, matches),
            lambda: self.rejects.add(batch, stored, undecided, blocked),
        )

    def _pairs(
        self, incoming: DataFrame, batch_size: int, stored: DataFrame, rule: MatchRule
    ) -> DataFrame:
        # Recount the store only when the batch is large relative to the store's last known size.
        if not is_small_batch(batch_size, self._store_size):
            self._store_size = stored.count()
        return match_batch(incoming, batch_size, stored, rule, self._store_size)

    def _publish(self, batch: Batch, matches: DataFrame) -> None:
        self.sink.publish(
            matches.select(encode_json(self.schema).alias("payload")),
            batch.query_id,
            batch.id,
        )

    def _blocked(self, store: Store) -> DataFrame | None:
        return (
            snapshot_documents(store.blocked_takes(self.spark))
            if store.blocked_takes
            else None
        )


class SnapshotMatcher(Matcher):
    """A matcher that snapshots and indexes the store once at startup.

    Batches are cheaper, but later writes to the store are visible only after a restart.
    N-grams of the stored ``give`` values are materialized on the first small batch and reused for later lookups.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: Store, sink: Topic | None = None
    ):
        super().__init__(spark, folder, store, sink)
        self._live_store = store
        self._index: OfferIndex | None = None
        self._grams: Callable[[], DataFrame] | None = None

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        self.store = self._live_store.snapshot(self.spark)
        stored = self.store.offers(self.spark).select(*OFFER_FIELDS)
        self._index = OfferIndex.of(
            _exclude_blocked_offers(stored, self._blocked(self.store))
        )
        self._grams = materialize_on_demand(
            extract_give_ngrams(self._index.kinds.select("give").distinct())
        )
        return super().start(source, settings=settings)

    def _pairs(
        self, incoming: DataFrame, batch_size: int, stored: DataFrame, rule: MatchRule
    ) -> DataFrame:
        incoming_index = OfferIndex.of(incoming, rule)
        stored_index = self._index
        if is_small_batch(incoming_index.kind_count, stored_index.kind_count):
            stored_index = stored_index.wanted_by(incoming_index, self._grams())
        return match_indexed(incoming_index, stored_index)


class PhasedMatcher(Matcher):
    """A point-in-time matcher for a store that changes at known times.

    Each row is matched against the store version in effect at its ``ts``, however late it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stores: Sequence[Store],
        change_times: Sequence[str],
    ):
        super().__init__(spark, folder, stores[0])
        self._stores = stores
        self._change_times = change_times

    def read(self) -> DataFrame:
        """Return the published matches with ``phase``, the 1-based index of the store version used."""
        phase = (col("batch_id") % len(self._stores) + 1).cast("int").alias("phase")
        return decode_rows(self.sink.read_published(self.spark), self.schema).select(
            phase, *self.schema.names
        )

    def _process(self, batch: Batch) -> None:
        for phase, sub_batch in split_by_time(batch, self._change_times).items():
            self._match(sub_batch, self._stores[phase])


def split_by_time(batch: Batch, cutoffs: Sequence[str]) -> dict[int, Batch]:
    """Split a batch by phase, the number of ISO timestamps in ``cutoffs`` at or before each row's ``ts``.

    A sub-batch's ID is stable across replays, and the ID modulo the number of phases gives its phase.
    """
    phase = sum(
        ((col("ts") >= timestamp_literal(cutoff)).cast("int") for cutoff in cutoffs),
        lit(0),
    )
    sizes = sorted(batch.rows.groupBy(phase.alias("phase")).count().collect())
    first_id = batch.id * (len(cutoffs) + 1)
    return {
        n: replace(
            batch, rows=batch.rows.filter(phase == n), size=size, id=first_id + n
        )
        for n, size in sizes
    }


def _exclude_blocked_offers(offers: DataFrame, blocked: DataFrame | None) -> DataFrame:
    return offers if blocked is None else offers.join(blocked, "take", "anti")
