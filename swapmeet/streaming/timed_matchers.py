"""Matchers that restrict candidates to a time window, based on event time (``ts``) rather than processing time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.times import (
    DAY,
    millis_between,
    month_before,
    add_duration,
    slot,
)
from swapmeet.operators.matching import MatchRule, match_batch
from swapmeet.operators.offers import to_store_columns
from swapmeet.operators.records import decode_records
from swapmeet.schemas import OFFER, RECORD_ORDER
from swapmeet.sources.outputs import AppendTable, MergeTable
from swapmeet.sources.store import Scan, snapshot_documents
from swapmeet.sources.topics import Topic
from swapmeet.streaming.history import filter_to_batch_window, min_timestamp
from swapmeet.streaming.rejects import RejectedOffers
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service

_RECENT_MATCH_SCHEMA = """
    msg_partition long, msg_offset long, doc_id long, streamOfferGuid string, dbOfferGuid string, updated_at timestamp
"""
_BUFFERED_RECORD_SCHEMA = """
    msg_partition long, msg_offset long, ts timestamp,
    offerGuid string, userId long, give string, take string, batch_id long
"""
_FRESH_PAIR_SCHEMA = """
    a_partition long, a_offset long, b_partition long, b_offset long, a_guid string, b_guid string, gap_ms long
"""


class RecentOfferMatcher(Service):
    """Matches each incoming record with the stored offers updated since one calendar month before its ``ts``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._matches = AppendTable(spark, f"{folder}/matches", _RECENT_MATCH_SCHEMA)
        self.rejects = RejectedOffers(spark, folder)
        self._stored_offers: Scan | None = None

    def start(
        self, source: Topic, stored_offers: Scan, *, settings: RunSettings
    ) -> StreamingQuery:
        self._stored_offers = stored_offers
        records = decode_records(
            source.stream(self.spark, settings.fail_on_data_loss), OFFER
        )
        return self._follow(records.withColumn("since", month_before("ts")), settings)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _process(self, batch: Batch) -> None:
        recent = self._stored_offers(self.spark).filter(
            col("updated_at") >= min_timestamp(batch.rows, "since")
        )
        recent, undecided = snapshot_documents(recent), []
        matches = (
            match_batch(
                batch.rows, batch.size, recent, MatchRule(on_undecided=undecided.append)
            )
            .filter(col("b.updated_at") >= col("a.since"))
            .select(
                "a.msg_partition",
                "a.msg_offset",
                "b.doc_id",
                col("a.offerGuid").alias("streamOfferGuid"),
                col("b.offer_guid").alias("dbOfferGuid"),
                "b.updated_at",
            )
        )
        self._matches.append(matches, batch.id)
        self.rejects.add(batch, recent, undecided)


class FreshOfferMatcher(Service):
    """Matches records from different users posted close together in time (within a day by default).

    Each pair is appended once, in the batch where its second record arrives. Earlier records are kept in
    a table rather than in streaming state, so records can arrive arbitrarily late. ``reach`` is the maximum
    time between the two records of a pair, in microseconds.
    """

    def __init__(self, spark: SparkSession, folder: str, reach: int = DAY):
        super().__init__(spark, folder)
        self.reach = reach
        self._history = MergeTable(spark, f"{folder}/history", _BUFFERED_RECORD_SCHEMA)
        self._pairs = AppendTable(spark, f"{folder}/pairs", _FRESH_PAIR_SCHEMA)
        self.rejects = RejectedOffers(spark, folder)

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        records = decode_records(
            source.stream(self.spark, settings.fail_on_data_loss), OFFER
        )
        return self._follow(records.filter(col("userId") > 0), settings)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _process(self, batch: Batch) -> None:
        self._history.merge(
            batch.rows.withColumn("batch_id", lit(batch.id).cast("long")), batch.id
        )
        candidates = filter_to_batch_window(
            self._history.read(), batch.rows, self.reach
        )
        undecided = []

        # Records in the same batch match in both directions, so keep only the row where side "a" is later.
        incoming_key = _record_sort_key("a")
        candidate_key = _record_sort_key("b")
        completes_pair = (col("b.batch_id") < batch.id) | (candidate_key < incoming_key)
        pairs = (
            self._matches_nearby(batch, candidates, undecided)
            .filter(completes_pair)
            .select(
                least(incoming_key, candidate_key).alias("a"),
                greatest(incoming_key, candidate_key).alias("b"),
            )
            .filter(col("b.ts") <= add_duration("a.ts", self.reach))
            .select(
                col("a.msg_partition").alias("a_partition"),
                col("a.msg_offset").alias("a_offset"),
                col("b.msg_partition").alias("b_partition"),
                col("b.msg_offset").alias("b_offset"),
                col("a.offerGuid").alias("a_guid"),
                col("b.offerGuid").alias("b_guid"),
                millis_between("a.ts", "b.ts").alias("gap_ms"),
            )
        )
        self._pairs.append(pairs, batch.id)
        self.rejects.add(
            batch,
            to_store_columns(candidates.filter(col("batch_id") < batch.id)),
            undecided,
        )

    def _matches_nearby(
        self, batch: Batch, candidates: DataFrame, undecided: list[DataFrame]
    ) -> DataFrame:
        """Match within time buckets. With a width of ``2 * reach``, each record's window spans exactly two buckets."""
        width = 2 * self.reach
        buckets = array(
            slot(add_duration("ts", -self.reach), width),
            slot(add_duration("ts", self.reach), width),
        )
        incoming = batch.rows.withColumn("slot", explode(buckets))
        rule = MatchRule(
            same=("slot",), different=("userId",), on_undecided=undecided.append
        )
        return match_batch(
            incoming,
            2 * batch.size,
            candidates.withColumn("slot", slot("ts", width)),
            rule,
        )


def _record_sort_key(side: str) -> Column:
    """Return one side of a pair as a struct that sorts in topic order."""
    return struct(
        *[col(side)[name].alias(name) for name in [*RECORD_ORDER, "offerGuid"]]
    )
