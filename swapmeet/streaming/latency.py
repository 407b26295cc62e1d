"""Match latency: the time from each posted offer to its first match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swapmeet.functions.times import HOUR, MINUTE, millis_between, add_duration, slot
from swapmeet.operators.joins import bloom_prefilter
from swapmeet.operators.ordered import with_following_aggregates
from swapmeet.operators.records import decode_rows
from swapmeet.schemas import MATCH, OFFER, RECORD_KEY, select_fields
from swapmeet.sources.outputs import MergeTable
from swapmeet.sources.topics import Topic
from swapmeet.streaming.history import filter_to_batch_window
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service

_EVENT_SCHEMA = "is_match boolean, msg_partition long, msg_offset long, ts timestamp, offer_guid string"
_RESULT_SCHEMA = "msg_partition long, msg_offset long, offer_guid string, answers long, latency_ms long"
# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_WAIT_BEGINS, _MATCH, _WAIT_ENDS = 0, 1, 2


class LatencyTracker(Service):
    """Consumes the offer and match topics and tracks each offer record's match count and first-match latency.

    Either topic may lag by any amount. Only matches within ``window_us`` microseconds after the offer
    are counted (one hour by default).
    """

    def __init__(self, spark: SparkSession, folder: str, window_us: int = HOUR):
        super().__init__(spark, folder)
        self.patience = window_us
        self._history = MergeTable(spark, f"{folder}/history", _EVENT_SCHEMA)
        self._results = MergeTable(
            spark, f"{folder}/latencies", _RESULT_SCHEMA, _merge_results
        )

    def start(
        self, offer_topic: Topic, match_topic: Topic, *, settings: RunSettings
    ) -> StreamingQuery:
        def read_events(
            topic: Topic, guid_schema: StructType, is_match: bool
        ) -> DataFrame:
            df = decode_rows(
                topic.stream(self.spark, settings.fail_on_data_loss), guid_schema
            )
            return df.withColumnRenamed(guid_schema.names[0], "offer_guid").withColumn(
                "is_match", lit(is_match)
            )

        offers = read_events(
            offer_topic, select_fields(OFFER, "offerGuid"), is_match=False
        )
        matches = read_events(
            match_topic, select_fields(MATCH, "streamOfferGuid"), is_match=True
        )
        events = (
            offers.union(matches)
            .dropna(subset="offer_guid")
            .dropDuplicates(["is_match", *RECORD_KEY])
        )
        return self._follow(events, settings)

    def read(self) -> DataFrame:
        return self._results.read()

    def _process(self, batch: Batch) -> None:
        self._history.merge(batch.rows, batch.id)
        window_events = filter_to_batch_window(
            self._history.read(), batch.rows, self.patience
        )
        candidate_events = bloom_prefilter(
            window_events, batch.rows, ["offer_guid"], batch.size
        )
        self._results.merge(
            compute_match_latency(candidate_events, self.patience), batch.id
        )


def compute_match_latency(events: DataFrame, window_us: int) -> DataFrame:
    """Return each offer's match count and first-match latency for its GUID within ``[ts, ts + window_us]``.

    Joining offers to matches would be quadratic for a hot GUID. Instead, the count is the number of
    matches following the window start minus the number following the window end.
    """

    def timeline_point(offset_us: int, step: int) -> Column:
        return struct(
            add_duration("ts", offset_us).alias("at"), lit(step).alias("step")
        )

    is_match = col("is_match")
    bounds = array(
        timeline_point(0, _WAIT_BEGINS), timeline_point(window_us, _WAIT_ENDS)
    )
    timeline = events.select(
        "*", inline(when(is_match, array(timeline_point(0, _MATCH))).otherwise(bounds))
    )
    with_aggregates = with_following_aggregates(
        timeline,
        keys=["offer_guid"],
        block=slot("at", 10 * MINUTE),
        order=["at", "step"],
        to_come=(F.sum, is_match.cast("long")),
        next_match=(F.min, when(is_match, col("ts"))),
    )
    signed_count = when(col("step") == _WAIT_BEGINS, col("to_come")).otherwise(
        -col("to_come")
    )
    latency = when(
        col("next_match") <= add_duration("ts", window_us),
        millis_between("ts", "next_match"),
    )
    return (
        with_aggregates.filter(~is_match)
        .groupBy(*RECORD_KEY, "offer_guid")
        .agg(F.sum(signed_count).alias("answers"), F.min(latency).alias("latency_ms"))
    )


def _merge_results(results: DataFrame) -> DataFrame:
    """Keep the highest match count and lowest latency for each offer record.

    More input can only raise counts and lower latencies, so merging partial results is safe.
    """
    per_offer = results.groupBy(*RECORD_KEY, "offer_guid")
    return per_offer.agg(
        F.max("answers").alias("answers"), F.min("latency_ms").alias("latency_ms")
    )
