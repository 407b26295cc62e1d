"""Sessionization: groups each user's posts into sessions separated by an inactivity gap.

Spark's built-in session windows either drop late records or emit all sessions in every batch, and they
sort all of a user's records in one task. Here each batch recomputes only the sessions it can affect,
and a user's records are pre-aggregated to one row per time bucket before sorting.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from swapmeet.functions.times import MINUTE, add_duration, slot
from swapmeet.operators.joins import bloom_prefilter
from swapmeet.operators.offers import to_store_columns
from swapmeet.operators.records import decode_records, latest
from swapmeet.schemas import OFFER, select_fields
from swapmeet.sources.outputs import MergeTable
from swapmeet.sources.topics import Topic
from swapmeet.streaming.history import min_timestamp
from swapmeet.streaming.runner import Batch, RunSettings
from swapmeet.streaming.service import Service
from swapmeet.workspace import materialize

_POST_SCHEMA = "user_id long, ts timestamp, offer_guid string"
_SESSION_SCHEMA = "user_id long, session_start timestamp, session_end timestamp, records long, offers long, batch_id long"
_SESSION_KEY = ["user_id", "session_start"]


class SessionTracker(Service):
    """Maintains a table of each user's posting sessions. A late record can extend a session or merge two.

    A session ends after more than ``max_gap_us`` microseconds of inactivity.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_us: int = 30 * MINUTE):
        super().__init__(spark, folder)
        self.max_pause = max_gap_us
        self._history = MergeTable(spark, f"{folder}/history", _POST_SCHEMA)
        # Each recomputed session gets a tombstone (null session_end), which deletes it unless it is re-emitted.
        keep_latest = partial(
            latest, keys=_SESSION_KEY, order=["batch_id", "session_end"]
        )
        self._sessions = MergeTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, keep_latest
        )

    def start(self, source: Topic, *, settings: RunSettings) -> StreamingQuery:
        raw_stream = source.stream(self.spark, settings.fail_on_data_loss)
        records = to_store_columns(
            decode_records(raw_stream, select_fields(OFFER, "offerGuid", "userId"))
        )
        return self._follow(
            records.filter(col("user_id") > 0).select("user_id", "ts", "offer_guid"),
            settings,
        )

    def read(self) -> DataFrame:
        return self._sessions.read().dropna(subset="session_end").drop("batch_id")

    def _process(self, batch: Batch) -> None:
        self._history.merge(batch.rows, batch.id)

        first_posts = batch.rows.groupBy("user_id").agg(F.min("ts").alias("since"))
        stored = self._sessions.read(
            narrow=lambda df: bloom_prefilter(df, batch.rows, ["user_id"], batch.size)
        )
        is_affected = add_duration("session_end", self.max_pause) >= col("since")
        affected = (
            stored.join(first_posts, "user_id")
            .filter(is_affected)
            .select(*_SESSION_KEY)
        )

        # Re-sessionize each user from the first new post or the first affected session's start, whichever is earlier.
        cutoffs = materialize(
            first_posts.union(affected)
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        recent = self._history.read().filter(
            col("ts") >= min_timestamp(cutoffs, "since")
        )
        posts = recent.join(cutoffs, "user_id").filter(col("ts") >= col("since"))
        changes = sessionize(posts, self.max_pause).unionByName(
            affected, allowMissingColumns=True
        )
        self._sessions.merge(
            changes.withColumn("batch_id", lit(batch.id).cast("long")), batch.id
        )


def sessionize(posts: DataFrame, max_gap_us: int) -> DataFrame:
    """Group ``user_id, ts, offer_guid`` rows into sessions. A gap of exactly ``max_gap_us`` does not end a session."""
    # Buckets are as wide as the maximum gap, so a user's posts in one bucket always share a session.
    bucketed_posts = posts.withColumn("slot", slot("ts", max_gap_us))
    buckets = bucketed_posts.groupBy("user_id", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )

    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = col("first") <= add_duration(
        lag("last").over(user_window), max_gap_us
    )
    boundaries = buckets.withColumn(
        "opening", when(continues_session, None).otherwise(col("first"))
    )
    session_starts = boundaries.select(
        "user_id", "slot", F.max("opening").over(user_window).alias("session_start")
    )
    return (
        bucketed_posts.join(session_starts, ["user_id", "slot"])
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("ts").alias("session_end"),
            count("*").alias("records"),
            count_distinct("offer_guid").alias("offers"),
        )
    )
