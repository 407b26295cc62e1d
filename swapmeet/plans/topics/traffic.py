"""Topic traffic analysis: volumes, sessions, flood alerts, match latency and version history."""

from pyspark.sql import DataFrame, SparkSession

from swapmeet.operators.offers import to_store_columns
from swapmeet.operators.records import decode_records
from swapmeet.operators.versions import build_offer_versions
from swapmeet.schemas import OFFER
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import replace_table
from swapmeet.streaming.activity import FloodAlerts, HourlyActivity
from swapmeet.streaming.batch_log import BatchLog
from swapmeet.streaming.frequent_takes import FrequentTakes
from swapmeet.streaming.latency import LatencyTracker
from swapmeet.streaming.sessions import SessionTracker
from swapmeet.workspace import resolve_output_folder


def count_stream_batches(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Log the row count of each micro-batch from both topics, to account for every row consumed.

    Per-batch metrics are written to ``batch_log``. Returns totals per topic and partition: rows
    read, rows without any declared field, and the first and last offsets.
    """
    data = Dataset(spark, inputs)
    return BatchLog(spark, resolve_output_folder(spark, output)).drain(
        data.offer_topic, data.match_topic
    )


def hourly_offer_activity(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Aggregate offer stream activity by hour.

    Returns exact counts per UTC hour of records, records with a missing field, distinct guids
    and distinct valid users. Late records are counted by their event time.
    """
    return HourlyActivity(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).offer_topic
    )


def posting_sessions(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Sessionize each user's posts and edits to analyze posting behavior.

    A session ends after more than 30 minutes of inactivity. Returns each valid user's sessions with
    their start and end times, record count and distinct offer count.
    """
    return SessionTracker(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).offer_topic
    )


def offer_flood_alerts(
    spark: SparkSession, inputs: Inputs, output: str | None = None, threshold: int = 10
) -> DataFrame:
    """Raise an alert when a user floods the offer topic, since each offer can trigger many emails.

    Returns the ten-minute windows, sliding every five minutes, in which a valid user sent at
    least ``threshold`` records, with the counts of records and distinct takes.
    """
    return FloodAlerts(spark, resolve_output_folder(spark, output), threshold).drain(
        Dataset(spark, inputs).offer_topic
    )


def approx_frequent_takes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Track the most frequent take patterns (heavy hitters) in the offer stream with bounded memory.

    Returns the takes guaranteed to occur in at least 0.1% of the rows with a take, a row count ``estimate``
    that undercounts by at most 0.025% of the total, and the exact ``total_rows``.
    """
    return FrequentTakes(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).offer_topic
    )


def offer_match_latency(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Consume both topics to measure the latency from each offer to its first match.

    Returns each offer record that has a guid, with ``answers``, the number of matches published for that
    guid within an hour of the record, and the ``latency_ms`` of the first match, or null if there is none.
    """
    data = Dataset(spark, inputs)
    return LatencyTracker(spark, resolve_output_folder(spark, output)).drain(
        data.offer_topic, data.match_topic
    )


def offer_version_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build each offer's version history (SCD Type 2) for point-in-time lookups.

    Returns the ``versions`` table: one row per guid and version, with its user, text fields, validity
    period and record count. An unchanged record does not create a new version.
    """
    records = to_store_columns(
        decode_records(Dataset(spark, inputs).offer_topic.read(spark), OFFER)
    )
    return replace_table(
        build_offer_versions(records),
        f"{resolve_output_folder(spark, output)}/versions",
    )
